"""Row comparison helpers shared by the tests."""

import datetime as dt
import math


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple("" if v is None else (f"{v:.3f}" if isinstance(v, float) else str(v)) for v in row)


def same_value(a, b, tol=2e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, tol=2e-6):
    """Order-insensitive comparison of two lists of row tuples, doubles within tol."""
    g = sorted((tuple(norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(norm(v) for v in r) for r in want), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"
