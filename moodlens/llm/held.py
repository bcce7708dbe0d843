"""The tokenizer that a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's tokenizer for ``key``, made once.

    Workers outlive the stages of a job, and a tokenizer remembers up to some
    hundred thousand words. So the one of an earlier stage goes when another is asked for.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
