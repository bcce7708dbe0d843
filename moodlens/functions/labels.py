"""Label and score expressions: class remapping, banding, argmax and softmax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The neutral band of the three-way label: score <= -0.1 is negative, a score in
# (-0.1, 0.1] is neutral, above 0.1 positive (so -0.1 is negative, 0.1 neutral).
NEUTRAL_BAND = 0.1
# A classifier's top class counts only when its softmax confidence exceeds this.
NEUTRAL_CUTOFF = 0.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remap_label(label) -> Column:
    """-1 becomes 0; every other value, null included, is unchanged."""
    lab = _col(label)
    return F.when(lab == -1, F.lit(0)).otherwise(lab).cast("int")


def clean_score(score) -> Column:
    """A double score with NaN turned into null."""
    s = _col(score).cast("double")
    return F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s)


def polarity_label(score, band: float = NEUTRAL_BAND) -> Column:
    """-1, 0 or 1 with the asymmetric neutral band; null or NaN gives null."""
    s = clean_score(score)
    return (F.when(s <= -band, F.lit(-1))
            .when(s <= band, F.lit(0))
            .when(s > band, F.lit(1))).cast("int")


def binary_label(score) -> Column:
    """1 above zero, else 0; null or NaN gives null."""
    s = clean_score(score)
    return F.when(s > 0, F.lit(1)).when(s <= 0, F.lit(0)).cast("int")


def usable_logits(logits, n_classes: int | Column | None = None) -> Column:
    """True when the logits are present, non-empty, NaN-free and (optionally) of length n."""
    x = _col(logits)
    ok = x.isNotNull() & (F.size(x) > 0) & ~F.exists(x, lambda v: F.isnan(v) | v.isNull())
    if n_classes is not None:
        n = n_classes if isinstance(n_classes, Column) else F.lit(n_classes)
        ok = ok & (F.size(x) == n)
    return F.coalesce(ok, F.lit(False))


def argmax_label(logits) -> Column:
    """Zero-based position of the largest logit, the first winning ties.

    Null, empty or NaN-holding arrays give null.
    """
    x = _col(logits)
    pos = (F.array_position(x, F.array_max(x)) - 1).cast("int")
    return F.when(usable_logits(x), pos)


def _as_double(logits) -> Column:
    return F.transform(_col(logits), lambda v: v.cast("double"))


def log_sum_exp(logits) -> Column:
    """ln(sum(exp(x))) in double precision, shifted by the maximum to avoid overflow."""
    x = _as_double(logits)
    m = F.array_max(x)
    total = F.aggregate(F.transform(x, lambda v: F.exp(v - m)), F.lit(0.0), lambda a, b: a + b)
    return m + F.log(total)


def top_confidence(logits) -> Column:
    """Softmax probability of the largest logit, computed without overflow."""
    x = _as_double(logits)
    m = F.array_max(x)
    total = F.aggregate(F.transform(x, lambda v: F.exp(v - m)), F.lit(0.0), lambda a, b: a + b)
    return F.when(usable_logits(logits), F.lit(1.0) / total)


def neutral_gate(label, confidence, cutoff: float = NEUTRAL_CUTOFF) -> Column:
    """The label becomes NEUTRAL when confidence is at most the cutoff."""
    conf = _col(confidence)
    return F.when(conf.isNull(), F.lit(None).cast("string")).when(
        conf <= cutoff, F.lit("NEUTRAL")).otherwise(_col(label))
