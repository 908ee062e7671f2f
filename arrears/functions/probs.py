"""Column expressions over probability arrays and log losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_FLOOR = -100.0


def floored_log(p: Column, floor: float = LOG_FLOOR) -> Column:
    """Natural log, never below ``floor`` (so log(0) is finite)."""
    return F.greatest(F.ln(p), F.lit(floor))


def argmax_position(probs: Column) -> Column:
    """0-based position of the largest entry; on a tie the lowest position wins."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def tail_mass(probs: Column, start: int = 7) -> Column:
    """Sum of entries at 0-based positions ``start`` and above."""
    return F.aggregate(
        F.filter(probs, lambda x, i: i >= start), F.lit(0.0), lambda acc, x: acc + x
    )


def to_probabilities(logits: Column) -> Column:
    """Softmax of a logit array, shifted by its maximum for stability."""
    top = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda a, x: a + x)
    return F.transform(exps, lambda x: x / total)


def sigmoid(logit: Column) -> Column:
    """Logistic function of one logit."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
