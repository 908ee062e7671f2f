"""Column expressions for delinquency status, default labels and state spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A loan is in default from its first month at this many months past due.
DEFAULT_DLQ = 7
# Sentinel distance for loans that never default.
NEVER_DEFAULTED = -9999


def parse_delinquency(status: Column) -> Column:
    """Months past due from the raw status text: 'X' (unknown) counts as current.

    NULL stays NULL; a status that is not a whole number becomes NULL.
    """
    trimmed = F.trim(status)
    return F.when(trimmed == "X", F.lit(0)).otherwise(trimmed.try_cast("int"))


def default_flag(dlq: Column, threshold: int = DEFAULT_DLQ) -> Column:
    """1 when the loan is at least ``threshold`` months past due, else 0 (also for NULL)."""
    return F.when(dlq >= threshold, F.lit(1)).otherwise(F.lit(0))


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (signed)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def default_distance(period: Column, default_period: Column) -> Column:
    """Signed months since the first default month, or -9999 if the loan never defaults."""
    return F.coalesce(months_apart(period, default_period), F.lit(NEVER_DEFAULTED))


def default_label(dist: Column, horizon: int = 12) -> Column:
    """1 from ``horizon`` months before the first default through every later month."""
    return F.when(dist >= -horizon, F.lit(1)).otherwise(F.lit(0))


def adjusted_delinquency(dlq: Column, dist: Column) -> Column:
    """After default the state counts months since default (dist + 7); before, it is dlq."""
    return F.when(dist > 0, dist + DEFAULT_DLQ).otherwise(dlq)


def clip_state(state: Column, k: int) -> Column:
    """Clamp a state into 0..k-1, keeping NULL as NULL."""
    return F.when(state.isNull(), F.lit(None).cast("int")).otherwise(
        F.least(F.greatest(state, F.lit(0)), F.lit(k - 1))
    )


def one_hot(state: Column, k: int) -> Column:
    """Indicator array of length ``k`` with 1.0 at position ``state`` (all 0.0 for NULL).

    Built from plain ``CASE`` expressions rather than a lambda, so it stays
    inside whole-stage code generation.
    """
    return F.array(*[F.when(state == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(k)])
