"""Reductions and checks of 12-month state forecasts (one row per loan and horizon)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import argmax_position, floored_log, tail_mass
from arrears.operators.metrics import auc, score_ladder

# States at or above this position are the default month and later (EOS included).
DEFAULT_STATE = 7
FORECAST_STATES = 9
HORIZONS = list(range(1, 13))
# Default conditions: actually in default at horizon 12 but not predicted so (missed defaults).
MISSED_DEFAULTS = [(12, "actual", ">=", 7), (12, "predicted", "<", 7)]

_COMPARE = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "=": lambda a, b: a == b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">=": lambda a, b: a >= b,
    ">": lambda a, b: a > b,
}


def horizon_pd(forecasts: DataFrame, start: int = DEFAULT_STATE) -> DataFrame:
    """``pd_h``: probability of the default month or later at each horizon."""
    return forecasts.withColumn("pd_h", tail_mass(F.col("probs"), start))


def predicted_path(forecasts: DataFrame) -> DataFrame:
    """Most likely state per horizon and whether any horizon of the loan predicts default."""
    with_state = forecasts.withColumn("predicted_state", argmax_position(F.col("probs")))
    loan = Window.partitionBy("run_id", "loan_id")
    return with_state.withColumn(
        "predicted_default",
        F.max(F.when(F.col("predicted_state") > DEFAULT_STATE - 1, 1).otherwise(0)).over(loan).cast("int"),
    )


def pd_term_structure(forecasts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Mean ``pd_h`` and loan count per run and horizon."""
    group_cols = group_cols or ["run_id", "horizon"]
    return horizon_pd(forecasts).groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"), F.avg("pd_h").alias("mean_pd")
    )


def one_year_pd(forecasts: DataFrame) -> DataFrame:
    """Loan score ``1 - prod(1 - pd_h)`` and outcome ``max(target) >= 7``.

    The product treats each ``pd_h`` as a hazard although it already includes
    earlier defaults, so the score overstates PD; it is meant for ranking.
    """
    return horizon_pd(forecasts).groupBy("run_id", "loan_id").agg(
        (F.lit(1.0) - F.product(F.lit(1.0) - F.col("pd_h"))).alias("score"),
        F.when(F.max("target") >= DEFAULT_STATE, 1).otherwise(0).cast("int").alias("outcome"),
    )


def sequence_log_loss(
    forecasts: DataFrame,
    weights: list[float] | None = None,
    ignore: int | None = None,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Per run: mean over loans of the summed ``-w[y] ln p[y]`` over horizons (logs floored at -100)."""
    group_cols = group_cols or ["run_id"]
    p = F.get(F.col("probs"), F.col("target"))
    w = F.lit(1.0) if weights is None else F.get(F.array(*[F.lit(float(x)) for x in weights]), F.col("target"))
    term = -w * floored_log(p)
    if ignore is not None:
        term = F.when(F.col("target") == ignore, F.lit(0.0)).otherwise(term)
    per_loan = forecasts.groupBy(*group_cols, "loan_id").agg(F.sum(term).alias("__loss"))
    return per_loan.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"), F.avg("__loss").alias("loss")
    )


def auc_by_state_and_horizon(forecasts: DataFrame, states: int = FORECAST_STATES) -> DataFrame:
    """One-versus-rest AUC of ``probs[s]`` for ``target == s``, per run, horizon and state."""
    per_state = forecasts.select(
        "run_id", "horizon", "target", "probs", F.explode(F.sequence(F.lit(0), F.lit(states - 1))).alias("state")
    ).select("run_id", "horizon", "state", (F.col("target") == F.col("state")).alias("label"), F.get("probs", F.col("state")).alias("p"))
    groups = ["run_id", "horizon", "state"]
    ladder = score_ladder(per_state, groups, F.col("p"), F.col("label"))
    return auc(ladder, groups).select(*groups, "positives", "auc")


def find_paths(forecasts: DataFrame, conditions: list[tuple[int, str, str, int]] | None = None) -> DataFrame:
    """Loans whose actual (target) or predicted states meet every condition at its horizon."""
    conditions = conditions or MISSED_DEFAULTS
    path = forecasts.withColumn("predicted_state", argmax_position(F.col("probs")))
    flags = []
    for i, (h, which, op, s) in enumerate(conditions):
        value = F.col("target") if which == "actual" else F.col("predicted_state")
        hit = (F.col("horizon") == h) & _COMPARE[op](value, F.lit(s))
        flags.append(F.max(F.when(hit, 1).otherwise(0)).alias(f"__c{i}"))
    per_loan = path.groupBy("run_id", "loan_id").agg(*flags)
    every = F.lit(True)
    for i in range(len(conditions)):
        every = every & (F.col(f"__c{i}") == 1)
    return per_loan.where(every).select("run_id", "loan_id")


def forecast_matrix(forecasts: DataFrame, chosen: DataFrame, states: int = FORECAST_STATES) -> DataFrame:
    """For chosen (run, loan) pairs: one row per state with its probability at horizons 1..12."""
    picked = forecasts.join(chosen.select("run_id", "loan_id"), ["run_id", "loan_id"], "left_semi")
    long = picked.select(
        "run_id", "loan_id", "horizon", "probs", F.explode(F.sequence(F.lit(0), F.lit(states - 1))).alias("state")
    ).withColumn("p", F.get("probs", F.col("state")))
    wide = long.groupBy("run_id", "loan_id", "state").pivot("horizon", HORIZONS).agg(F.max("p"))
    return wide.select("run_id", "loan_id", F.col("state").cast("int"), *[F.col(str(h)).alias(f"h{h}") for h in HORIZONS])


def state_distribution(forecasts: DataFrame) -> DataFrame:
    """Count and share of true states at each horizon, per run."""
    counts = forecasts.groupBy("run_id", "horizon", F.col("target").alias("state")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    total = Window.partitionBy("run_id", "horizon")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(total))
