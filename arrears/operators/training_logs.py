"""Reports over logged model fits: loss curves, the early-stop rule and the best trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The stop rule looks at this many rounds, the current one included.
PATIENCE = 10


def latest_rounds(history: DataFrame) -> DataFrame:
    """One row per run and round: the one logged last (a resumed run logs some rounds twice)."""
    cols = [c for c in history.columns if c not in ("run_id", "round")]
    latest = history.groupBy("run_id", "round").agg(
        F.max_by(F.struct(*cols), F.col("logged_at")).alias("__row")
    )
    return latest.select("run_id", "round", *[F.col(f"__row.{c}").alias(c) for c in cols])


def loss_curves(history: DataFrame, n: int = 1) -> DataFrame:
    """Trailing means of ``n`` kept rounds, log-scaled; the first ``n - 1`` rounds give no row."""
    kept = latest_rounds(history)
    order = Window.partitionBy("run_id").orderBy("round")
    trailing = order.rowsBetween(-(n - 1), Window.currentRow)
    return (
        kept.withColumn("__k", F.row_number().over(order))
        .withColumn("__train", F.avg("train_loss").over(trailing))
        .withColumn("__valid", F.avg("valid_loss").over(trailing))
        .where(F.col("__k") >= n)
        .select("run_id", "round", F.ln("__train").alias("log_train"), F.ln("__valid").alias("log_valid"))
    )


def stop_flags(losses: DataFrame, group_cols: list[str], patience: int = PATIENCE) -> DataFrame:
    """Mark rounds that exceed the mean validation loss of the last ``patience`` rounds.

    A round ``r`` qualifies when ``r > patience`` and its ``valid_loss`` is
    above the mean over rounds ``r - patience + 1 .. r`` (itself included); a
    NaN anywhere in that window never qualifies.
    """
    window = Window.partitionBy(*group_cols).orderBy("round").rangeBetween(-(patience - 1), 0)
    nan_in_window = F.sum(F.when(F.isnan("valid_loss") | F.col("valid_loss").isNull(), 1).otherwise(0)).over(window)
    mean = F.avg("valid_loss").over(window)
    return losses.withColumn(
        "qualifies",
        (F.col("round") > patience) & (nan_in_window == 0) & (F.col("valid_loss") > mean),
    )


def early_stop_round(history: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: kept round count and the first round the stop rule picks (NULL if none)."""
    flagged = stop_flags(latest_rounds(history), ["run_id"], patience)
    return flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("rounds"),
        F.min(F.when(F.col("qualifies"), F.col("round"))).cast("int").alias("stop_round"),
    )


def best_trial(history: DataFrame) -> DataFrame:
    """The one run and round with the lowest finite validation loss (ties: smaller run, then round)."""
    kept = latest_rounds(history).where(~F.isnan("valid_loss") & F.col("valid_loss").isNotNull())
    return kept.orderBy("valid_loss", "run_id", "round").limit(1).select(
        "run_id", "round", "valid_loss", "learning_rate", "hidden_size"
    )
