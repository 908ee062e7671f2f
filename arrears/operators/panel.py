"""From the labelled panel to the gap-free, filled, encoded and scaled model panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import adjusted_delinquency, key_uniform, month_key
from arrears.operators.encoding import encode
from arrears.operators.labels import add_default_label, loan_window, running_window
from arrears.operators.quality import gapped_flag

# Split cut points on the per-loan uniform r: train below 0.8, validation below 0.9, else test.
SPLIT_CUTS = (0.8, 0.9)
# Number of export shards; shard = floor(r * SHARDS).
SHARDS = 50

COLLECTED_COLUMNS = [
    "loan_id",
    "rpt_period",
    "servicer_id",
    "def_ind",
    "load_period_cnt",
    "default_period",
    "default_dist",
    "default_1y",
    "dlq",
    "age",
    "int_rate",
    "current_upb",
    "months_to_maturity",
    "msa",
    "modification_flag",
]

MODEL_PANEL_COLUMNS = [
    "train_valid_test_ind",
    "r",
    "loan_id",
    "yyyymm",
    "servicer_id",
    "default_1y",
    "dlq",
    "default_dist",
    "dlq_adj",
    "age",
    "int_rate",
    "current_upb",
    "current_upb_norm",
    "msa_id",
    "modification_flag",
]



def backward_window(key: str = "loan_id", period: str = "rpt_period") -> Window:
    """From a loan's last month back through the current one."""
    return Window.partitionBy(key).orderBy(F.col(period).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def collect_labelled_loans(labelled: DataFrame, min_rows: int = 24, horizon: int = 12) -> DataFrame:
    """Loans with at least ``min_rows`` months and no NULL status, plus ``default_1y``.

    One NULL status removes the whole loan. Both tests are loan-level window
    aggregates, so no join is needed.
    """
    checked = labelled.withColumn("__rows", F.count(F.lit(1)).over(loan_window())).withColumn(
        "__null_dlq", F.max(F.col("dlq").isNull().cast("int")).over(loan_window())
    )
    kept = checked.where((F.col("__rows") >= min_rows) & (F.col("__null_dlq") == 0))
    return add_default_label(kept, horizon).select(*COLLECTED_COLUMNS)


def split_number(r: Column, cuts: tuple[float, float] = SPLIT_CUTS) -> Column:
    """0 train, 1 validation, 2 test from the per-loan uniform ``r``."""
    return F.when(r < cuts[0], 0).when(r < cuts[1], 1).otherwise(2).cast("int")


def shard_number(r: Column, shards: int = SHARDS) -> Column:
    """Half-open buckets of ``r``; a loan never spans shards."""
    return F.floor(r * shards).cast("int")


def split_loans(collected: DataFrame, seed: int = 42) -> DataFrame:
    """Per loan: ever-default flag, uniform ``r``, split and shard. ``r`` depends on the loan only."""
    per_loan = collected.groupBy("loan_id").agg(F.max("def_ind").cast("int").alias("acq_def_ind"))
    r = key_uniform(F.col("loan_id"), seed)
    return per_loan.select(
        "loan_id",
        "acq_def_ind",
        r.alias("r"),
        split_number(r).alias("train_valid_test_ind"),
        shard_number(r).alias("shard"),
    )


def balance_stats(collected: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of non-NULL current balances, as doubles."""
    upb = F.col("current_upb").cast("double")
    return collected.agg(
        F.count(upb).cast("bigint").alias("n"),
        F.avg(upb).alias("mean_upb"),
        F.stddev_samp(upb).alias("sd_upb"),
    )


def forward_then_backward_fill(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Fill NULLs from the latest earlier value, then leading NULLs from the earliest later one.

    The backward pass uses a running frame over descending months instead of a
    frame to the end of the loan, which Spark would recompute for every row.
    """
    out = panel
    for c in columns:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(running_window()))
    for c in columns:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(backward_window()))
    return out


def build_model_inputs(
    collected: DataFrame,
    dictionaries: DataFrame,
    stats: DataFrame,
    seed: int = 42,
) -> DataFrame:
    """The 15-column model panel of gap-free loans.

    The split columns are a pure function of the loan id, so they are computed
    in place rather than joined from the split table; the result is the same.
    """
    r = key_uniform(F.col("loan_id"), seed)
    panel = gapped_flag(collected).where(F.col("gapped") == 0).drop("gapped")
    panel = panel.withColumn("r", r).withColumn("train_valid_test_ind", split_number(F.col("r")))
    panel = encode(panel, dictionaries, "msa", "msa_id")
    panel = forward_then_backward_fill(panel, ["age", "int_rate", "current_upb"])
    scale = F.broadcast(stats.select("mean_upb", "sd_upb"))
    panel = panel.crossJoin(scale)
    upb = F.col("current_upb").cast("double")
    return panel.select(
        "train_valid_test_ind",
        "r",
        F.col("loan_id").cast("bigint").alias("loan_id"),
        month_key(F.col("rpt_period")).alias("yyyymm"),
        F.coalesce(F.col("servicer_id"), F.lit(0)).cast("int").alias("servicer_id"),
        "default_1y",
        "dlq",
        "default_dist",
        adjusted_delinquency(F.col("dlq"), F.col("default_dist")).cast("int").alias("dlq_adj"),
        F.col("age").cast("int").alias("age"),
        F.col("int_rate").cast("double").alias("int_rate"),
        upb.alias("current_upb"),
        F.try_divide(upb - F.col("mean_upb"), F.col("sd_upb")).alias("current_upb_norm"),
        "msa_id",
        F.when(F.col("modification_flag") == "Y", 1).otherwise(0).cast("int").alias("modification_flag"),
    )


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """Account rows with exact repeats once; a loan with two different rows is left out."""
    distinct = accounts.dropDuplicates()
    return distinct.withColumn("__n", F.count(F.lit(1)).over(loan_window())).where(F.col("__n") == 1).drop("__n")


def default_rate_by_delinquency(labelled: DataFrame, min_rows: int = 24, horizon: int = 12) -> DataFrame:
    """Share of loan-months defaulting within ``horizon`` months, by current months past due.

    Uses loans with at least ``min_rows`` months, no NULL status and no gap,
    and only months before the first default (all months of loans that never
    default).
    """
    collected = collect_labelled_loans(labelled, min_rows, horizon)
    clean = gapped_flag(collected).where(F.col("gapped") == 0)
    before = clean.where(F.col("default_dist") < 0)
    return before.groupBy("dlq").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("default_1y").cast("bigint").alias("defaults"),
    ).withColumn("rate", F.col("defaults") / F.col("rows"))


__all__ = [
    "balance_stats",
    "build_model_inputs",
    "collect_labelled_loans",
    "default_rate_by_delinquency",
    "distinct_accounts",
    "forward_then_backward_fill",
    "shard_number",
    "split_loans",
    "split_number",
]
