"""Writers and readers of the exported model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.panel import shard_number
from arrears.operators.ranking import running_sums
from arrears.operators.sampling import truncate_after_default

SHARD_COLUMNS = [
    "shard",
    "train_valid_test_ind",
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


def shard_layout(model_panel: DataFrame, partitions: int | None = None) -> DataFrame:
    """The model panel with its shard, range-partitioned by (shard, loan) and sorted for writing.

    Written with ``partitionBy("train_valid_test_ind", "shard")``, every file
    holds a contiguous range of loans of one shard in ``loan_id, yyyymm`` order,
    and no task has to hold a whole shard.
    """
    with_shard = model_panel.withColumn("shard", shard_number(F.col("r")))
    spread = (
        with_shard.repartitionByRange(partitions, "shard", "loan_id")
        if partitions
        else with_shard.repartitionByRange("shard", "loan_id")
    )
    return spread.sortWithinPartitions("train_valid_test_ind", "shard", "loan_id", "yyyymm").select(*SHARD_COLUMNS)


def read_split(shards: DataFrame, split: int, first_only: bool = True) -> DataFrame:
    """Rows of one split; with ``first_only`` just the split's lowest shard present.

    Both filters are on partition columns, so Spark prunes the other folders.
    """
    rows = shards.where(F.col("train_valid_test_ind") == split)
    if first_only:
        lowest = rows.agg(F.min("shard").alias("s")).first()["s"]
        rows = rows.where(F.col("shard") == F.lit(lowest))
    return rows


def sequence_offsets(shards: DataFrame, months_after_default: int = 11, buckets: int = 1024) -> DataFrame:
    """Half-open, 0-based row range of each loan in its shard's sorted, truncated rows."""
    kept = truncate_after_default(shards, months_after_default)
    per_loan = kept.groupBy("shard", "loan_id").agg(F.count(F.lit(1)).alias("n"))
    bounds = per_loan.agg(F.min("loan_id").alias("__lo"), F.max("loan_id").alias("__hi"))
    spread = (F.col("loan_id") - F.col("__lo")) / (F.col("__hi") - F.col("__lo") + F.lit(1))
    with_bounds = per_loan.crossJoin(F.broadcast(bounds))
    summed = running_sums(
        with_bounds,
        ["shard"],
        [F.col("loan_id")],
        F.floor(spread * buckets).cast("int"),
        ["n"],
        prefix="before_",
        inclusive=False,
    )
    return summed.select(
        F.col("shard").cast("bigint").alias("chunk_id"),
        F.col("before_n").cast("bigint").alias("seq_idx_begin"),
        (F.col("before_n") + F.col("n")).cast("bigint").alias("seq_idx_end"),
        "loan_id",
    )


def dataset_report(shards: DataFrame) -> DataFrame:
    """Loans and rows per (split, shard), per split, and overall.

    A loan lies wholly in one shard, so rows are first counted per loan and the
    rollup counts loans without a distinct aggregate.
    """
    per_loan = shards.groupBy("train_valid_test_ind", "shard", "loan_id").agg(F.count(F.lit(1)).alias("n"))
    return per_loan.rollup("train_valid_test_ind", "shard").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.sum("n").cast("bigint").alias("rows"),
    ).select(F.col("train_valid_test_ind").alias("split"), "shard", "loans", "rows")
