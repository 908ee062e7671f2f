"""Jobs that export the model panel as shards and prepare loans for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.operators import sampling
from arrears.plans import stages
from arrears.sources import exports


def export_sequence_shards(spark: SparkSession, base: str) -> DataFrame:
    """The model panel as 50 loan shards (40 train, 5 validation, 5 test), as written."""
    return stages.sequence_shards(spark, base)


def read_split_shard(spark: SparkSession, base: str, split: int = 1, first_only: bool = True) -> DataFrame:
    """One split of the exported shards, or only its first shard, with each loan's seller and ZIP ids."""
    rows = exports.read_split(stages.sequence_shards(spark, base), split, first_only)
    accounts = stages.account_matrix(spark, base).select("loan_id", "seller_id", "zip3_id")
    return rows.join(accounts, "loan_id").select(
        "loan_id", "yyyymm", "shard", "dlq_adj", "current_upb_norm", "seller_id", "zip3_id"
    )


def sequence_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Each loan's half-open row range inside its shard after truncation past 11 months after default."""
    return exports.sequence_offsets(stages.sequence_shards(spark, base))


def dataset_report(spark: SparkSession, base: str) -> DataFrame:
    """Loans and rows per split and shard, with split subtotals and a grand total."""
    return exports.dataset_report(stages.sequence_shards(spark, base))


def trainable_loan_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per split, loans and defaulters before and after the trainable-length test."""
    return sampling.trainable_loan_counts(stages.loan_lengths(spark, base))


def downsample_negatives(spark: SparkSession, base: str, ratio: float = 5.0, seed: int = 7) -> DataFrame:
    """Every defaulting trainable loan and an exact seeded number of non-defaulters per split."""
    return stages.downsampled(spark, base, ratio, seed)


def assign_batches(
    spark: SparkSession, base: str, split: int = 0, batch_size: int = 64, seed: int = 7, ratio: float = 5.0
) -> DataFrame:
    """Shuffle one split's downsampled loans into batches, longest history first within each."""
    kept = stages.downsampled(spark, base, ratio, seed).where(F.col("split") == split)
    lengths = stages.loan_lengths(spark, base).select("loan_id", "length")
    return sampling.assign_batches(kept.join(lengths, "loan_id"), batch_size, seed)
