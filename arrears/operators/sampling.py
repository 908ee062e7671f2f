"""Trainable-loan selection, exact seeded downsampling and batch assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import key_uniform
from arrears.operators.ranking import ordered_position

# Months kept after the first default when sequences are truncated.
MONTHS_AFTER_DEFAULT = 11
# A trainable loan needs this much history plus a full forecast horizon.
HISTORY = 12
HORIZON = 12


def truncate_after_default(panel: DataFrame, months: int = MONTHS_AFTER_DEFAULT) -> DataFrame:
    """Keep months up to ``months`` after the first default; loans that never default (-9999) keep all."""
    return panel.where(F.col("default_dist") <= months)


def loan_lengths(shards: DataFrame, months: int = MONTHS_AFTER_DEFAULT) -> DataFrame:
    """Per loan: split, ever-default flag, rows before and after truncation."""
    return shards.groupBy("loan_id").agg(
        F.first("train_valid_test_ind").alias("split"),
        F.max(F.when(F.col("default_dist") >= 0, 1).otherwise(0)).cast("int").alias("acq_def_ind"),
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.count(F.when(F.col("default_dist") <= months, 1)).cast("int").alias("length"),
    )


def trainable_loans(lengths: DataFrame, history: int = HISTORY, horizon: int = HORIZON) -> DataFrame:
    """Loans that keep at least ``history + horizon`` rows after truncation."""
    return lengths.where(F.col("length") >= history + horizon)


def trainable_loan_counts(lengths: DataFrame, history: int = HISTORY, horizon: int = HORIZON) -> DataFrame:
    """Per split: loans and defaulters before and after the trainable-length test."""
    ok = F.col("length") >= history + horizon
    return lengths.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans_before"),
        F.count(F.when(ok, 1)).cast("bigint").alias("loans_after"),
        F.count(F.when(F.col("acq_def_ind") == 1, 1)).cast("bigint").alias("defaulters_before"),
        F.count(F.when(ok & (F.col("acq_def_ind") == 1), 1)).cast("bigint").alias("defaulters_after"),
    )


def downsample_negatives(loans: DataFrame, ratio: float = 5.0, seed: int = 7) -> DataFrame:
    """Keep every defaulter and exactly ``min(floor(d * ratio), available)`` others per split.

    Non-defaulters are ranked per split by a seeded per-loan uniform number
    (salted apart from the split assignment) and the lowest ranks are kept:
    uniform sampling without replacement, the same loans for the same seed.
    Ranking uses bucketed positions, so no split is ranked in a single task.
    ``ratio`` 0 keeps every loan.
    """
    if ratio == 0:
        return loans.select("loan_id", "split", "acq_def_ind")
    positives = loans.where(F.col("acq_def_ind") == 1)
    quota = loans.groupBy("split").agg(
        F.floor(F.count(F.when(F.col("acq_def_ind") == 1, 1)) * F.lit(float(ratio))).alias("__quota")
    )
    negatives = loans.where(F.col("acq_def_ind") == 0).withColumn(
        "__u", key_uniform(F.col("loan_id"), seed, salt="negatives")
    )
    ranked = ordered_position(negatives, ["split"], "__u", "loan_id", name="__pos")
    kept = ranked.join(F.broadcast(quota), "split").where(F.col("__pos") < F.col("__quota"))
    return positives.select("loan_id", "split", "acq_def_ind").unionByName(kept.select("loan_id", "split", "acq_def_ind"))


def assign_batches(loans: DataFrame, batch_size: int = 64, seed: int = 7) -> DataFrame:
    """Shuffle loans by a seeded per-loan number, cut into batches, longest history first in each.

    ``loans`` needs ``loan_id`` and ``length``. Positions within a batch go by
    length descending, ties by loan id; a batch is at most ``batch_size`` rows.
    """
    shuffled = loans.withColumn("__u", key_uniform(F.col("loan_id"), seed, salt="batches")).withColumn("__all", F.lit(0))
    ranked = ordered_position(shuffled, ["__all"], "__u", "loan_id", name="__pos")
    batched = ranked.withColumn("batch_id", (F.col("__pos") / batch_size).cast("int"))
    in_batch = Window.partitionBy("batch_id").orderBy(F.col("length").desc(), F.col("loan_id"))
    return batched.select(
        "loan_id",
        "batch_id",
        (F.row_number().over(in_batch) - 1).cast("int").alias("position"),
        F.col("length").cast("int").alias("length"),
    )
