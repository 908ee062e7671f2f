"""Integrity checks on account and performance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions import months_apart
from arrears.operators.labels import loan_window, month_window


def key_violations(df: DataFrame, table_name: str, keys: list[str], key_value) -> DataFrame:
    """Keys with a NULL part or more than one row, with row and distinct-row counts.

    Rows are dealt out by key first, so each task compares the rows of a bounded
    share of the keys, and both groupings follow one exchange. Copies are counted
    as they are read and take no memory.
    """
    copies = df.repartition(*keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = copies.groupBy(*keys).agg(
        F.sum("__copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return per_key.where(null_part | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        key_value.alias("key_value"),
        "rows",
        "distinct_rows",
    )


def check_primary_keys(accounts: DataFrame, performance: DataFrame) -> DataFrame:
    """Key violations of the account table (loan_id) and the panel (loan_id, rpt_period)."""
    acq = key_violations(accounts, "acquisition", ["loan_id"], F.col("loan_id"))
    perf = key_violations(
        performance,
        "performance",
        ["loan_id", "rpt_period"],
        F.concat(F.col("loan_id"), F.lit("|"), F.date_format("rpt_period", "yyyy-MM-dd")),
    )
    return acq.unionByName(perf)


def orphan_and_empty_loans(accounts: DataFrame, performance: DataFrame) -> DataFrame:
    """Loans present in only one table: 'no_account' (panel only) or 'no_history' (accounts only).

    Both tables are reduced to per-loan counts before the single shuffle that
    brings them together.
    """
    perf = performance.groupBy("loan_id").agg(F.count(F.lit(1)).alias("perf_rows"))
    acq = accounts.groupBy("loan_id").agg(F.count(F.lit(1)).alias("acq_rows"))
    both = perf.select("loan_id", "perf_rows", F.lit(None).cast("bigint").alias("acq_rows")).unionByName(
        acq.select("loan_id", F.lit(None).cast("bigint").alias("perf_rows"), "acq_rows")
    )
    per_loan = both.groupBy("loan_id").agg(F.sum("perf_rows").alias("p"), F.sum("acq_rows").alias("a"))
    return per_loan.where(F.col("p").isNull() | F.col("a").isNull()).select(
        "loan_id",
        F.when(F.col("a").isNull(), F.lit("no_account")).otherwise(F.lit("no_history")).alias("side"),
        F.coalesce(F.col("p"), F.col("a")).cast("bigint").alias("rows"),
    )


def mark_gaps(panel: DataFrame) -> DataFrame:
    """Add ``__prev`` (previous month) and ``__gap`` (1 when not exactly one month later)."""
    prev = F.lag("rpt_period").over(month_window())
    return panel.withColumn("__prev", prev).withColumn(
        "__gap",
        F.when(F.col("__prev").isNotNull() & (months_apart(F.col("rpt_period"), F.col("__prev")) != 1), 1).otherwise(0),
    )


def gapped_flag(panel: DataFrame, name: str = "gapped") -> DataFrame:
    """Add a per-loan flag: 1 when any pair of consecutive months is not one month apart."""
    return mark_gaps(panel).withColumn(name, F.max("__gap").over(loan_window())).drop("__prev", "__gap")


def find_gapped_loans(panel: DataFrame) -> DataFrame:
    """One row per loan with a gap: gap count, missing months, and the month before the first gap."""
    marked = mark_gaps(panel)
    gap = F.col("__gap") == 1
    return (
        marked.groupBy("loan_id")
        .agg(
            F.count(F.when(gap, 1)).cast("bigint").alias("gaps"),
            F.sum(F.when(gap, months_apart(F.col("rpt_period"), F.col("__prev")) - 1)).cast("bigint").alias("missing_months"),
            F.min(F.when(gap, F.col("__prev"))).alias("first_gap_after"),
        )
        .where(F.col("gaps") > 0)
    )
