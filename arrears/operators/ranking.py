"""Exact running sums and positions over large groups without a single-task window.

A window ordered over a whole group runs in one task. Here every row first gets
a bucket that never decreases along the order. Bucket totals are small (groups
times buckets), so their exclusive running sums are cheap; the within-bucket
running sums are windows partitioned by group and bucket, spread over many
tasks. Adding the two gives the exact running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.session import broadcast_if_small, table_path, write_parquet

DEFAULT_BUCKETS = 1024


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    values: list[str],
    prefix: str = "cum_",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``<prefix><value>``: the running sum of each value in ``order_cols`` order per group.

    ``bucket`` must be non-decreasing along ``order_cols``. With
    ``inclusive=False`` the current row is left out (an exclusive prefix sum).
    """
    tagged = df.withColumn("__bucket", bucket)
    totals = tagged.groupBy(*group_cols, "__bucket").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    before = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "__bucket",
        *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}") for v in values],
    )
    joined = tagged.join(broadcast_if_small(offsets), [*group_cols, "__bucket"])
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*group_cols, "__bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    for v in values:
        joined = joined.withColumn(f"{prefix}{v}", F.col(f"__o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0)))
    return joined.drop("__bucket", *[f"__o_{v}" for v in values])


def ranked_sums(df: DataFrame, group_cols: list[str], by: str, values: list[str], descending: bool = False) -> DataFrame:
    """Add ``cum_<value>``, running sums along the number ``by``, and ``total_<value>``, sums over the group.

    Rows are shuffled into ranges of groups and numbers once and written with their
    range, so ``df`` runs a single time. Spark cuts the ranges by a sample and sizes
    them by bytes, so values crowded in a narrow range are spread like any others. A
    row then needs the sums of its own range up to it and the totals of earlier ranges.
    """
    spark = df.sparkSession
    order = F.col(by).desc() if descending else F.col(by).asc()
    ranged = df.repartitionByRange(*group_cols, order).withColumn("__range", F.spark_partition_id())
    placed = write_parquet(ranged, table_path(spark, "ranked"))
    totals = placed.groupBy(*group_cols, "__range").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "__range",
        *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}") for v in values],
        *[F.sum(f"__t_{v}").over(group).alias(f"total_{v}") for v in values],
    )
    within = Window.partitionBy(*group_cols, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *[F.sum(v).over(within).alias(f"__w_{v}") for v in values])
    return summed.join(offsets, [*group_cols, "__range"]).select(
        *df.columns,
        *[(F.col(f"__o_{v}") + F.col(f"__w_{v}")).alias(f"cum_{v}") for v in values],
        *[f"total_{v}" for v in values],
    )


def unit_bucket(u: Column, buckets: int = DEFAULT_BUCKETS, descending: bool = False) -> Column:
    """Bucket of a number in [0, 1]; values outside are clamped into the end buckets."""
    x = (F.lit(1.0) - u) if descending else u
    return F.least(F.greatest(F.floor(x * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def ordered_position(
    df: DataFrame,
    group_cols: list[str],
    u_col: str,
    tie_col: str,
    name: str = "position",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """0-based position of each row within its group, ordered by ``u_col`` (in [0, 1)) then ``tie_col``."""
    ones = df.withColumn("__one", F.lit(1))
    out = running_sums(
        ones,
        group_cols,
        [F.col(u_col), F.col(tie_col)],
        unit_bucket(F.col(u_col), buckets),
        ["__one"],
        prefix="__pos",
        inclusive=False,
    )
    return out.withColumnRenamed("__pos__one", name).drop("__one").withColumn(name, F.col(name).cast("bigint"))
