"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.session import table_path, write_parquet


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the smallest node it is connected with.

    Each round hangs a node's larger neighbours, then its smaller ones and itself,
    on its smallest neighbour, until every component is a star. Rounds grow with the
    logarithm of the longest path, each is as large as the links, and each is written
    out, so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def store(pairs: DataFrame) -> DataFrame:
        return write_parquet(pairs.where("a != b").distinct(), table_path(spark, "components"))

    def hang(pairs: DataFrame) -> DataFrame:
        """Every neighbour b of a, with a's smallest neighbour or a itself."""
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return pairs.join(least, "a")

    stars = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = store(hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = hang(large)
        stars = store(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                small.select("a", F.col("least").alias("b"))
            )
        )
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
