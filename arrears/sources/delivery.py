"""Merging a parsed delivery into an existing panel by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PANEL_KEY = ["loan_id", "rpt_period"]


def latest_per_key(delivery: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One delivery row per key: the one from the greatest file name, then the greatest line number.

    A keyed ``max_by`` aggregation: partial aggregation keeps one candidate per
    key on the map side, so a key repeated in many lines never piles up in one task.
    """
    key = key or PANEL_KEY
    cols = [c for c in delivery.columns if c not in key]
    best = delivery.groupBy(*key).agg(
        F.max_by(F.struct(*cols), F.struct("file_name", "line_no")).alias("__row")
    )
    return best.select(*key, *[F.col(f"__row.{c}").alias(c) for c in cols])


def merge_delivery(table: DataFrame, delivery: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Delivery rows replace every table row with the same key; other table rows stay, repeats included."""
    key = key or PANEL_KEY
    newest = latest_per_key(delivery, key).select(*table.columns)
    untouched = table.join(newest.select(*key), key, "left_anti")
    return newest.unionByName(untouched)
