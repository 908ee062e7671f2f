"""Dictionaries that turn categorical text into dense integer ids.

Ids number the distinct non-NULL labels of a column from 1 in binary string
order; 0 is reserved for a missing or unknown label. Labels are kept exactly as
delivered: values that differ only in case or spaces are different labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.session import broadcast_if_small

# Account columns that are encoded, with the id column each becomes, in model order.
ACCOUNT_CATEGORIES: list[tuple[str, str]] = [
    ("state", "state_id"),
    ("purpose", "purpose_id"),
    ("mi_type", "mi_type_id"),
    ("occupancy_status", "occupancy_status_id"),
    ("product_type", "product_type_id"),
    ("property_type", "property_type_id"),
    ("seller_name", "seller_id"),
    ("zip3", "zip3_id"),
]
# Monthly panel columns that are encoded.
PANEL_CATEGORIES: list[tuple[str, str]] = [("msa", "msa_id"), ("servicer_name", "servicer_id")]

ACCOUNT_ID_COLUMNS = [id_col for _, id_col in ACCOUNT_CATEGORIES]


def number_labels(values: DataFrame) -> DataFrame:
    """``(feature, label)`` rows to ``(feature, label, id)`` with ids from 1 per feature.

    The input is reduced to distinct labels first (map-side partial aggregation),
    so the numbering window only sees one row per label.
    """
    distinct = values.where(F.col("label").isNotNull()).distinct()
    order = Window.partitionBy("feature").orderBy("label")
    return distinct.select("feature", "label", F.row_number().over(order).cast("int").alias("id"))


def category_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` of ``df`` into ``(feature, label)`` rows."""
    return df.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        ids=[], values=columns, variableColumnName="feature", valueColumnName="label"
    )


def build_dictionaries(accounts: DataFrame, performance: DataFrame) -> DataFrame:
    """The ten dictionaries as one ``(feature, label, id)`` table."""
    account_values = category_values(accounts, [c for c, _ in ACCOUNT_CATEGORIES])
    panel_values = category_values(performance, [c for c, _ in PANEL_CATEGORIES])
    return number_labels(account_values.unionByName(panel_values))


def dictionary(dictionaries: DataFrame, feature: str) -> DataFrame:
    """One feature's ``(id, label)`` table."""
    return dictionaries.where(F.col("feature") == feature).select("id", "label")


def encode(df: DataFrame, dictionaries: DataFrame, column: str, id_col: str, feature: str | None = None) -> DataFrame:
    """Left-join ``column`` to its dictionary id; NULL or unknown labels become 0.

    The dictionary is broadcast after a size check, so the join keeps the
    partitioning of ``df``.
    """
    lookup = dictionary(dictionaries, feature or column).select(
        F.col("label").alias(f"__{column}_label"), F.col("id").alias(f"__{id_col}")
    )
    joined = df.join(
        broadcast_if_small(lookup), df[column] == lookup[f"__{column}_label"], "left"
    )
    return joined.withColumn(id_col, F.coalesce(F.col(f"__{id_col}"), F.lit(0)).cast("int")).drop(
        f"__{column}_label", f"__{id_col}"
    )


def encode_accounts(accounts: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace the eight account categories by their ids (NULL or unknown as 0)."""
    out = accounts
    for column, id_col in ACCOUNT_CATEGORIES:
        out = encode(out, dictionaries, column, id_col)
    return out


def category_cardinalities(encoded_accounts: DataFrame) -> DataFrame:
    """Largest id + 1 of each account id column: the input size a model needs."""
    row = encoded_accounts.agg(
        *[(F.max(c) + 1).cast("int").alias(c) for c in ACCOUNT_ID_COLUMNS]
    )
    return row.unpivot(ids=[], values=ACCOUNT_ID_COLUMNS, variableColumnName="feature", valueColumnName="cardinality")
