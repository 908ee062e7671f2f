"""Job that turns raw macroeconomic observations into the monthly model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.plans import stages
from arrears.session import table_path, write_parquet


def build_macro_table(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free monthly table of 14 standardized series over 2000-01 to 2018-03, written as a table."""
    return write_parquet(stages.macro_table(spark, base), table_path(spark, "macro_table"))
