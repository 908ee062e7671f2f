"""Jobs that label defaults and check the raw tables.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. Jobs that publish a table write it under the run folder and return
the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.operators import encoding, labels, panel, quality
from arrears.plans import stages
from arrears.session import table_path, write_parquet


def build_dictionaries(spark: SparkSession, base: str) -> DataFrame:
    """Dense ids for the ten categorical columns; each dictionary is also written as its own table."""
    dicts = stages.dictionaries(spark, base)
    for feature, _ in encoding.ACCOUNT_CATEGORIES + encoding.PANEL_CATEGORIES:
        write_parquet(encoding.dictionary(dicts, feature), table_path(spark, f"dictionary_{feature}"))
    return dicts.select("feature", "label", "id")


def build_default_panel(spark: SparkSession, base: str) -> DataFrame:
    """Each loan-month with absorbing default flag, month counter, first default month and distance.

    Writes the servicer dictionary and the labelled panel as tables.
    """
    write_parquet(labels.servicer_dictionary(stages.dictionaries(spark, base)), table_path(spark, "dictionary_servicer"))
    return write_parquet(stages.default_panel(spark, base), table_path(spark, "default_panel"))


def default_rate_by_delinquency(spark: SparkSession, base: str) -> DataFrame:
    """Share of loan-months that default within a year, by current months past due."""
    return panel.default_rate_by_delinquency(stages.default_panel(spark, base))


def first_default_month(spark: SparkSession, base: str) -> DataFrame:
    """First month at 7+ months past due per loan, its status and the months before it."""
    base_rows = labels.base_panel(stages.performance(spark, base), stages.accounts(spark, base))
    return labels.first_default(base_rows)


def find_gapped_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans whose monthly history skips a month."""
    base_rows = labels.base_panel(stages.performance(spark, base), stages.accounts(spark, base))
    return quality.find_gapped_loans(base_rows)


def check_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """NULL keys and keys held by more than one row in the account and performance tables."""
    return quality.check_primary_keys(stages.accounts(spark, base), stages.performance(spark, base))


def orphan_and_empty_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans that appear in only one of the account and performance tables."""
    return quality.orphan_and_empty_loans(stages.accounts(spark, base), stages.performance(spark, base))


def collect_labelled_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans long and complete enough for a year of history and a year of target, with ``default_1y``."""
    return stages.collected(spark, base)


def split_loans(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Train, validation or test per loan from a seeded per-loan uniform number."""
    return stages.loan_split(spark, base, seed)


def balance_stats(spark: SparkSession, base: str) -> DataFrame:
    """Global mean and standard deviation of current balance used for scaling."""
    return stages.balance(spark, base)


def build_model_inputs(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """The gap-free, filled, encoded and scaled model panel, written partitioned by split."""
    return stages.model_inputs(spark, base, seed)


def export_account_matrix(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """One encoded account row per modelled loan, written with one folder per split."""
    return stages.account_matrix(spark, base, seed)


def category_cardinalities(spark: SparkSession, base: str) -> DataFrame:
    """Number of id values each account category takes among modelled loans."""
    return encoding.category_cardinalities(stages.account_matrix(spark, base))



