"""Jobs that report on the whole portfolio: roll rates, vintages, losses and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.operators import portfolio
from arrears.plans import stages
from arrears.session import read_table


def transition_matrix_report(spark: SparkSession, base: str) -> DataFrame:
    """Roll rates: share of loans moving from each delinquency state to each other within a month, by year."""
    return portfolio.transition_matrix_report(stages.default_panel(spark, base))


def vintage_default_curves(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative default rate by month since origination, per origination quarter."""
    return portfolio.vintage_default_curves(stages.default_panel(spark, base), stages.accounts(spark, base))


def loss_severity(spark: SparkSession, base: str) -> DataFrame:
    """Loss given default by year of liquidation."""
    return portfolio.loss_severity(stages.performance(spark, base))


def calibration_by_period(spark: SparkSession, base: str, first: str = "2007-12", last: str = "2009-12") -> DataFrame:
    """Predicted against realised default rates by score band, inside and outside a crisis."""
    return portfolio.calibration_by_period(read_table(spark, base, "monthly_scores"), first, last)
