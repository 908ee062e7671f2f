"""Column expressions for the month-based calendars of loan panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_TEXT = r"^[0-9]{2}/[0-9]{4}$"
DAY_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_month(text: Column) -> Column:
    """``MM/YYYY`` to the first day of that month; NULL when not of that form or month not 1-12."""
    well_formed = text.rlike(MONTH_TEXT)
    month = F.substring(text, 1, 2).try_cast("int")
    ok = well_formed & month.between(1, 12)
    return F.when(ok, F.try_to_date(F.concat(F.lit("01/"), text), "dd/MM/yyyy"))


def parse_date(text: Column) -> Column:
    """``MM/DD/YYYY`` to a date; NULL when not of that form or not a real calendar day."""
    return F.when(text.rlike(DAY_TEXT), F.try_to_date(text, "MM/dd/yyyy"))


def month_key(date: Column) -> Column:
    """``year * 100 + month`` as int."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def month_index(date: Column, origin_year: int = 2000) -> Column:
    """0-based month number counted from January of ``origin_year``."""
    return ((F.year(date) - origin_year) * 12 + F.month(date) - 1).cast("int")


def yyyymm_to_date(key: Column) -> Column:
    """Inverse of :func:`month_key`: the first day of the month."""
    return F.make_date((key / 100).cast("int"), (key % 100).cast("int"), F.lit(1))


def format_month(key: Column) -> Column:
    """``yyyymm`` as ``YYYY-MM`` text."""
    return F.format_string("%04d-%02d", (key / 100).cast("int"), (key % 100).cast("int"))


def month_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Inclusive month starts from ``start`` to ``end`` with a 0-based ``month_index``."""
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end)
    return (
        spark.range(1)
        .select(
            F.posexplode(
                F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
            ).alias("month_index", "month")
        )
        .select("month", F.col("month_index").cast("int"), month_key(F.col("month")).alias("yyyymm"))
    )
