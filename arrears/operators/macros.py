"""Monthly macroeconomic table: exact month-start matching, gap filling and standardization.

Work runs in long form, one row per series and month, partitioned by series, and
is pivoted to one column per series only at the end. The calendar and series
list are fixed in size, so they are safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.functions import month_calendar

# The 14 modelled series, in the column order of the macro table.
MACRO_SERIES = [
    "CSUSHPINSA",
    "A191RL1Q225SBEA",
    "A191RP1Q027SBEA",
    "A067RL1Q156SBEA",
    "A067RP1Q027SBEA",
    "UNRATE",
    "CPALTT01USQ659N",
    "TB3MS",
    "GS5",
    "GS10",
    "BAMLC0A4CBBBEY",
    "MORTGAGE30US",
    "MPRIME",
    "VIXCLS",
]
MACRO_COLUMNS = [s.lower() for s in MACRO_SERIES]
# The calendar the macro table covers.
CALENDAR_START = "2000-01-01"
CALENDAR_END = "2018-03-01"


def series_frame(spark: SparkSession, series: list[str] | None = None) -> DataFrame:
    series = series or MACRO_SERIES
    return spark.createDataFrame([(s, i) for i, s in enumerate(series)], "series_id string, series_pos int")


def align_to_calendar(observations: DataFrame, calendar: DataFrame, series: DataFrame) -> DataFrame:
    """One row per series and month start; the value is the observation dated exactly that day.

    Observations on other days are not used; NULL values count as missing.
    """
    obs = (
        observations.where(F.col("value").isNotNull())
        .join(F.broadcast(series.select("series_id")), "series_id", "left_semi")
        .groupBy("series_id", F.col("obs_date").alias("month"))
        .agg(F.max("value").alias("value"))
    )
    grid = F.broadcast(calendar).crossJoin(F.broadcast(series))
    return grid.join(obs, ["series_id", "month"], "left")


def fill_series(long: DataFrame) -> DataFrame:
    """Forward fill each series from earlier months, then leading months from the earliest later value."""
    forward = Window.partitionBy("series_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy("series_id").orderBy(F.col("month").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return long.withColumn("value", F.last("value", ignorenulls=True).over(forward)).withColumn(
        "value", F.last("value", ignorenulls=True).over(backward)
    )


def series_stats(filled: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each filled series over the calendar."""
    return filled.groupBy("series_id").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))


def standardize(long: DataFrame, stats: DataFrame) -> DataFrame:
    """``(value - mean) / sd`` per series."""
    return long.join(F.broadcast(stats), "series_id").withColumn(
        "value", F.try_divide(F.col("value") - F.col("mean"), F.col("sd"))
    )


def to_wide(long: DataFrame, series: list[str] | None = None) -> DataFrame:
    """One row per month with one column per series, in ``series`` order."""
    series = series or MACRO_SERIES
    wide = long.groupBy("month", "month_index", "yyyymm").pivot("series_id", series).agg(F.first("value"))
    return wide.select("month", "month_index", "yyyymm", *[F.col(s).alias(s.lower()) for s in series])


def build_macro_table(
    spark: SparkSession,
    observations: DataFrame,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    series: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The standardized monthly table and the per-series statistics used to standardize it."""
    calendar = month_calendar(spark, start, end)
    filled = fill_series(align_to_calendar(observations, calendar, series_frame(spark, series)))
    stats = series_stats(filled)
    return to_wide(standardize(filled, stats), series), stats


def scenario_paths(
    scenarios: DataFrame, stats: DataFrame, first_month: str, horizon: int = 12, series: list[str] | None = None
) -> DataFrame:
    """Per scenario, ``future_macros``: ``horizon`` months from ``first_month``, each the series in table order.

    Values are standardized with the statistics of the macro table. A month or
    series missing from a scenario is an error. The scenario table is small
    (scenarios x months x series).
    """
    from arrears.functions import months_apart

    series = series or MACRO_SERIES
    positions = series_frame(scenarios.sparkSession, series)
    h = months_apart(F.col("month"), F.lit(first_month).cast("date")) + 1
    z = (
        scenarios.join(F.broadcast(positions), "series_id")
        .join(F.broadcast(stats), "series_id")
        .withColumn("h", h.cast("int"))
        .where(F.col("h").between(1, horizon))
        .withColumn("z", F.try_divide(F.col("value") - F.col("mean"), F.col("sd")))
    )
    per_month = z.groupBy("scenario_id", "h").agg(F.sort_array(F.collect_list(F.struct("series_pos", "z"))).alias("v"))
    month_vec = F.when(
        F.size("v") != len(series), F.raise_error(F.lit("a scenario month lacks a modelled series"))
    ).otherwise(F.transform("v", lambda x: x["z"]))
    per_scenario = per_month.select("scenario_id", "h", month_vec.alias("values")).groupBy("scenario_id").agg(
        F.sort_array(F.collect_list(F.struct("h", "values"))).alias("p")
    )
    path = F.when(F.size("p") != horizon, F.raise_error(F.lit("a scenario lacks a forecast month"))).otherwise(
        F.transform("p", lambda x: x["values"])
    )
    return per_scenario.select("scenario_id", path.alias("future_macros"))
