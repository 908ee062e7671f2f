"""Default labelling of the monthly performance panel.

The base panel keeps performance rows of known loans, counts exact repeated rows
once and leaves out any loan that reports two different rows for one month.
Labelling then runs as window functions over each loan's months, all
partitioned by ``loan_id`` so Spark plans them behind one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import (
    default_distance,
    default_flag,
    default_label,
    parse_delinquency,
)
from arrears.operators.encoding import dictionary, encode



def loan_window(key: str = "loan_id") -> Window:
    """All months of one loan."""
    return Window.partitionBy(key)


def month_window(key: str = "loan_id", period: str = "rpt_period") -> Window:
    """A loan's months in time order."""
    return Window.partitionBy(key).orderBy(period)


def running_window(key: str = "loan_id", period: str = "rpt_period") -> Window:
    """From a loan's first month through the current one."""
    return month_window(key, period).rowsBetween(Window.unboundedPreceding, Window.currentRow)


LABELLED_COLUMNS = [
    "loan_id",
    "rpt_period",
    "servicer_id",
    "def_ind",
    "load_period_cnt",
    "default_period",
    "default_dist",
    "dlq",
    "age",
    "int_rate",
    "current_upb",
    "months_to_maturity",
    "msa",
    "modification_flag",
]


#: Panel rows that a task holds at most, on average, to find copies among them.
TASK_MONTHS = 250_000


def by_loan(performance: DataFrame) -> DataFrame:
    """Deal rows out by loan, to more tasks the more rows there are, so that tasks don't grow with the panel."""
    spark = performance.sparkSession
    tasks = performance.count() // TASK_MONTHS + 1
    if tasks <= spark.sparkContext.defaultParallelism:
        return performance.repartition("loan_id")
    return performance.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "loan_id")


def distinct_months(performance: DataFrame) -> DataFrame:
    """Exact repeats of panel rows once.

    Rows are dealt out by loan first. Each task then drops the copies among a bounded share of
    the loans, and loan windows need no further exchange. Combining copies before the
    exchange would hold all rows of a large file in memory, as few of them repeat.
    """
    return by_loan(performance).dropDuplicates()


def keep_known_loans(panel: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop panel rows of loans with no account row (a semi join: no account column is taken)."""
    return panel.join(accounts.select("loan_id"), "loan_id", "left_semi")


def drop_conflicting_loans(panel: DataFrame) -> DataFrame:
    """Leave out every loan that has two different rows for one month.

    Exact repeats must already be removed. A repeated month shows up as a row
    whose predecessor in month order has the same month.
    """
    repeated = (F.lag("rpt_period").over(month_window()) == F.col("rpt_period")).cast("int")
    flagged = panel.withColumn("__repeat", F.coalesce(repeated, F.lit(0)))
    return flagged.withColumn("__conflict", F.max("__repeat").over(loan_window())).where(
        F.col("__conflict") == 0
    ).drop("__repeat", "__conflict")


def base_panel(performance: DataFrame, accounts: DataFrame) -> DataFrame:
    """Known loans' rows, exact repeats once, conflicting loans left out, with ``dlq``."""
    known = keep_known_loans(distinct_months(performance), accounts)
    return drop_conflicting_loans(known).withColumn("dlq", parse_delinquency(F.col("del")))


def label_defaults(panel: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add servicer id, absorbing default flag, month counter, first default month and distance."""
    flag = default_flag(F.col("dlq"))
    labelled = (
        panel.withColumn(
            "__servicer_name", F.last("servicer_name", ignorenulls=True).over(running_window())
        )
        .withColumn("def_ind", F.max(flag).over(running_window()).cast("int"))
        .withColumn("load_period_cnt", F.row_number().over(month_window()).cast("int"))
        .withColumn("default_period", F.min(F.when(flag == 1, F.col("rpt_period"))).over(loan_window()))
        .withColumn("default_dist", default_distance(F.col("rpt_period"), F.col("default_period")).cast("int"))
    )
    with_id = encode(labelled, dictionaries, "__servicer_name", "servicer_id", feature="servicer_name")
    with_id = with_id.withColumn(
        "servicer_id", F.when(F.col("__servicer_name").isNotNull(), F.col("servicer_id")).cast("int")
    )
    return with_id.select(*LABELLED_COLUMNS)


def build_default_panel(performance: DataFrame, accounts: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """The labelled panel: one row per kept loan-month."""
    return label_defaults(base_panel(performance, accounts), dictionaries)


def servicer_dictionary(dictionaries: DataFrame) -> DataFrame:
    """The servicer ``(id, label)`` table used by :func:`label_defaults`."""
    return dictionary(dictionaries, "servicer_name")


def add_default_label(labelled: DataFrame, horizon: int = 12) -> DataFrame:
    """``default_1y``: 1 from ``horizon`` months before the first default onwards."""
    return labelled.withColumn("default_1y", default_label(F.col("default_dist"), horizon).cast("int"))


def first_default(base: DataFrame, threshold: int = 7) -> DataFrame:
    """Per loan that ever reaches ``threshold`` months past due: first such month and what came before.

    ``default_dlq`` is the status in that month (it can exceed the threshold);
    ``rows_before`` counts the loan's earlier months.
    """
    hit = F.col("dlq") >= threshold
    marked = base.withColumn("__first", F.min(F.when(hit, F.col("rpt_period"))).over(loan_window())).where(
        F.col("__first").isNotNull()
    )
    return marked.groupBy("loan_id").agg(
        F.first("__first").alias("default_period"),
        F.max(F.when(F.col("rpt_period") == F.col("__first"), F.col("dlq"))).cast("int").alias("default_dlq"),
        F.count(F.when(F.col("rpt_period") < F.col("__first"), 1)).cast("bigint").alias("rows_before"),
    )
