"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: A run of the characters that separate words: space, tab and the line breaks.
BLANKS = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    A plain column that is used inside a higher-order function may be computed
    again for every element; a lambda variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``combine``.

    Works by doubling: log2(n) passes over the array instead of one append per
    element, which would copy a long array n times.
    """

    def widen(so_far: Column, power: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            so_far,
            lambda x, i: F.when(i >= step, combine(x, F.get(so_far, i - step))).otherwise(x),
        )

    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(values))))
    return F.aggregate(passes, values, widen)


def words_of(text: Column) -> Column:
    """Words between blanks; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


@contextmanager
def texts_per_batch(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs that run meanwhile hand Python workers at most ``rows`` rows at a time.

    Spark's default of 10,000 suits rows of numbers. As many whole texts take tens of
    megabytes several times over, in the executor and in its worker.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
