"""Jobs that pack loan histories into sequences and build training examples.

All of them start from the exported shards and the account matrix, so they
share those stages with the export jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.operators import sequences
from arrears.plans import exports, stages

# Feature width of the nine-state point-in-time layout: 6 base values, 14 macros, 9 indicators.
MACRO_EOS_WIDTH = 29


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each loan's truncated months as one time-ordered array beside its encoded account ids."""
    return stages.packed(spark, base)


def split_history_target(spark: SparkSession, base: str) -> DataFrame:
    """History length and end, last state and the last 12 nine-class states of each trainable loan."""
    return sequences.split_history_target(stages.packed(spark, base), k=9)


def monthly_pd_examples(spark: SparkSession, base: str) -> DataFrame:
    """Per loan: 11 monthly features (8 state indicators, age, rate, balance) and ``default_1y``."""
    return stages.monthly_examples(spark, base)


def basic_horizon_examples(spark: SparkSession, base: str) -> DataFrame:
    """19 state indicators plus three base values per history month; 12 target states in 19 classes."""
    return sequences.basic_examples(stages.examples(spark, base, "basic", 19))


def indexed_horizon_examples(spark: SparkSession, base: str) -> DataFrame:
    """Six base values plus 19 state indicators per month, per-step ids and account ids."""
    return sequences.indexed_examples(stages.examples(spark, base, "indexed", 19))


def macro_examples(spark: SparkSession, base: str) -> DataFrame:
    """As the indexed examples, with the month's 14 standardized macro series: 39 features."""
    return sequences.indexed_examples(stages.examples(spark, base, "macro", 19, with_macros=True))


def macro_eos_examples(spark: SparkSession, base: str) -> DataFrame:
    """Nine-state point-in-time examples: 6 base values, 14 macros and 9 state indicators."""
    return sequences.indexed_examples(stages.examples(spark, base, "macro", 9, with_macros=True))


def scenario_examples(spark: SparkSession, base: str) -> DataFrame:
    """Nine-state point-in-time examples plus the realised 12-by-14 macro path of the target months."""
    return sequences.scenario_columns(stages.examples(spark, base, "macro", 9, with_macros=True, future_macros=True))


def pad_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Training batches of split 0, each loan's history right-padded with zero vectors to its batch's longest."""
    batches = exports.assign_batches(spark, base)
    return sequences.pad_batches(macro_eos_examples(spark, base), batches, MACRO_EOS_WIDTH)


def summarize_history(spark: SparkSession, base: str) -> DataFrame:
    """Lags, trailing maxima, delinquent-month counts and trailing mean balance per loan-month."""
    return sequences.summarize_history(stages.model_inputs(spark, base))
