"""Shared pipeline stages, each written once per session and input folder.

A job asks for the stages it needs; the first job to ask writes the stage table
under the run folder (cutting the lineage there) and later jobs read it back.
Stages are keyed by input folder and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.operators import encoding, labels, macros, panel, sampling, sequences
from arrears.session import input_version, read_table, stage
from arrears.sources import exports


#: Tables from which the stages and models of loans are built.
LOAN_TABLES = ("acquisition", "performance", "macro_observations")


def source_key(base: str, tables: tuple[str, ...] = LOAN_TABLES) -> str:
    """Input folder and the version of some tables in it: later jobs see changes of those, and no others."""
    folder = base.rstrip("/")
    return f"{folder}@{input_version(SparkSession.active(), f'{folder}/{{{",".join(tables)}}}.parquet')}"


def accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "acquisition")


def performance(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "performance")


def dictionaries(spark: SparkSession, base: str) -> DataFrame:
    """The ten dictionaries as ``(feature, label, id)``."""
    return stage(
        spark,
        "dictionaries",
        (source_key(base),),
        lambda: encoding.build_dictionaries(accounts(spark, base), performance(spark, base)),
    )


def default_panel(spark: SparkSession, base: str) -> DataFrame:
    """The labelled panel."""
    return stage(
        spark,
        "default_panel",
        (source_key(base),),
        lambda: labels.build_default_panel(performance(spark, base), accounts(spark, base), dictionaries(spark, base)),
    )


def collected(spark: SparkSession, base: str) -> DataFrame:
    """Labelled loans long and complete enough, with ``default_1y``."""
    return stage(
        spark,
        "collected",
        (source_key(base),),
        lambda: panel.collect_labelled_loans(default_panel(spark, base)),
    )


def loan_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return stage(
        spark,
        "loan_split",
        (source_key(base), seed),
        lambda: panel.split_loans(collected(spark, base), seed),
    )


def balance(spark: SparkSession, base: str) -> DataFrame:
    return panel.balance_stats(collected(spark, base))


def model_inputs(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """The 15-column model panel, stored partitioned by split."""
    return stage(
        spark,
        "model_inputs",
        (source_key(base), seed),
        lambda: panel.build_model_inputs(collected(spark, base), dictionaries(spark, base), balance(spark, base), seed),
        partition_by=["train_valid_test_ind"],
    )


def account_matrix(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """One encoded account row per modelled loan."""

    def build() -> DataFrame:
        loans = model_inputs(spark, base, seed).select("loan_id").distinct()
        split = loan_split(spark, base, seed).select(
            F.col("loan_id").cast("bigint").alias("loan_id"), "acq_def_ind", "r", "train_valid_test_ind"
        )
        accts = panel.distinct_accounts(accounts(spark, base)).withColumn(
            "loan_id", F.col("loan_id").cast("bigint")
        )
        encoded = encoding.encode_accounts(accts.join(loans, "loan_id", "left_semi"), dictionaries(spark, base))
        return encoded.join(split, "loan_id").select(
            "loan_id", "train_valid_test_ind", "acq_def_ind", "r", *encoding.ACCOUNT_ID_COLUMNS
        )

    return stage(spark, "account_matrix", (source_key(base), seed), build, partition_by=["train_valid_test_ind"])


def sequence_shards(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """The model panel written as 50 shards, partitioned by split and shard, sorted within files."""
    return stage(
        spark,
        "sequence_shards",
        (source_key(base), seed),
        lambda: exports.shard_layout(model_inputs(spark, base, seed)),
        partition_by=["train_valid_test_ind", "shard"],
    )


def loan_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Per loan: split, ever-default flag and row counts before and after truncation."""
    return stage(spark, "loan_lengths", (source_key(base),), lambda: sampling.loan_lengths(sequence_shards(spark, base)))


def downsampled(spark: SparkSession, base: str, ratio: float, seed: int = 7) -> DataFrame:
    """Trainable loans after exact downsampling of non-defaulters."""
    return stage(
        spark,
        "downsampled",
        (source_key(base), float(ratio), seed),
        lambda: sampling.downsample_negatives(sampling.trainable_loans(loan_lengths(spark, base)), ratio, seed),
    )


def macro_table(spark: SparkSession, base: str) -> DataFrame:
    """The standardized monthly macro table."""
    return _macro(spark, base)[0]


def macro_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-series mean and standard deviation behind the macro table."""
    return _macro(spark, base)[1]


def _macro(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    built: dict[str, DataFrame] = {}

    def parts() -> tuple[DataFrame, DataFrame]:
        if not built:
            table, stats = macros.build_macro_table(spark, read_table(spark, base, "macro_observations"))
            built["table"], built["stats"] = table, stats
        return built["table"], built["stats"]

    key = (source_key(base, ("macro_observations",)),)
    stats = stage(spark, "macro_stats", key, lambda: parts()[1])
    table = stage(spark, "macro_table", key, lambda: parts()[0])
    return table, stats


def packed(spark: SparkSession, base: str) -> DataFrame:
    """Each modelled loan's truncated months as one ordered array, beside its account ids."""
    return stage(
        spark,
        "packed",
        (source_key(base),),
        lambda: sequences.pack_sequences(sequence_shards(spark, base), account_matrix(spark, base)),
    )


def examples(
    spark: SparkSession, base: str, layout: str, k: int, with_macros: bool = False, future_macros: bool = False
) -> DataFrame:
    """Training examples of one feature layout and state count, stored partitioned by split."""

    def build() -> DataFrame:
        return sequences.examples_from_packed(
            packed(spark, base),
            account_matrix(spark, base),
            layout=layout,
            k=k,
            macros=macro_table(spark, base) if with_macros else None,
            future_macros=future_macros,
        )

    return stage(
        spark,
        "examples",
        (source_key(base), layout, k, with_macros, future_macros),
        build,
        partition_by=["train_valid_test_ind"],
    )


def monthly_examples(spark: SparkSession, base: str) -> DataFrame:
    """Monthly PD sequences (8 state indicators and three base values per month), by split."""
    return stage(
        spark,
        "monthly_examples",
        (source_key(base),),
        lambda: sequences.monthly_pd_examples(sequence_shards(spark, base)),
        partition_by=["train_valid_test_ind"],
    )
