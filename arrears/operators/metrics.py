"""Quality of monthly default scores: log loss, ROC, AUC, average precision and cut-off reports.

Ranking metrics are built on a score ladder: rows are first reduced to one row
per group and distinct score (so ties enter together and a heavily repeated
score is one row), then cumulative counts from the highest score down are
computed as running sums over ranges of scores, never with one window over a whole
group. The scores themselves are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions import floored_log
from arrears.operators.ranking import ranked_sums

# Current-state segments reported separately, besides 'all'.
STATE_SEGMENTS = list(range(7))


def binary_log_loss(scores: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Mean binary cross-entropy per group, each log floored at -100."""
    group_cols = group_cols or ["run_id"]
    t = F.col("target").cast("double")
    s = F.col("score")
    loss = -(t * floored_log(s) + (F.lit(1.0) - t) * floored_log(F.lit(1.0) - s))
    return scores.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(loss).alias("log_loss")
    )


def score_ladder(
    df: DataFrame,
    group_cols: list[str],
    score: Column,
    positive: Column,
) -> DataFrame:
    """Per group and distinct score: ``pos``, ``neg``, counts at or above it and group totals.

    Columns: group columns, ``score``, ``pos``, ``neg``, ``cum_pos``, ``cum_neg``
    (rows with score >= this one), ``P`` and ``N`` (group totals).
    """
    per_score = df.groupBy(*group_cols, score.alias("score")).agg(
        F.count(F.when(positive, 1)).cast("bigint").alias("pos"),
        F.count(F.when(~positive | positive.isNull(), 1)).cast("bigint").alias("neg"),
    )
    ladder = ranked_sums(per_score, group_cols, "score", ["pos", "neg"], descending=True)
    return ladder.withColumnsRenamed({"total_pos": "P", "total_neg": "N"})


def roc_points(ladder: DataFrame, group_cols: list[str]) -> DataFrame:
    """One ROC point per distinct score: rates of positives and negatives scoring at or above it."""
    return ladder.select(
        *group_cols,
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
    )


def auc(ladder: DataFrame, group_cols: list[str]) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting one half.

    Per group: ``rows``, ``positives`` and ``auc`` (NULL without both classes).
    """
    pairs = F.col("pos") * (F.col("N") - F.col("cum_neg")) + F.lit(0.5) * F.col("pos") * F.col("neg")
    per_group = ladder.groupBy(*group_cols).agg(
        F.sum(pairs.cast("double")).alias("__wins"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return per_group.select(
        *group_cols,
        (F.col("P") + F.col("N")).cast("bigint").alias("rows"),
        F.col("P").cast("bigint").alias("positives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__wins") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
    )


def average_precision(ladder: DataFrame, group_cols: list[str]) -> DataFrame:
    """Step-wise average precision: sum over distinct scores of recall step times precision."""
    step = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    return ladder.groupBy(*group_cols).agg(
        F.when(F.first("P") > 0, F.sum(F.when(F.col("pos") > 0, step).otherwise(F.lit(0.0)))).alias("average_precision")
    )


def with_state_segments(scores: DataFrame, state_col: str = "state") -> DataFrame:
    """Each row once under its state segment ('0'..'6') and once under 'all'."""
    own = F.when(F.col(state_col).isin(*STATE_SEGMENTS), F.col(state_col).cast("string"))
    return scores.withColumn("segment", F.explode(F.array(own, F.lit("all")))).where(F.col("segment").isNotNull())


def classification_report(scores: DataFrame, cutoff: float = 0.5, group_cols: list[str] | None = None) -> DataFrame:
    """Counts, precision, recall and F1 of ``score > cutoff`` per group; 0 where a denominator is 0."""
    group_cols = group_cols or ["run_id", "segment"]
    predicted = F.col("score") > F.lit(cutoff)
    actual = F.col("target") == 1
    counts = scores.groupBy(*group_cols).agg(
        F.count(F.when(predicted & actual, 1)).cast("bigint").alias("tp"),
        F.count(F.when(predicted & ~actual, 1)).cast("bigint").alias("fp"),
        F.count(F.when(~predicted & actual, 1)).cast("bigint").alias("fn"),
    )
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(0.0))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(F.lit(0.0))
    with_pr = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return with_pr.withColumn("f1", f1)
