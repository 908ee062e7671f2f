"""Jobs that evaluate earlier model runs from their logged scores, forecasts and fit histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import month_key
from arrears.operators import forecasts as fc
from arrears.operators import metrics, training_logs
from arrears.session import read_table, table_path, write_parquet


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "monthly_scores")


def _forecasts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "state_forecasts")


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fit_history")


def binary_log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Mean binary cross-entropy of monthly default scores per model run."""
    return metrics.binary_log_loss(_scores(spark, base))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of monthly default scores, one per distinct score, per run."""
    ladder = metrics.score_ladder(_scores(spark, base), ["run_id"], F.col("score"), F.col("target") == 1)
    return metrics.roc_points(ladder, ["run_id"])


def auc_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """ROC area per run for each current delinquency state 0-6 and for all rows."""
    segmented = metrics.with_state_segments(_scores(spark, base))
    ladder = metrics.score_ladder(segmented, ["run_id", "segment"], F.col("score"), F.col("target") == 1)
    return metrics.auc(ladder, ["run_id", "segment"])


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Step-wise average precision of monthly default scores per run."""
    ladder = metrics.score_ladder(_scores(spark, base), ["run_id"], F.col("score"), F.col("target") == 1)
    return metrics.average_precision(ladder, ["run_id"])


def classification_report(spark: SparkSession, base: str, cutoff: float = 0.5) -> DataFrame:
    """Precision, recall and F1 at a score cut-off, per current state and overall."""
    return metrics.classification_report(metrics.with_state_segments(_scores(spark, base)), cutoff)


def sequence_log_loss(
    spark: SparkSession, base: str, weights: list[float] | None = None, ignore: int | None = None
) -> DataFrame:
    """Cross-entropy of 12-month state forecasts summed over horizons, averaged over loans, per run."""
    return fc.sequence_log_loss(_forecasts(spark, base), weights, ignore)


def predicted_path(spark: SparkSession, base: str) -> DataFrame:
    """Most likely state at each horizon and whether the loan is predicted to default within the year."""
    return fc.predicted_path(_forecasts(spark, base)).select(
        "run_id", "loan_id", "horizon", "predicted_state", "predicted_default", "target"
    )


def horizon_pd(spark: SparkSession, base: str) -> DataFrame:
    """Probability of default or later at each forecast horizon."""
    return fc.horizon_pd(_forecasts(spark, base)).select("run_id", "loan_id", "horizon", "pd_h")


def pd_term_structure(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio mean PD per month ahead and run."""
    return fc.pd_term_structure(_forecasts(spark, base))


def one_year_pd(spark: SparkSession, base: str) -> DataFrame:
    """Loan-level one-year default score and realised outcome."""
    return fc.one_year_pd(_forecasts(spark, base))


def auc_by_state_and_horizon(spark: SparkSession, base: str) -> DataFrame:
    """One-versus-rest ROC area for every forecast state and horizon, per run."""
    return fc.auc_by_state_and_horizon(_forecasts(spark, base))


def find_paths(spark: SparkSession, base: str, conditions: list[tuple[int, str, str, int]] | None = None) -> DataFrame:
    """Loans whose actual or predicted states meet the conditions (default: missed defaults at 12 months)."""
    return fc.find_paths(_forecasts(spark, base), conditions)


def forecast_matrix(spark: SparkSession, base: str, chosen: DataFrame | None = None) -> DataFrame:
    """State-by-horizon probabilities for chosen loans (default: the missed defaults)."""
    forecasts = _forecasts(spark, base)
    if chosen is None:
        chosen = fc.find_paths(forecasts)
    return fc.forecast_matrix(forecasts, chosen)


def state_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of true states per horizon and run."""
    return fc.state_distribution(_forecasts(spark, base))


def loss_curves(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """Smoothed, log-scaled training and validation loss per round of each logged fit."""
    return training_logs.loss_curves(_history(spark, base), n)


def early_stop_round(spark: SparkSession, base: str) -> DataFrame:
    """Round at which each logged fit should have stopped."""
    return training_logs.early_stop_round(_history(spark, base))


def best_trial(spark: SparkSession, base: str) -> DataFrame:
    """The logged run and round with the lowest validation loss."""
    return training_logs.best_trial(_history(spark, base))


def export_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Write monthly scores as a Parquet table and state forecasts as delimited text with a header.

    Returns the scores table as written.
    """
    scores = _scores(spark, base).select(
        "run_id", "loan_id", month_key(F.col("rpt_period")).alias("yyyymm"), "target", "score", "state"
    )
    written = write_parquet(scores, table_path(spark, "monthly_scores_export"))
    forecasts = _forecasts(spark, base)
    flat = forecasts.select(
        "run_id",
        "loan_id",
        F.date_format("as_of_month", "yyyy-MM-dd").alias("as_of_month"),
        "horizon",
        *[F.get("probs", i).alias(f"p{i}") for i in range(fc.FORECAST_STATES)],
        "target",
        "last_state",
    )
    flat.write.mode("errorifexists").option("header", True).option("sep", "|").csv(table_path(spark, "state_forecasts_text"))
    return written
