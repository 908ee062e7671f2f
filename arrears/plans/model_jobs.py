"""Jobs that fit, save and apply the default and state-forecast models.

Every fit trains on split 0 loans (after exact downsampling where the job says
so) and scores split 2 loans, never downsampled. Fitted models are saved under
the run folder; a job that applies a model loads the saved one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.functions import tail_mass
from arrears.models import categories, forecast, monthly_pd, registry, transitions
from arrears.models.forecast import HorizonSpec
from arrears.operators import sequences
from arrears.operators.macros import scenario_paths
from arrears.plans import stages
from arrears.session import broadcast_if_small, read_table, stage, table_path, write_parquet

# Split numbers.
TRAIN, VALID, TEST = 0, 1, 2
# Last month of the data and first month of a forecast from it.
DATA_END = 201803
FORECAST_START = "2018-04-01"


def _train_loans(spark: SparkSession, base: str, ratio: float, split: int = TRAIN) -> DataFrame:
    return stages.downsampled(spark, base, ratio).where(F.col("split") == split).select("loan_id")


def _monthly_rows(spark: SparkSession, base: str) -> DataFrame:
    return stage(
        spark,
        "monthly_rows",
        (stages.source_key(base),),
        lambda: monthly_pd.monthly_rows(stages.sequence_shards(spark, base)),
        partition_by=["train_valid_test_ind"],
    )


def monthly_pd_model(spark: SparkSession, base: str, ratio: float = 1.5) -> PipelineModel:
    """The behaviour-only monthly PD model, fitted once per session."""
    rows = _monthly_rows(spark, base)

    def fit() -> PipelineModel:
        train = rows.where(F.col("train_valid_test_ind") == TRAIN).join(_train_loans(spark, base, ratio), "loan_id", "left_semi")
        return monthly_pd.fit_pd(train, accounts=False)

    return registry.fitted(spark, "monthly_pd", (stages.source_key(base), ratio), fit)[0]


def fit_monthly_pd(spark: SparkSession, base: str, ratio: float = 1.5) -> DataFrame:
    """Fit the monthly one-year PD model on behaviour alone; score every month of the test loans."""
    model = monthly_pd_model(spark, base, ratio)
    test = _monthly_rows(spark, base).where(F.col("train_valid_test_ind") == TEST)
    return monthly_pd.score_pd(model, test)


def _account_rows(spark: SparkSession, base: str) -> DataFrame:
    return monthly_pd.with_account_ids(_monthly_rows(spark, base), stages.account_matrix(spark, base))


def _account_train(spark: SparkSession, base: str, ratio: float) -> DataFrame:
    rows = _account_rows(spark, base).where(F.col("train_valid_test_ind") == TRAIN)
    return rows.join(_train_loans(spark, base, ratio), "loan_id", "left_semi")


def _account_pd_model(spark: SparkSession, base: str, ratio: float) -> tuple[PipelineModel, str]:
    def fit() -> PipelineModel:
        return monthly_pd.fit_pd(_account_train(spark, base, ratio), accounts=True)

    encodings = {"dictionaries": lambda: stages.dictionaries(spark, base), "balance": lambda: stages.balance(spark, base)}
    return registry.fitted(spark, "monthly_pd_accounts", (stages.source_key(base), ratio, *encodings), fit, encodings)


def account_pd_model(spark: SparkSession, base: str, ratio: float = 0.0) -> PipelineModel:
    """The monthly PD model with the eight account categories, fitted once per input."""
    return _account_pd_model(spark, base, ratio)[0]


def saved_account_pd_model(spark: SparkSession, base: str, ratio: float = 0.0) -> str:
    """The folder of that model, which also holds the dictionaries and the balance scale of its training data."""
    return _account_pd_model(spark, base, ratio)[1]


def fit_monthly_pd_with_accounts(spark: SparkSession, base: str, ratio: float = 0.0) -> DataFrame:
    """The monthly PD model with account categories; unseen ids still score. Scores the test loans."""
    model = account_pd_model(spark, base, ratio)
    test = _account_rows(spark, base).where(F.col("train_valid_test_ind") == TEST)
    return monthly_pd.score_pd(model, test)


def _horizon_model(
    spark: SparkSession,
    base: str,
    name: str,
    examples: DataFrame,
    spec: HorizonSpec,
    ratio: float,
    weights: list[float] | None = None,
    ignore: int | None = None,
) -> PipelineModel:
    def fit() -> PipelineModel:
        train = examples.where(F.col("train_valid_test_ind") == TRAIN).join(
            _train_loans(spark, base, ratio), "loan_id", "left_semi"
        )
        return forecast.fit_horizon_model(train, spec, weights, ignore)

    key = (stages.source_key(base), spec, ratio, tuple(weights or ()), ignore)
    return registry.fitted(spark, name, key, fit)[0]


# Penalty on the weights of the state forecast, picked on validation loans.
STATE_FORECAST_REG = 3e-4


def state_forecast_model(spark: SparkSession, base: str, ratio: float = 5.0) -> tuple[PipelineModel, PipelineModel]:
    """The forecast from history and category ids: what turns ids into its input, and the model itself."""
    examples = stages.examples(spark, base, "indexed", 19)
    key = (stages.source_key(base), ratio)

    def train() -> DataFrame:
        return examples.where(F.col("train_valid_test_ind") == TRAIN).join(
            _train_loans(spark, base, ratio), "loan_id", "left_semi"
        )

    ids, _ = registry.fitted(spark, "state_forecast_ids", key, lambda: categories.fit_categories(train()))
    spec = HorizonSpec(k=19, categories=len(categories.entries(ids)))

    def fit() -> PipelineModel:
        return forecast.fit_horizon_model(categories.with_categories(ids, train()), spec, reg_param=STATE_FORECAST_REG)

    return ids, registry.fitted(spark, "state_forecast", (*key, spec, STATE_FORECAST_REG), fit)[0]


def forecast_states(models: tuple[PipelineModel, PipelineModel], examples: DataFrame) -> DataFrame:
    """19-state distributions for the next 12 months of every example."""
    ids, model = models
    spec = HorizonSpec(k=19, categories=len(categories.entries(ids)))
    return forecast.score_horizons(model, categories.with_categories(ids, examples), spec)


def fit_state_forecast(spark: SparkSession, base: str, ratio: float = 5.0) -> DataFrame:
    """19-state distribution for each of the next 12 months from history alone, for every test loan."""
    test = stages.examples(spark, base, "indexed", 19).where(F.col("train_valid_test_ind") == TEST)
    return forecast_states(state_forecast_model(spark, base, ratio), test)


def category_vectors(spark: SparkSession, base: str, ratio: float = 5.0) -> DataFrame:
    """The state forecast's weights for each id that it was trained on, joined to the id's label.

    A month's id counts from January 2000 and its label is the month as ``yyyymm``.
    """
    ids, model = state_forecast_model(spark, base, ratio)
    vectors = categories.learned_vectors(spark, ids, model.stages[-1])
    labels = stages.dictionaries(spark, base).select("feature", F.col("id").cast("int").alias("id"), "label")
    month = F.date_format(F.add_months(F.lit("2000-01-01").cast("date"), F.col("id")), "yyyyMM")
    return vectors.join(broadcast_if_small(labels), ["feature", "id"], "left").select(
        "feature", "id", F.when(F.col("feature") == "month", month).otherwise(F.col("label")).alias("label"), "vector"
    )


def fit_point_in_time(spark: SparkSession, base: str, k: int = 19, ratio: float = 15.0) -> DataFrame:
    """12-month state distributions from history and past macro series, in 19 or 9 states."""
    examples = stages.examples(spark, base, "macro", k, with_macros=True)
    spec = HorizonSpec(k=k, with_macros=True)
    model = _horizon_model(spark, base, "point_in_time", examples, spec, ratio)
    return forecast.score_horizons(model, examples.where(F.col("train_valid_test_ind") == TEST), spec)


SCENARIO_SPEC = HorizonSpec(k=9, with_macros=True, future_macros=True)


def scenario_examples(spark: SparkSession, base: str) -> DataFrame:
    return stages.examples(spark, base, "macro", 9, with_macros=True, future_macros=True)


def scenario_model(
    spark: SparkSession, base: str, weights: list[float] | None = None, ignore: int | None = None, ratio: float = 1.0
) -> PipelineModel:
    """The whole-scenario forecast model, fitted once per session and settings."""
    return _horizon_model(
        spark, base, "scenario_forecast", scenario_examples(spark, base), SCENARIO_SPEC, ratio, weights, ignore
    )


def fit_scenario_forecast(
    spark: SparkSession, base: str, weights: list[float] | None = None, ignore: int | None = None
) -> DataFrame:
    """All 12 months at once from last state, history and the forecast months' macro path."""
    model = scenario_model(spark, base, weights, ignore)
    test = scenario_examples(spark, base).where(F.col("train_valid_test_ind") == TEST)
    return forecast.score_horizons(model, test, SCENARIO_SPEC)


def score_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """The saved scenario model applied to every test loan; the forecast table with ``pd_h``, as written."""
    model = scenario_model(spark, base)
    test = scenario_examples(spark, base).where(F.col("train_valid_test_ind") == TEST)
    scored = forecast.score_horizons(model, test, SCENARIO_SPEC)
    table = scored.withColumn("pd_h", tail_mass(F.col("probs"), 7))
    return write_parquet(table, table_path(spark, "forecast_table"))


def stressed_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """State forecasts from the end of the data for each active loan under each supplied scenario."""
    model = scenario_model(spark, base)
    portfolio = sequences.history_examples(
        stages.sequence_shards(spark, base), stages.macro_table(spark, base), as_of=DATA_END, k=9
    )
    paths = scenario_paths(read_table(spark, base, "macro_scenarios"), stages.macro_stats(spark, base), FORECAST_START)
    inputs = portfolio.crossJoin(broadcast_if_small(paths, max_rows=1000))
    return forecast.score_horizons(model, inputs, SCENARIO_SPEC, carry=["scenario_id"])


def stress_pd_term_structure(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio PD per month ahead under each supplied scenario, forecasting from the end of the data."""
    return stressed_forecasts(spark, base).groupBy("scenario_id", "horizon").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.avg(tail_mass(F.col("probs"), 7)).alias("mean_pd"),
    )


def _scenario_shards(spark: SparkSession, base: str) -> DataFrame:
    loans = scenario_examples(spark, base).select("loan_id")
    return stages.sequence_shards(spark, base).join(loans, "loan_id", "left_semi")


def _transition_rows(spark: SparkSession, base: str) -> DataFrame:
    return transitions.transition_rows(_scenario_shards(spark, base), stages.macro_table(spark, base))


def transition_model(spark: SparkSession, base: str, ratio: float = 1.0) -> PipelineModel:
    """The month-to-month transition model, fitted once per input."""
    def fit() -> PipelineModel:
        rows = _transition_rows(spark, base)
        train = rows.where(F.col("train_valid_test_ind") == TRAIN).join(_train_loans(spark, base, ratio), "loan_id", "left_semi")
        return transitions.fit_transitions(train, rows.where(F.col("train_valid_test_ind") == VALID))

    return registry.fitted(spark, "transitions", (stages.source_key(base), ratio, "deviations from counted rates"), fit)[0]


def fit_transition_model(spark: SparkSession, base: str, ratio: float = 1.0) -> DataFrame:
    """Next month's state from the earlier state, the history so far and the later month's macros."""
    test = _transition_rows(spark, base).where(F.col("train_valid_test_ind") == TEST)
    return transitions.score_transitions(transition_model(spark, base, ratio), test)


def roll_forward_fitted_transitions(spark: SparkSession, base: str, macro_path: list[list[float]] | None = None) -> DataFrame:
    """The transition model chained 12 months ahead for every test loan, with soft and hard feedback.

    ``macro_path`` gives the standardized macro values of the 12 months for all
    loans; by default each loan's own months are used.
    """
    test = scenario_examples(spark, base).where(F.col("train_valid_test_ind") == TEST)
    path = F.col("future_macros") if macro_path is None else F.lit(macro_path)
    loans = test.select("loan_id", "last_state", "target", path.alias("path"))
    # The first forecast month's pair holds the history as at the last known month.
    latest = Window.partitionBy("loan_id").orderBy(F.col("yyyymm").desc())
    pairs = _transition_rows(spark, base).where(F.col("train_valid_test_ind") == TEST)
    first = pairs.withColumn("from_end", F.row_number().over(latest)).where(F.col("from_end") == 12)
    starts = first.select("loan_id", *transitions.HISTORY_INPUTS).join(loans, "loan_id")
    chained = transitions.roll_forward_fitted(transition_model(spark, base), starts)
    return chained.join(loans.select("loan_id", "target", "last_state"), "loan_id").select(
        "loan_id", "feedback", "horizon", "probs", F.get("target", F.col("horizon") - 1).cast("int").alias("target"), "last_state"
    )


def roll_forward_forecast(spark: SparkSession, base: str, feedback: str = "soft") -> DataFrame:
    """12 months of nine-state forecasts per test loan by chaining the training transition matrix."""
    loans = sequences.split_history_target(stages.packed(spark, base), k=9)
    train_loans = loans.where(F.col("train_valid_test_ind") == TRAIN).select("loan_id")
    shards = stages.sequence_shards(spark, base).join(train_loans, "loan_id", "left_semi")
    matrix = transitions.transition_matrix(transitions.transition_pairs(shards, k=9), k=9)
    table = transitions.roll_forward_table(matrix, k=9, horizon=12, feedback=feedback)
    return transitions.roll_forward(loans.where(F.col("train_valid_test_ind") == TEST), table)



def attach_category_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Indexed examples whose history steps also have the vectors of the loan's account ids and of their own month, MSA and servicer."""
    examples = sequences.indexed_examples(stages.examples(spark, base, "indexed", 19))
    vectors = category_vectors(spark, base)
    return sequences.attach_vectors(examples, vectors, categories.ACCOUNT_FEATURES, categories.STEP_FEATURES).select(
        "loan_id", "train_valid_test_ind", "features", "step_ids", "account_ids", "target", "last_state"
    )
