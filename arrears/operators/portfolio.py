"""Portfolio reports: roll rates, vintage curves, loss severity and calibration of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import adjusted_delinquency, clip_state
from arrears.functions.states import months_apart
from arrears.operators.labels import distinct_months, drop_conflicting_loans, month_window
from arrears.operators.ranking import ranked_sums

# Reasons for a zero balance that end a loan with a loss or gain: third-party or short sale, sale of the property.
LIQUIDATED = ["03", "09"]
COSTS = ["foreclosure_cost", "ppp_cost", "recovery_cost", "holding_cost", "tax_cost"]
PROCEEDS = ["net_sales", "credit_enh_procs", "repurchase_procs", "other_procs"]


def transition_matrix_report(labelled: DataFrame, k: int = 9) -> DataFrame:
    """Share of loans moving from each state to each state a month later, by year of the earlier month.

    Months after the first default stay in the last state. Only pairs of
    adjacent calendar months with two known states count.
    """
    state = clip_state(adjusted_delinquency(F.col("dlq"), F.col("default_dist")), k).cast("int")
    rows = labelled.select("loan_id", "rpt_period", state.alias("from_state"))
    following = F.lead(F.struct("rpt_period", "from_state")).over(month_window())
    pairs = rows.withColumn("next", following).where(
        (months_apart(F.col("next.rpt_period"), F.col("rpt_period")) == 1)
        & F.col("from_state").isNotNull()
        & F.col("next.from_state").isNotNull()
    )
    counts = pairs.groupBy(
        F.year("rpt_period").alias("year"), "from_state", F.col("next.from_state").alias("to_state")
    ).agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("year", "from_state"))
    return counts.withColumn("share", F.col("transitions") / total)


def vintage_default_curves(labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cumulative share of a quarter's loans that have defaulted by each month since origination.

    A curve ends where the youngest loan of its quarter was last observable.
    Loans with two different account rows are left out.
    """
    once = accounts.dropDuplicates().groupBy("loan_id").agg(F.count(F.lit(1)).alias("n"), F.first("odate").alias("odate"))
    loans = (
        labelled.groupBy("loan_id")
        .agg(F.min("default_period").alias("default_period"))
        .join(once.where((F.col("n") == 1) & F.col("odate").isNotNull()), "loan_id")
        .select(
            F.concat(F.year("odate"), F.lit("Q"), F.quarter("odate")).alias("vintage"),
            "odate",
            F.greatest(months_apart(F.col("default_period"), F.col("odate")), F.lit(0)).alias("month_on_book"),
            F.col("default_period").isNotNull().alias("defaulted"),
        )
    )
    # greatest() skips NULLs, so loans without a default are told apart by their flag.
    new_defaults = loans.where("defaulted").groupBy("vintage", "month_on_book").agg(F.count(F.lit(1)).alias("new"))
    end = labelled.agg(F.max("rpt_period").alias("end"))
    vintages = loans.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"), F.max("odate").alias("last_odate"))
    months = (
        vintages.crossJoin(F.broadcast(end))
        .withColumn("last_month", months_apart(F.col("end"), F.col("last_odate")))
        .where(F.col("last_month") >= 0)
        .select("vintage", "loans", F.explode(F.sequence(F.lit(0), F.col("last_month"))).alias("month_on_book"))
    )
    so_far = Window.partitionBy("vintage").orderBy("month_on_book")
    return months.join(new_defaults, ["vintage", "month_on_book"], "left").select(
        "vintage",
        "month_on_book",
        "loans",
        F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("defaults"),
        F.coalesce(F.sum("new").over(so_far) / F.col("loans"), F.lit(0.0)).alias("default_rate"),
    )


def loss_severity(performance: DataFrame) -> DataFrame:
    """Net loss of liquidated loans as a share of their last known balance, by year of liquidation."""
    def total(columns: list[str]):
        return sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns), F.lit(0.0))

    sold = F.when(F.col("zero_bal_code").isin(LIQUIDATED), F.col("rpt_period"))
    months = drop_conflicting_loans(distinct_months(performance)).select(
        "loan_id",
        "rpt_period",
        F.col("current_upb").cast("double").alias("upb"),
        F.max(sold).over(Window.partitionBy("loan_id")).alias("sold"),
        total(COSTS).alias("cost"),
        total(PROCEEDS).alias("proceed"),
    )
    at_sale = F.col("rpt_period") == F.col("sold")
    loans = months.where(F.col("rpt_period") <= F.col("sold")).groupBy("loan_id").agg(
        F.first("sold").alias("sold"),
        F.max_by("upb", F.when(F.col("upb").isNotNull(), F.col("rpt_period"))).alias("exposure"),
        F.max(F.when(at_sale, F.col("cost"))).alias("cost"),
        F.max(F.when(at_sale, F.col("proceed"))).alias("proceed"),
    )
    years = loans.where(F.col("exposure").isNotNull()).groupBy(F.year("sold").alias("year")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("exposure").alias("exposure"),
        F.sum("cost").alias("costs"),
        F.sum("proceed").alias("proceeds"),
    )
    net = F.col("exposure") + F.col("costs") - F.col("proceeds")
    return years.withColumn("net_loss", net).withColumn("severity", F.try_divide("net_loss", "exposure"))


def calibration_by_period(scores: DataFrame, first: str = "2007-12", last: str = "2009-12", bands: int = 10) -> DataFrame:
    """Predicted and realised default rates by score band, in the months ``first`` to ``last`` and outside them.

    Bands hold about equally many rows of a run and period; equal scores share
    one. Rows without a score are left out.
    """
    month = F.date_format("rpt_period", "yyyy-MM")
    period = F.when(month.between(first, last), "crisis").otherwise("other")
    groups = ["run_id", "period"]
    per_score = (
        scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
        .groupBy("run_id", period.alias("period"), "score")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("target").alias("defaults"), F.count("target").alias("known"))
    )
    ranked = ranked_sums(per_score, groups, "score", ["rows"])
    below = F.col("cum_rows") - F.col("rows")
    band = (F.floor(F.lit(bands) * below / F.col("total_rows")) + 1).cast("int")
    return ranked.groupBy(*groups, band.alias("band")).agg(
        F.sum("rows").alias("rows"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (F.sum(F.col("score") * F.col("rows")) / F.sum("rows")).alias("mean_score"),
        F.try_divide(F.sum("defaults"), F.sum("known")).alias("default_rate"),
    )
