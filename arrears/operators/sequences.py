"""Per-loan sequences and training examples built from the exported model panel.

Every builder works in two steps. First, each monthly row gets its state, its
feature vector and its step ids as plain column expressions; a macro vector,
when needed, comes from a broadcast join with the monthly macro table (219 rows,
bounded by the calendar). Then one aggregation per loan collects the rows into
a time-ordered array and cuts it into history and target with array functions.
A loan has at most a few hundred months, so no group is ever large, and the
only shuffle is the one on ``loan_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import clip_state, month_index, one_hot, yyyymm_to_date
from arrears.operators.encoding import ACCOUNT_ID_COLUMNS
from arrears.operators.macros import MACRO_COLUMNS
from arrears.operators.sampling import HISTORY, HORIZON, truncate_after_default
from arrears.session import broadcast_if_small

# Fields of one packed month, in struct order.
STEP_FIELDS = ["yyyymm", "dlq_adj", "age", "int_rate", "current_upb_norm", "msa_id", "servicer_id"]
# Feature layouts of one history month.
LAYOUTS = ("basic", "indexed", "macro")


def base3(prefix: str = "") -> Column:
    """Age, rate and scaled balance as doubles."""
    return F.array(
        F.col(f"{prefix}age").cast("double"),
        F.col(f"{prefix}int_rate").cast("double"),
        F.col(f"{prefix}current_upb_norm").cast("double"),
    )


def base6() -> Column:
    """Unclipped adjusted delinquency, the three base values, MSA id and servicer id as doubles."""
    return F.array(
        F.col("dlq_adj").cast("double"),
        F.col("age").cast("double"),
        F.col("int_rate").cast("double"),
        F.col("current_upb_norm").cast("double"),
        F.col("msa_id").cast("double"),
        F.col("servicer_id").cast("double"),
    )


def step_ids() -> Column:
    """``[month index, msa_id, servicer_id]`` of a month; the month index counts from 2000-01."""
    return F.array(month_index(yyyymm_to_date(F.col("yyyymm"))), F.col("msa_id").cast("int"), F.col("servicer_id").cast("int"))


def with_macros(rows: DataFrame, macros: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``__macro``: the month's macro values in table column order, NULL when the month is missing."""
    columns = columns or MACRO_COLUMNS
    lookup = macros.select(F.col("yyyymm").alias("__m_yyyymm"), F.array(*[F.col(c) for c in columns]).alias("__macro"))
    joined = rows.join(broadcast_if_small(lookup), rows["yyyymm"] == F.col("__m_yyyymm"), "left")
    return joined.drop("__m_yyyymm")


def pack_sequences(shards: DataFrame, accounts: DataFrame, months_after_default: int = 11) -> DataFrame:
    """One row per loan: its truncated months as a time-ordered array beside its account ids."""
    rows = truncate_after_default(shards, months_after_default)
    packed = rows.groupBy("loan_id").agg(
        F.min("train_valid_test_ind").cast("int").alias("train_valid_test_ind"),
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in STEP_FIELDS]))).alias("steps"),
    )
    ids = accounts.select("loan_id", "state_id", "seller_id", "zip3_id")
    return packed.join(ids, "loan_id").select(
        "loan_id",
        "train_valid_test_ind",
        "state_id",
        "seller_id",
        "zip3_id",
        F.size("steps").cast("int").alias("n_steps"),
        "steps",
    )


def split_history_target(packed: DataFrame, horizon: int = HORIZON, k: int = 9, history: int = HISTORY) -> DataFrame:
    """The last ``horizon`` clipped states as target; the months before them as history.

    Keeps loans with at least ``history + horizon`` packed months.
    """
    kept = packed.where(F.col("n_steps") >= history + horizon)
    hist_len = F.col("n_steps") - horizon
    last_hist = F.element_at("steps", hist_len)
    targets = F.slice("steps", hist_len + 1, horizon)
    return kept.select(
        "loan_id",
        "train_valid_test_ind",
        hist_len.cast("int").alias("history_len"),
        last_hist["yyyymm"].alias("history_end"),
        clip_state(last_hist["dlq_adj"], k).cast("int").alias("last_state"),
        F.transform(targets, lambda s: clip_state(s["dlq_adj"], k).cast("int")).alias("target"),
    )


def monthly_pd_examples(shards: DataFrame, max_state: int = 7) -> DataFrame:
    """Per loan, in month order: 8 state indicators plus age, rate and scaled balance, and ``default_1y``.

    Months with ``dlq_adj`` above ``max_state`` are dropped, not clipped.
    """
    rows = shards.where(F.col("dlq_adj") <= max_state).select(
        "loan_id",
        "train_valid_test_ind",
        "yyyymm",
        F.concat(one_hot(F.col("dlq_adj"), max_state + 1), base3()).alias("feature"),
        F.col("default_1y").cast("int").alias("label"),
    )
    packed = rows.groupBy("loan_id").agg(
        F.min("train_valid_test_ind").cast("int").alias("train_valid_test_ind"),
        F.sort_array(F.collect_list(F.struct("yyyymm", "feature", "label"))).alias("__steps"),
    )
    return packed.select(
        "loan_id",
        "train_valid_test_ind",
        F.transform("__steps", lambda s: s["feature"]).alias("features"),
        F.transform("__steps", lambda s: s["label"]).alias("labels"),
    )


def month_features(rows: DataFrame, layout: str, k: int, macros: DataFrame | None = None) -> DataFrame:
    """Per month: clipped ``state``, ``feature`` vector, ``ids`` and ``macro`` (NULL without macros).

    Layouts: ``basic`` is k indicators + base3; ``indexed`` is base6 + k
    indicators; ``macro`` is base6 + the month's macro series + k indicators.
    A ``macro`` feature is NULL when its month is missing from the macro table.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    state = clip_state(F.col("dlq_adj"), k)
    if macros is not None:
        rows = with_macros(rows, macros)
    else:
        rows = rows.withColumn("__macro", F.lit(None).cast("array<double>"))
    if layout == "basic":
        feature = F.concat(one_hot(state, k), base3())
    elif layout == "indexed":
        feature = F.concat(base6(), one_hot(state, k))
    else:
        if macros is None:
            raise ValueError("the macro layout needs the macro table")
        feature = F.concat(base6(), F.col("__macro"), one_hot(state, k))
    return rows.select(
        "loan_id",
        "train_valid_test_ind",
        "yyyymm",
        state.cast("int").alias("state"),
        feature.alias("feature"),
        step_ids().alias("ids"),
        F.col("__macro").alias("macro"),
    )


def macro_lookup(macros: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row holding ``__macros``: a map from ``yyyymm`` to the month's macro values.

    The map has one entry per calendar month (219 for the standard table), so
    the row is small; it is joined onto loans without shuffling them.
    """
    columns = columns or MACRO_COLUMNS
    entries = macros.select(F.struct(F.col("yyyymm"), F.array(*[F.col(c) for c in columns])).alias("e"))
    return entries.agg(F.map_from_entries(F.collect_list("e")).alias("__macros"))


def _step_state(s: Column, k: int) -> Column:
    return clip_state(s["dlq_adj"], k).cast("int")


def _step_feature(s: Column, layout: str, k: int) -> Column:
    state = _step_state(s, k)
    base3_s = F.array(s["age"].cast("double"), s["int_rate"].cast("double"), s["current_upb_norm"].cast("double"))
    base6_s = F.array(
        s["dlq_adj"].cast("double"),
        s["age"].cast("double"),
        s["int_rate"].cast("double"),
        s["current_upb_norm"].cast("double"),
        s["msa_id"].cast("double"),
        s["servicer_id"].cast("double"),
    )
    if layout == "basic":
        return F.concat(one_hot(state, k), base3_s)
    if layout == "indexed":
        return F.concat(base6_s, one_hot(state, k))
    return F.concat(base6_s, F.try_element_at(F.col("__macros"), s["yyyymm"]), one_hot(state, k))


def _step_ids(s: Column) -> Column:
    ym = s["yyyymm"]
    index = ((F.floor(ym / 100) - 2000) * 12 + ym % 100 - 1).cast("int")
    return F.array(index, s["msa_id"].cast("int"), s["servicer_id"].cast("int"))


def examples_from_packed(
    packed: DataFrame,
    accounts: DataFrame,
    layout: str = "indexed",
    k: int = 19,
    macros: DataFrame | None = None,
    future_macros: bool = False,
    horizon: int = HORIZON,
    history: int = HISTORY,
) -> DataFrame:
    """Training examples from packed sequences: history features, step ids, account ids, target states.

    Every layout is computed with array functions over the loan's packed
    months, so all layouts share the one shuffle that packed the panel. A
    history month (or, with ``future_macros``, a target month) missing from
    the macro table raises an error instead of being skipped.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    if (layout == "macro" or future_macros) and macros is None:
        raise ValueError("the macro layout needs the macro table")
    kept = packed.where(F.col("n_steps") >= history + horizon).select("loan_id", "train_valid_test_ind", "n_steps", "steps")
    if macros is not None:
        kept = kept.crossJoin(broadcast_if_small(macro_lookup(macros), max_rows=1))
    hist_len = F.col("n_steps") - horizon
    hist = F.slice("steps", F.lit(1), hist_len)
    target = F.slice("steps", hist_len + 1, F.lit(horizon))
    features = F.transform(hist, lambda s: _step_feature(s, layout, k))
    if layout == "macro":
        missing = F.exists(hist, lambda s: F.try_element_at(F.col("__macros"), s["yyyymm"]).isNull())
        features = F.when(missing, F.raise_error(F.lit("a history month is missing from the macro table"))).otherwise(
            features
        )
    out = [
        "loan_id",
        "train_valid_test_ind",
        features.alias("features"),
        F.transform(hist, _step_ids).alias("step_ids"),
    ]
    if future_macros:
        path = F.transform(target, lambda s: F.try_element_at(F.col("__macros"), s["yyyymm"]))
        gap = F.exists(path, lambda m: m.isNull())
        out.append(
            F.when(gap, F.raise_error(F.lit("a target month is missing from the macro table"))).otherwise(path).alias(
                "future_macros"
            )
        )
    out += [
        F.transform(target, lambda s: _step_state(s, k)).alias("target"),
        _step_state(F.element_at(hist, -1), k).alias("last_state"),
        F.element_at(hist, -1)["yyyymm"].alias("history_end"),
    ]
    examples = kept.select(*out)
    ids = accounts.select("loan_id", F.array(*[F.col(c).cast("int") for c in ACCOUNT_ID_COLUMNS]).alias("account_ids"))
    return examples.join(ids, "loan_id")


def horizon_examples(
    shards: DataFrame,
    accounts: DataFrame,
    layout: str = "indexed",
    k: int = 19,
    macros: DataFrame | None = None,
    future_macros: bool = False,
    horizon: int = HORIZON,
    history: int = HISTORY,
    months_after_default: int = 11,
) -> DataFrame:
    """Training examples straight from the shards: packing, then :func:`examples_from_packed`."""
    packed = pack_sequences(shards, accounts, months_after_default)
    return examples_from_packed(packed, accounts, layout, k, macros, future_macros, horizon, history)


def history_examples(
    shards: DataFrame,
    macros: DataFrame,
    as_of: int,
    k: int = 9,
    min_rows: int = HISTORY,
    months_after_default: int = 11,
) -> DataFrame:
    """Forecast inputs at the end of the data: loans active in month ``as_of``.

    Keeps loans whose truncated rows reach ``as_of`` and number at least
    ``min_rows`` up to it; all those rows are history, in the macro layout
    with ``k`` states. There is no target.
    """
    rows = truncate_after_default(shards, months_after_default).where(F.col("yyyymm") <= as_of)
    feats = month_features(rows, "macro", k, macros)
    packed = feats.groupBy("loan_id").agg(
        F.min("train_valid_test_ind").cast("int").alias("train_valid_test_ind"),
        F.sort_array(F.collect_list(F.struct("yyyymm", "state", "feature", "ids"))).alias("__steps"),
    )
    last = F.element_at("__steps", -1)
    kept = packed.where((last["yyyymm"] == as_of) & (F.size("__steps") >= min_rows))
    features = F.transform("__steps", lambda s: s["feature"])
    missing = F.exists("__steps", lambda s: s["feature"].isNull())
    return kept.select(
        "loan_id",
        "train_valid_test_ind",
        F.when(missing, F.raise_error(F.lit("a history month is missing from the macro table")))
        .otherwise(features)
        .alias("features"),
        last["state"].alias("last_state"),
    )


def basic_examples(examples: DataFrame) -> DataFrame:
    """The columns of examples without step or account ids."""
    return examples.select("loan_id", "train_valid_test_ind", "features", "target", "last_state")


def indexed_examples(examples: DataFrame) -> DataFrame:
    """The columns of examples with step and account ids."""
    return examples.select(
        "loan_id", "train_valid_test_ind", "features", "step_ids", "account_ids", "target", "last_state"
    )


def scenario_columns(examples: DataFrame) -> DataFrame:
    """The columns of examples with step ids, account ids and the future macro path."""
    return examples.select(
        "loan_id",
        "train_valid_test_ind",
        "features",
        "step_ids",
        "account_ids",
        "future_macros",
        "target",
        "last_state",
    )


def pad_batches(examples: DataFrame, batches: DataFrame, width: int) -> DataFrame:
    """Right-pad each loan's history with zero vectors to the longest history of its batch.

    ``batches`` holds ``loan_id, batch_id, position``. The batch maximum comes
    from a per-batch aggregate joined back, so no window runs over a batch.
    """
    joined = examples.select("loan_id", "features").join(batches.select("loan_id", "batch_id", "position"), "loan_id")
    sized = joined.withColumn("length", F.size("features").cast("int"))
    longest = sized.groupBy("batch_id").agg(F.max("length").cast("int").alias("padded_len"))
    with_len = sized.join(longest, "batch_id")
    pad = F.col("padded_len") - F.col("length")
    zero = F.array_repeat(F.lit(0.0), width)
    return with_len.select(
        "loan_id",
        "batch_id",
        F.col("position").cast("int").alias("position"),
        "length",
        "padded_len",
        F.concat(F.array_repeat(F.lit(1), F.col("length")), F.array_repeat(F.lit(0), pad)).alias("mask"),
        F.concat("features", F.array_repeat(zero, pad)).alias("features"),
    )


def summarize_history(panel: DataFrame, key: str = "loan_id", order: str = "yyyymm") -> DataFrame:
    """Fixed-width features per loan-month from that month and earlier months only.

    Lags of ``dlq_adj`` 1-3 rows back, the largest ``dlq_adj`` over the last 6
    and 12 rows, delinquent months among the last 12 rows, and the mean scaled
    balance over the last 3 rows. All frames end at the current row.
    """
    w = Window.partitionBy(key).orderBy(order)

    def last(n: int) -> Window:
        return w.rowsBetween(1 - n, Window.currentRow)

    return panel.select(
        F.col(key),
        F.col(order),
        F.lag("dlq_adj", 1).over(w).cast("int").alias("lag1"),
        F.lag("dlq_adj", 2).over(w).cast("int").alias("lag2"),
        F.lag("dlq_adj", 3).over(w).cast("int").alias("lag3"),
        F.max("dlq_adj").over(last(6)).cast("int").alias("max6"),
        F.max("dlq_adj").over(last(12)).cast("int").alias("max12"),
        F.count(F.when(F.col("dlq_adj") > 0, 1)).over(last(12)).cast("int").alias("dlq_months12"),
        F.avg("current_upb_norm").over(last(3)).alias("upb_mean3"),
    )


def flatten_padded(padded: DataFrame, keys: list[str], arrays: list[str], length: str = "length") -> DataFrame:
    """One row per real step of batch-padded arrays: padding past ``length`` is dropped.

    Each of ``arrays`` is read at the same 0-based ``step``.
    """
    first = arrays[0]
    exploded = padded.select(*keys, length, *arrays, F.posexplode(first).alias("step", "__v"))
    kept = exploded.where(F.col("step") < F.col(length))
    return kept.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        *[F.get(F.col(a), F.col("step")).alias(a.rstrip("s") if a.endswith("s") else a) for a in arrays],
    )


def attach_vectors(
    examples: DataFrame, vectors: DataFrame, account_features: list[str], step_features: list[str]
) -> DataFrame:
    """Append learned vectors to every history step: those of the loan's account ids, then those of the step's own ids.

    ``vectors`` holds ``(feature, id, vector)``. The lists name the feature of each
    position of ``account_ids`` and of a step's ``step_ids``. Each feature's vectors form
    one array by id, and all arrays are one row (its size is bounded by the
    dictionaries) that is joined onto every example, so examples are not shuffled. An
    id without a vector gets zeros of its feature's width.
    """
    by_id = vectors.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("id", "vector"))).alias("known"),
        F.max("id").alias("last"),
        F.max(F.size("vector")).alias("width"),
    )
    zeros = F.array_repeat(F.lit(0.0), F.col("width"))
    table = F.transform(
        F.sequence(F.lit(0), F.col("last") + 1), lambda i: F.coalesce(F.try_element_at("known", i), zeros)
    )
    features = [*account_features, *step_features]
    lookup = by_id.select("feature", table.alias("table")).agg(
        *[F.max(F.when(F.col("feature") == f, F.col("table"))).alias(f"__{f}") for f in features]
    )
    joined = examples.crossJoin(broadcast_if_small(lookup, max_rows=1))

    def vector(feature: str, value: Column) -> Column:
        known = F.col(f"__{feature}")
        # the last entry stands for ids beyond those known
        place = F.least(F.coalesce(value, F.lit(0)), F.size(known) - 1)
        return F.coalesce(F.get(known, place), F.array().cast("array<double>"))

    account = F.concat(*[vector(f, F.get("account_ids", i)) for i, f in enumerate(account_features)])
    joined = joined.withColumn("__account", account)
    own = lambda ids: F.concat(*[vector(f, F.get(ids, i)) for i, f in enumerate(step_features)])
    longer = F.zip_with("features", "step_ids", lambda step, ids: F.concat(step, F.col("__account"), own(ids)))
    return joined.withColumn("features", longer).drop("__account", *[f"__{f}" for f in features])
