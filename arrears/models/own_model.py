"""Score loans with a sequence model that the caller brings along.

The model is any function of a :class:`LoanBatch`. Spark deals the loans out to its tasks; each
task loads the model once and hands it a few hundred loans at a time, their histories padded on
the right to the longest of them. The forecasts come back as the same table that fitted models give.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# executors need numpy and pyarrow, but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Loans that a model gets at once, which bounds a task's memory.
LOANS_AT_ONCE = 256
HORIZON = 12
SCORE_SCHEMA = "loan_id bigint, horizon int, probs array<double>, target int, last_state int"


class LoanBatch(NamedTuple):
    """Some loans as arrays. Missing values are NaN, and all values past a loan's ``lengths`` are 0."""

    history: np.ndarray  # loans, months, features
    lengths: np.ndarray  # months of each loan
    step_ids: np.ndarray  # loans, months, [month, MSA, servicer]
    account_ids: np.ndarray  # loans, account categories
    future_macros: np.ndarray  # loans, horizons, macro series


Model = Callable[[LoanBatch], np.ndarray]


def dense(values: pa.Array) -> np.ndarray:
    """A column of equally long lists, of numbers or of such lists again, as one array."""
    shape = [len(values)]
    while pa.types.is_list(values.type):
        shape.append(len(values[0]) if len(values) else 0)
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def padded(lists: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """A column of lists of equally wide months as one array, with zeros after each loan's last month."""
    months = dense(lists.flatten())
    loan = np.repeat(np.arange(len(lengths)), lengths)
    month = np.arange(len(months)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), lengths.max(), months.shape[1]), months.dtype)
    out[loan, month] = months
    return out


def score_loans(examples: DataFrame, load_model: Callable[[], Model], k: int = 9) -> DataFrame:
    """One row per loan and month ahead with the ``k`` probabilities that the model gives.

    ``load_model`` is called once in each task and returns the model. The model returns an array
    (loans, horizons, ``k``); anything of another shape is an error.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for whole in batches:
            for start in range(0, len(whole), LOANS_AT_ONCE):
                part = whole.slice(start, LOANS_AT_ONCE)
                get = lambda name: part.column(part.schema.get_field_index(name))
                lengths = get("length").to_numpy().astype(np.int64)
                loans = LoanBatch(
                    padded(get("features"), lengths),
                    lengths,
                    padded(get("step_ids"), lengths),
                    dense(get("account_ids")),
                    dense(get("future_macros")),
                )
                probs = np.asarray(model(loans), np.float64)
                if probs.shape != (len(part), HORIZON, k):
                    raise ValueError(f"the model returned {probs.shape} for {len(part)} loans, {HORIZON} months and {k} states")
                ends = np.arange(len(part) * HORIZON + 1, dtype=np.int32) * k
                again = np.repeat(np.arange(len(part)), HORIZON)
                yield pa.record_batch(
                    {
                        "loan_id": get("loan_id").take(pa.array(again)),
                        "horizon": pa.array(np.tile(np.arange(1, HORIZON + 1, dtype=np.int32), len(part))),
                        "probs": pa.ListArray.from_arrays(ends, probs.ravel()),
                        "target": get("target").flatten().cast(pa.int32()),
                        "last_state": get("last_state").take(pa.array(again)).cast(pa.int32()),
                    }
                )

    columns = ["loan_id", "features", "step_ids", "account_ids", "future_macros", "target", "last_state"]
    # padding stays short where loans of a task are of like length
    sized = examples.select(*columns, F.size("features").alias("length")).sortWithinPartitions("length")
    return sized.mapInArrow(work, SCORE_SCHEMA)


def fading_memory(states: int, rate_series: int) -> Callable[[], Model]:
    """A simple model to start from: recent states count most, the more so the nearer the forecast month.

    Each month halves what is remembered and adds its state, which the last ``states`` features
    indicate. High values of the macro series at ``rate_series`` favour later states.
    """

    def model(loans: LoanBatch) -> np.ndarray:
        memory = np.zeros((len(loans.lengths), states))
        for month in range(loans.history.shape[1]):
            lasts = (month < loans.lengths)[:, None]
            memory = np.where(lasts, memory / 2 + loans.history[:, month, -states:], memory)
        ahead = np.arange(1, loans.future_macros.shape[1] + 1)[None, :, None]
        rate = loans.future_macros[:, :, rate_series, None]
        weights = np.exp(memory[:, None, :] / ahead + np.arange(states) * rate / 10)
        return weights / weights.sum(axis=2, keepdims=True)

    return lambda: model
