"""Fitted models saved under the shared folder: fitted once per input and settings, then loaded.

A model's folder is named for its inputs and settings, so a later session finds
the model that an earlier one saved.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from arrears.session import job_dir, run_dir, write_parquet
from arrears.sources.commits import CommitLog


def model_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one saved model."""
    return f"{run_dir(spark)}/models/{name}-{uuid.uuid4().hex[:8]}"


def fitted(
    spark: SparkSession,
    name: str,
    key: tuple,
    fit: Callable[[], PipelineModel],
    tables: dict[str, Callable[[], DataFrame]] | None = None,
) -> tuple[PipelineModel, str]:
    """The model for ``key`` and its folder: fitted and saved on first use, loaded afterwards.

    ``tables`` are saved with it, for what new data need before the model can score them.

    ``key`` names everything the fit depends on: input, settings and, if the
    model's own columns change, a version of them.
    """
    folder = job_dir(spark, f"model-{name}", key)
    log = CommitLog(spark, folder)
    path = log.place(name)
    if path is not None:
        return PipelineModel.load(path), path
    model = fit()
    path = f"{folder}/saved-{uuid.uuid4().hex}"
    model.save(path)
    for table, build in (tables or {}).items():
        write_parquet(build(), f"{path}/tables/{table}")
    log.add([(name, path, 0)])
    return model, path


def saved_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table that was saved with the model in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/tables/{table}")
