"""Session helpers: where jobs write their tables, and stage reuse within a session.

Every job writes its outputs below one shared folder, taken from the session's
``spark.checkpoint.dir``. On a cluster this must be a folder every executor can
reach (HDFS, object store); the library never falls back to a machine-local
folder there. In local mode, when the setting is missing, a temporary folder is
created and set, which is what tests and notebooks need.

Each Python process gets its own run folder below the shared folder, so a job
never overwrites or deletes a path it did not create in the same run. Work that a
later process continues (loads, streams, checkpoints, saved models) lies in a job
folder instead, named for the job and its input.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOCK = threading.RLock()
_RUN_DIRS: dict[str, str] = {}
_STAGES: dict[tuple, tuple[str, StructType]] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set only in local mode when missing)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="arrears-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession) -> str:
    """A folder unique to this process and application, below the shared folder."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        if app not in _RUN_DIRS:
            _RUN_DIRS[app] = f"{shared_dir(spark)}/arrears-run-{os.getpid()}-{uuid.uuid4().hex[:12]}"
        return _RUN_DIRS[app]


def remove_run_tables(spark: SparkSession) -> None:
    """Remove all tables that this process wrote for itself: stages, intermediate and result tables.

    Call it when their results are saved elsewhere or no longer needed; jobs that run afterwards build
    their stages anew. Only the process's own run folder goes. Those of other processes stay, and so does
    what later ones continue: loads, streams, checkpoints and saved models.
    """
    app = spark.sparkContext.applicationId
    with _LOCK:
        folder = _RUN_DIRS.pop(app, None)
        for key in [key for key in _STAGES if key[0] == app]:
            del _STAGES[key]
    if folder is not None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def job_dir(spark: SparkSession, job: str, key: tuple) -> str:
    """The folder of one job over one input, the same in every process that shares ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/arrears-jobs/{job}-{hashlib.sha1(repr(key).encode()).hexdigest()[:16]}"


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for a table written by a job."""
    return f"{run_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:8]}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def input_version(spark: SparkSession, base: str) -> str:
    """A digest of the names, sizes and times of all files below an input folder, or below all that a pattern names."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(str(x) for x in files.agg(F.count("path"), F.sum(each)).first())


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it.

    The known schema is used, so a table without rows can be read back too.
    Reading back cuts the lineage: later stages restart from the written files
    when an executor is lost, instead of recomputing the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(
    spark: SparkSession,
    name: str,
    key: tuple,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Materialize a pipeline stage once per session and input.

    ``key`` names the inputs and parameters the stage depends on. The first call
    writes the stage table under the run folder; later calls in the same
    session read that table back instead of recomputing the plan.
    """
    app = spark.sparkContext.applicationId
    full_key = (app, name) + tuple(key)
    with _LOCK:
        hit = _STAGES.get(full_key)
    if hit is not None:
        path, schema = hit
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    digest = hashlib.sha1(repr(full_key).encode()).hexdigest()[:10]
    path = f"{run_dir(spark)}/stages/{name}-{digest}-{uuid.uuid4().hex[:6]}"
    frame = build()
    df = write_parquet(frame, path, partition_by)
    with _LOCK:
        _STAGES[full_key] = (path, frame.schema)
    return df.select(*frame.columns)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast a lookup table only when its row count is checked to be small.

    Dictionaries and calendars are bounded by the number of distinct labels or
    months; this check keeps that promise honest. Beyond ``max_rows`` the join
    stays a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
