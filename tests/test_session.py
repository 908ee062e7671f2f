"""Stages follow their input, and written tables read back as they were."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException

from arrears import session
from arrears.plans.stages import source_key
from arrears.session import job_dir, remove_run_tables, run_dir, shared_dir, stage, table_path, write_parquet
from arrears.sources.dictionaries import load_dictionary, write_dictionary


def test_stage_is_built_again_when_the_input_grows(spark, tmp_path):
    base = str(tmp_path / "input")

    def rows() -> int:
        table = lambda: spark.read.parquet(f"{base}/t.parquet")
        return stage(spark, "grown", (source_key(base, ("t", "u")),), table).count()

    spark.range(5).write.parquet(f"{base}/t.parquet")
    assert rows() == 5
    spark.range(4).write.mode("append").parquet(f"{base}/t.parquet")
    assert rows() == 9


def test_other_tables_leave_a_stage_as_it_is(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/t.parquet")
    before = source_key(str(tmp_path), ("t",))
    spark.range(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert source_key(str(tmp_path), ("t",)) == before
    spark.range(1).write.parquet(f"{tmp_path}/u.parquet")
    assert source_key(str(tmp_path), ("t", "u")) != before


def test_partitioned_table_without_rows_reads_back(spark, tmp_path):
    empty = spark.createDataFrame([], "a int, b string")
    assert write_parquet(empty, str(tmp_path / "empty"), ["b"]).count() == 0


def test_dictionary_labels_keep_their_outer_spaces(spark, tmp_path):
    labels = [(1, " A"), (2, "A "), (3, "A")]
    write_dictionary(spark.createDataFrame(labels, "id int, label string"), str(tmp_path / "d"))
    assert sorted(map(tuple, load_dictionary(spark, str(tmp_path / "d")).collect())) == labels


def test_only_the_own_run_folder_is_removed(spark, monkeypatch):
    # a run of its own, so that the tables of other tests stay
    monkeypatch.setattr(session, "_RUN_DIRS", {})
    monkeypatch.setattr(session, "_STAGES", {})
    own, kept = table_path(spark, "own"), f"{job_dir(spark, 'kept', ('x',))}/{run_dir(spark)[-12:]}"
    other = f"{shared_dir(spark)}/arrears-run-other-{run_dir(spark)[-12:]}/tables/t"
    for path in (own, kept, other):
        write_parquet(spark.range(3), path)
    staged = lambda: stage(spark, "numbers", ("k",), lambda: spark.range(4))
    assert staged().count() == 4
    remove_run_tables(spark)
    with pytest.raises(AnalysisException):
        spark.read.parquet(own)
    assert spark.read.parquet(kept).count() == spark.read.parquet(other).count() == 3
    assert staged().count() == 4
    remove_run_tables(spark)
    remove_run_tables(spark)
