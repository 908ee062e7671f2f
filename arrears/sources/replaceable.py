"""A table loaded from delivered files that may be delivered again, corrected, under their old names.

A file's digest covers its lines and their numbers. A file that comes again with the same digest is
skipped; with another one, its new rows and bad lines take the place of the old. Each delivery writes its
files to a new folder, and then a list of the version of every file that counts. The list appears
whole or not at all, so no reader sees a file half replaced, and a stopped delivery changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.session import broadcast_if_small, write_parquet
from arrears.sources import raw_files
from arrears.sources.commits import CommitLog
from arrears.sources.raw_files import Layout

VERSION_SCHEMA = "file_name string, digest string, attempt string, rows bigint"


def file_digests(lines: DataFrame) -> DataFrame:
    """``(file_name, digest)``: equal only for files with the same texts under the same line numbers."""
    total = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")
    digest = F.concat_ws(":", F.count(F.lit(1)).cast("string"), total("line_no", "line"), total("line", "line_no"))
    return lines.groupBy("file_name").agg(digest.alias("digest"))


class ReplaceableLoad:
    """The loaded table below ``folder`` and the versions of its files."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.spark, self.folder, self.layout = spark, folder.rstrip("/"), layout
        self.log = CommitLog(spark, self.folder)

    def versions(self) -> DataFrame:
        """The version of every file that counts now: its digest, where it lies and its good rows."""
        last = self.log.entries().orderBy(F.desc("name")).first()
        if last is None:
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(last["place"])

    def deliver(self, lines: DataFrame) -> DataFrame:
        """Load a delivery; tells for each of its files whether it is ``new``, ``replaced`` or ``unchanged``.

        ``removed_rows`` counts the good rows of a replaced version, ``table_rows`` those that the file has now.
        Files of earlier deliveries that aren't in this one stay.
        """
        before = self.versions()
        old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
        digests = file_digests(lines)
        status = (
            F.when(F.col("old_attempt").isNull(), "new").when(F.col("digest") == F.col("old_digest"), "unchanged").otherwise("replaced")
        )
        compared = digests.join(old, digests["file_name"].eqNullSafe(old["old_file_name"]), "left")
        compared = write_parquet(compared.withColumn("status", status), f"{self.folder}/compared/{uuid.uuid4().hex}")
        changed = compared.where("status != 'unchanged'").select("file_name", "digest")
        if not changed.isEmpty():
            self.load(lines, changed, before)
        now = self.versions().select(F.col("file_name").alias("now_file_name"), F.col("rows").alias("table_rows"))
        removed = F.when(F.col("status") == "replaced", F.col("old_rows")).otherwise(F.lit(0))
        return compared.join(now, compared["file_name"].eqNullSafe(now["now_file_name"])).select(
            "file_name", "status", removed.cast("bigint").alias("removed_rows"), "table_rows"
        )

    def load(self, lines: DataFrame, changed: DataFrame, before: DataFrame) -> None:
        """Write the changed files to a new folder, then the list with their new versions."""
        attempt = uuid.uuid4().hex
        names = broadcast_if_small(changed.select(F.col("file_name").alias("name")))
        wanted = lines.join(names, lines["file_name"].eqNullSafe(names["name"]), "left_semi")
        path = f"{self.folder}/files/{attempt}"
        raw_files.write_split_load(raw_files.parse_lines(wanted, self.layout), path)
        good = raw_files.loaded_rows(self.spark, path, self.layout).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
        good = good.withColumnRenamed("file_name", "name")
        newer = changed.join(good, changed["file_name"].eqNullSafe(good["name"]), "left").select(
            "file_name", "digest", F.lit(attempt).alias("attempt"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
        )
        kept = before.join(names, before["file_name"].eqNullSafe(names["name"]), "left_anti")
        place = f"{self.folder}/versions/{attempt}"
        count = write_parquet(kept.unionByName(newer), place).count()
        self.log.add([(f"{self.log.entries().count():012d}", place, count)])

    def current(self, outcome: str) -> DataFrame:
        """Parsed lines with this outcome, of the version of each file that counts."""
        versions = self.versions().select(F.col("file_name").alias("name"), "attempt")
        found = None
        for row in versions.select("attempt").distinct().collect():
            lines = raw_files.read_split_load(self.spark, f"{self.folder}/files/{row['attempt']}", self.layout, outcome)
            lines = lines.withColumn("place", F.lit(row["attempt"]))
            found = lines if found is None else found.unionByName(lines)
        if found is None:
            return self.spark.createDataFrame([], raw_files.parsed_schema(self.layout))
        match = found["file_name"].eqNullSafe(versions["name"]) & (found["place"] == versions["attempt"])
        return found.join(broadcast_if_small(versions), match, "left_semi").drop("place")

    def table(self) -> DataFrame:
        """The loaded table: the good rows of every file."""
        return self.current(raw_files.GOOD).select("file_name", "line_no", *self.layout.names)

    def quarantine(self) -> DataFrame:
        """The rejected lines of every file, with the first rule that each breaks."""
        return self.current(raw_files.BAD).select("file_name", "line_no", "reason")
