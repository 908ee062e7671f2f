"""Running sums along a number, against a plain version."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from arrears.operators.ranking import ranked_sums


def test_running_sums_over_many_ranges_read_their_input_once(spark):
    rows = [(g, 0.01 + i % 997 / 1e7 if i % 5 else i / 4000.0, i % 7) for g in ("a", "b") for i in range(4000)]
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    source = spark.createDataFrame(rows, "g string, x double, n long").mapInArrow(count, "g string, x double, n long")
    per_number = source.groupBy("g", "x").agg(F.sum("n").alias("n"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {d: ranked_sums(per_number, ["g"], "x", ["n"], descending=d).collect() for d in (False, True)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert read.value == 2 * len(rows)
    sums = defaultdict(int)
    for g, x, n in rows:
        sums[g, x] += n
    for descending, got in found.items():
        assert len(got) == len(sums)
        running = defaultdict(int)
        by_key = {(r.g, r.x): r for r in got}
        for g, x in sorted(sums, key=lambda k: k[1], reverse=descending):
            running[g] += sums[g, x]
            row = by_key[g, x]
            assert (row.n, row.cum_n, row.total_n) == (sums[g, x], running[g], sum(v for k, v in sums.items() if k[0] == g))
