"""Remove passages that occur more than once: every byte covered by a repeated string of 400 bytes.

This is what a suffix array shows: in their order, suffixes that share their first 400 bytes
stand side by side. Suffixes are ordered only through those bytes, by a radix sort that starts
with the most significant digit, where a digit is the hash of a block of bytes and its buckets are
Spark's groups. A suffix that is alone in its bucket is done; what is left together after the last
digit are exactly the repeated strings.

To order billions of suffixes in few rows, neighbouring ones go through the first digits as one.
The bytes after a suffix's start have one place of the least hash, its anchor, which lies at the
same distance wherever the same bytes occur. Suffixes in a row with one anchor are a run.

1. First digit: the bytes after the anchor that all strings of a run share. Runs alone with
   theirs hold no repeats. Long runs of all texts show which texts take part, then short runs of those follow.
2. Second digit: all bytes of a run's strings. Runs that share it are repeated as a whole, and
   one of each goes on for the others to meet.
3. Last digit: each remaining suffix through its 400 bytes.

Matches end at a text's end. A null text counts as an empty one. Texts below 400 bytes stay as
they are. Of a longer text that occurs twice nothing stays, in either place. Every row counts, also
with a null or repeated ``doc_id``, and a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.columns import texts_per_batch
from arrears.llm.word_hashes import STEP, mixed, powers
from arrears.session import broadcast_if_small, read_table, table_path, write_parquet

REPEAT_BYTES = 400
#: An anchor lies among so many bytes from a suffix's start on: more for long runs, fewer for short ones.
LONG_REACH, SHORT_REACH = 256, 48
#: It is the place with the least hash of so many bytes.
ANCHOR_BYTES = 24
#: Suffixes hashed together; intermediate arrays take some 60 times as many bytes.
SLICE_BYTES = 1 << 18
PLACE_BITS = np.uint64((1 << 24) - 1)
BYTE_NUMBERS = np.random.default_rng(20250611).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Hashes of any stretch of some bytes, from running sums."""

    up = powers(SLICE_BYTES + 2 * REPEAT_BYTES + 1, STEP)
    down = powers(SLICE_BYTES + 2 * REPEAT_BYTES + 1, pow(STEP, -1, 1 << 64))

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_NUMBERS[data] * self.up[: len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def anchors(hashes: Hashes, n: int, reach: int) -> np.ndarray:
    """The anchor of each of the first ``n`` suffixes."""
    sums, places = hashes.sums, n + reach - 1
    grams = (sums[ANCHOR_BYTES : ANCHOR_BYTES + places] - sums[:places]) * hashes.down[:places]
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(STEP)
    least = (grams & ~PLACE_BITS) | np.arange(places, dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: width - reach], least[reach - width :])
    return (least & PLACE_BITS).astype(np.int64)


def slices(text: bytes) -> Iterator[tuple[int, int, Hashes]]:
    """A text's suffixes in slices: where each starts, how many it has, and hashes of their bytes."""
    data = np.frombuffer(text, np.uint8)
    suffixes = len(data) - REPEAT_BYTES + 1
    for low in range(0, suffixes, SLICE_BYTES):
        n = min(SLICE_BYTES, suffixes - low)
        yield low, n, Hashes(data[low : low + n + REPEAT_BYTES - 1])


def runs_of(text: bytes, reach: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(start, length, first, second)``: a text's runs of suffixes and their first two digits."""
    for low, n, hashes in slices(text):
        anchor = anchors(hashes, n, reach)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        length = np.diff(start, append=n)
        first = hashes.between(anchor[start], anchor[start] + REPEAT_BYTES - reach + 1)
        yield low + start, length, first, hashes.between(start, start + length + REPEAT_BYTES - 1)


def single_suffixes(text: bytes, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(run, start, digit)``: every suffix of some runs, with the last digit."""
    for low, n, hashes in slices(text):
        here = np.flatnonzero((start >= low) & (start < low + n))
        run = np.repeat(here, length[here])
        first_of_run = np.cumsum(length[here]) - length[here]
        place = start[run] - low + np.arange(len(run)) - np.repeat(first_of_run, length[here])
        yield run, low + place, hashes.between(place, place + REPEAT_BYTES)


def rows_from_texts(texts: DataFrame, listed: Callable, schema: str) -> DataFrame:
    """Rows of numbers that ``listed`` finds in each row of ``texts``, whose first column, the row's number, goes before them."""
    names = [part.split()[0] for part in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for number, *facts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for columns in listed(*facts):
                    found.append([np.full(len(columns[0]), number), *columns])
                    size += len(columns[0])
                if size > 100_000:
                    yield pa.record_batch([np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)], names)
                    found, size = [], 0
            if found:
                yield pa.record_batch([np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)], names)

    return texts.mapInArrow(work, schema)


def suffix_runs(texts: DataFrame, reach: int) -> DataFrame:
    """Runs of suffixes of all ``texts`` (row, bytes)."""
    signed = lambda parts: (*parts[:2], parts[2].view(np.int64), parts[3].view(np.int64))
    listed = lambda text: (signed(parts) for parts in runs_of(text, reach))
    return rows_from_texts(texts, listed, "row long, start long, length long, first long, second long")


def shared(rows: DataFrame, *digits: str) -> DataFrame:
    """The ``rows`` that aren't alone with their digits."""
    counts = rows.groupBy(*digits).agg(F.count(F.lit(1)).alias("together"))
    return rows.join(counts.where("together > 1").drop("together"), list(digits), "left_semi")


def repeated_suffixes(texts: DataFrame) -> DataFrame:
    """``(row, start, length)``: stretches of suffixes of ``texts`` (row, bytes) whose first 400 bytes occur elsewhere too."""
    keep = lambda frame, name: write_parquet(frame, table_path(texts.sparkSession, name))
    runs = keep(shared(suffix_runs(texts, SHORT_REACH), "first"), "suffix-runs")
    kinds = runs.groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("together"), F.min(F.struct("row", "start", "length")).alias("one")
    )
    kinds = keep(kinds, "suffix-run-kinds")
    whole = runs.join(kinds.where("together > 1").select("first", "second"), ["first", "second"], "left_semi")
    # where all runs with a first digit are of one kind, none is left to meet
    left = shared(kinds, "first").select("one.*", "first", (F.col("together") == 1).alias("alone"))
    wanted = left.groupBy("row").agg(F.collect_list(F.struct("start", "length", "first", "alone")).alias("runs"))

    def listed(text: bytes, runs: list[dict]) -> Iterator[tuple[np.ndarray, ...]]:
        start, length, first, alone = (np.array([run[k] for run in runs], np.int64) for k in ("start", "length", "first", "alone"))
        for run, place, digit in single_suffixes(text, start, length):
            yield place, first[run], digit.view(np.int64), alone[run]

    sought = texts.join(wanted, "row").select("row", "bytes", "runs")
    single = keep(rows_from_texts(sought, listed, "row long, start long, first long, last long, alone long"), "single-suffixes")
    rest = shared(single, "first", "last").where("alone = 1").select("row", "start", F.lit(1).cast("long").alias("length"))
    return whole.select("row", "start", "length").union(rest)


def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Each text without the bytes that its repeated suffixes cover, and the spans that went."""
    spans, kept = [], []
    for text, stretches in zip(texts.to_pylist(), found.to_pylist(), strict=True):
        data = np.frombuffer(text, np.uint8)
        edges = np.zeros(len(data) + 1, np.int64)
        for s in stretches or []:
            edges[s["start"]] += 1
            edges[s["start"] + s["length"] + REPEAT_BYTES - 1] -= 1
        covered = np.cumsum(edges)[:-1] > 0
        turns = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
        spans.append([{"start": int(a), "end": int(b)} for a, b in turns])
        kept.append(data[~covered].tobytes())
    kinds = [pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(spans, kinds[0]), pa.array(kept, kinds[1])], ["removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``removed``, the spans (start, end) of bytes that repeated strings cover, and ``kept``, the bytes left.

    Input columns of these names are replaced.
    """
    spark = docs.sparkSession
    keep = lambda frame, name: write_parquet(frame, table_path(spark, name))
    number = next(name for i in range(len(docs.columns) + 1) if (name := f"row number {i}") not in docs.columns)
    rows = keep(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    with texts_per_batch(spark):
        runs = suffix_runs(rows.select(F.col(number).alias("row"), text.alias("bytes")), LONG_REACH).select("row", "first")
        taking_part = keep(shared(runs, "first").select(F.col("row").alias(number)).distinct(), "texts-with-repeats")
        taking_part = broadcast_if_small(taking_part, 1_000_000)
        some = keep(rows.join(taking_part, number, "left_semi"), "documents-with-repeats")
        found = repeated_suffixes(some.select(F.col(number).alias("row"), text.alias("bytes")))
        found = keep(found.groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("found")), "repeats")
    places = found.select(F.col("row").alias(number), F.col("found").alias("removed"))
    result = "removed array<struct<start: long, end: long>>, kept binary"
    cleaned = some.drop("removed", "kept").join(places, number, "left").withColumn("kept", F.arrow_udf(cut, result)(text, "removed"))
    cleaned = cleaned.withColumns({"removed": F.col("kept.removed"), "kept": F.col("kept.kept")})
    others = rows.join(taking_part, number, "left_anti").withColumns(
        {"removed": F.array().cast("array<struct<start: long, end: long>>"), "kept": text}
    )
    return cleaned.drop(number).unionByName(others.drop(number))


def repeat_removal(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document of the corpus repeats, and a digest of what is left."""
    cleaned = without_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
