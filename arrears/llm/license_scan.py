"""License notices found by diagonal voting.

Every pair of neighbouring words of every document is hashed and joined to the
places where known notices have that pair. A document that quotes a notice has many
hits with one offset between its own words and the notice's: a diagonal. Votes are
counted by diagonal, and diagonals a few words apart are merged, as a changed or
dropped word shifts the rest. A merged span is verified: it counts if enough
different places of the notice stand there in the notice's order.

Short names of licenses must stand word for word; longer notices may be edited. A
null or empty text has no words and no labels. Repeated rows and ids are scanned one
by one; an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.word_hashes import ALPHANUMERIC, hash_windows, hash_words
from arrears.session import read_table

WINDOW_WORDS = 2
#: Diagonals at most so far apart belong to one quotation. Twice as many are fewer than any edited
#: notice has words, so two quotations in a row are never merged.
NEAR_DIAGONALS = 4
#: Share of an edited notice's word pairs that have to be there.
LEAST_COVERAGE = 0.6


@dataclass(frozen=True)
class Notice:
    """``exact`` notices are names that have to stand word for word."""

    label: str
    text: str
    exact: bool = False


#: License names, and opening sentences of public license notices.
NOTICES = (
    Notice("mit", "mit license", True),
    Notice("apache", "apache license", True),
    Notice("gpl", "general public license", True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Notice("cc", "this work is licensed under a creative commons attribution"),
)
#: Joined by every document once, so that documents without any hit stay.
DOCUMENT_MARK = 0


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of neighbouring words, where each text's end, and each text's number of words."""
    words, ends = hash_words(texts, ALPHANUMERIC)
    counts = np.diff(ends, prepend=0)
    pairs = hash_windows(words, WINDOW_WORDS)
    keep = np.ones(len(pairs), bool)
    keep[ends[(ends > 0) & (ends <= len(pairs))] - 1] = False  # from one text into the next
    return pairs[keep].view(np.int64), np.cumsum(np.maximum(counts - WINDOW_WORDS + 1, 0)), counts


def hashed_pairs(text: Column) -> Column:
    """``(n_words, pairs)`` of a text."""

    def compute(texts: pa.Array) -> pa.Array:
        pairs, ends, counts = word_pairs(texts)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(pairs))
        return pa.StructArray.from_arrays([pa.array(counts), lists], ["n_words", "pairs"])

    return F.arrow_udf(compute, "n_words long, pairs array<long>")(text)


def notice_index(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """Every place of every notice by the hash of its word pair, and the document mark."""
    pairs, ends, _ = word_pairs(pa.array([n.text for n in notices]))
    rows = [(DOCUMENT_MARK, -1, 0)]
    for number, (low, high) in enumerate(zip([0, *ends], ends, strict=False)):
        rows += [(int(pair), number, place) for place, pair in enumerate(pairs[low:high])]
    return spark.createDataFrame(rows, "pair long, notice int, place int")


def longest_chain(diagonals: list[dict]) -> tuple[int, int, int]:
    """Most places of a notice that follow one another in a document, and the first and last word pair of them.

    Each diagonal comes with the places hit on it. A place counts once, and the next
    one has to stand further on in both the notice and the document.
    """
    hits = sorted((place, -(d["diagonal"] + place)) for d in diagonals for place in d["places"])
    chains: list[tuple[int, int, int]] = []
    for i, (place, at) in enumerate(hits):
        before = [c for c, (p, a) in zip(chains, hits[:i], strict=True) if p < place and -a < -at]
        length, start, _ = max(before, key=lambda c: (c[0], c[1]), default=(0, -at, 0))
        chains.append((length + 1, start, -at))
    return max(chains, key=lambda c: (c[0], c[1] - c[2]))


def verified(diagonals: Column) -> Column:
    """``(found, start, last)`` of the longest chain on merged diagonals."""

    def compute(merged: pa.Array) -> pa.Array:
        found = np.array([longest_chain(m) for m in merged.to_pylist()], np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], ["found", "start", "last"])

    return F.arrow_udf(compute, "found long, start long, last long")(diagonals)


def quotations(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per document and quoted notice, and one of notice -1 for every document.

    Columns: ``row`` (one for each input row), ``doc_id``, ``n_words``, ``notice``, ``start``
    and ``end`` in words, ``coverage`` (share of the notice's word pairs).
    """
    spark = docs.sparkSession
    hashed = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", hashed_pairs(docs["text"]).alias("h")
    )
    marked = F.concat(F.array(F.lit(DOCUMENT_MARK).cast("long")), F.col("h.pairs"))
    pairs = hashed.select("row", "doc_id", "h.n_words", F.posexplode(marked).alias("at", "pair"))
    hits = pairs.join(F.broadcast(notice_index(spark, notices)), "pair")
    document = ["row", "doc_id", "n_words"]
    diagonal = (F.col("at") - 1 - F.col("place")).alias("diagonal")
    # a diagonal has at most as many places as its notice
    votes = hits.groupBy(*document, "notice", diagonal).agg(F.collect_set("place").alias("places"))
    facts = spark.createDataFrame(
        [(-1, 1, True)] + [(i, len(n.text.split()) - WINDOW_WORDS + 1, n.exact) for i, n in enumerate(notices)],
        "notice int, size int, exact boolean",
    )
    # Bands overlap by half, so any NEAR_DIAGONALS neighbours share one. An exact name needs a diagonal of its own.
    band = F.floor(F.col("diagonal") / NEAR_DIAGONALS)
    bands = F.when(F.col("exact"), F.array("diagonal")).otherwise(F.array(band - 1, band))
    merged = (
        votes.join(F.broadcast(facts), "notice")
        .withColumn("band", F.explode(bands))
        .groupBy(*document, "notice", "size", "exact", "band")
        .agg(F.collect_list(F.struct("diagonal", "places")).alias("diagonals"))
    )
    needed = F.col("size") * F.when(F.col("exact"), 1.0).otherwise(LEAST_COVERAGE)
    places = F.size(F.array_distinct(F.flatten("diagonals.places")))
    spans = merged.where(places >= needed).withColumn("span", verified(F.col("diagonals"))).where(F.col("span.found") >= needed)
    # both bands of a quotation may hold it: the fuller reading stays
    by_start = Window.partitionBy("row", "notice").orderBy("span.start", "band")
    first = F.coalesce(F.col("span.start") > F.lag("span.last").over(by_start), F.lit(True))
    numbered = spans.withColumn("first", first.cast("int")).withColumn("quotation", F.sum("first").over(by_start))
    best = numbered.groupBy(*document, "notice", "size", "quotation").agg(
        F.max(F.struct("span.found", (-F.col("span.start")).alias("before"), "span.last")).alias("span")
    )
    return best.select(
        *document,
        "notice",
        (-F.col("span.before")).alias("start"),
        (F.col("span.last") + WINDOW_WORDS).alias("end"),
        (F.col("span.found") / F.col("size")).alias("coverage"),
    )


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """License names and labels of every document."""
    found = quotations(read_table(spark, base, "documents"))
    label = F.get(F.array(*[F.lit(n.label) for n in NOTICES]), F.col("notice"))
    named = F.col("notice").isin([i for i, n in enumerate(NOTICES) if n.exact])
    quoted = F.col("notice") >= 0

    def joined(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, label))), ",")

    return found.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(quoted).alias("labels"),
        F.coalesce(F.max(F.when(quoted, F.col("coverage"))), F.lit(0.0)).alias("score"),
    ).drop("row")
