"""Documents whose sets of word n-grams are alike, by a sparse matrix product in blocks.

The matrix has a row for each distinct set and a column for each n-gram. Two sets of
Jaccard similarity ``s`` share an n-gram among the first ``(1 - s)`` of either one in any
fixed order, so only those columns are multiplied, rare n-grams first.

First every set of a column meets one partner, its hub. That joins most near copies into groups,
and from then on only pairs of different groups matter. Columns in which more than one group is left
are multiplied: small ones by a join, large ones in blocks of bounded size. There a product of coarse
counts leaves few sets, for which the shared n-grams are then added up entry by entry. Pairs that
their sizes rule out are discarded. A block returns only links that join two of its groups, so always
fewer than it has sets. No connection between alike documents is lost.

Equal sets are one row from the start. A document without words has an empty set and
is linked with nothing; one with fewer words than an n-gram has one n-gram of them all.
Every row has a number of its own, by which it is compared and grouped. Its ``doc_id``
only names the result, so it may be null or repeated. A table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.columns import texts_per_batch
from arrears.llm.components import components
from arrears.llm.word_hashes import BLANK_SEPARATED, hash_windows, hash_words, mixed
from arrears.session import broadcast_if_small, read_table, table_path, write_parquet

NGRAM_WORDS = 5
LEAST_PERCENT = 80
#: Documents from which common n-grams are learned; they only order the columns.
ORDER_SAMPLE = 10_000
#: Blocks of columns in which the n-grams of a set are counted.
BLOCKS = 256
#: Columns with more sets than this are multiplied in numpy, in cells of so many sets either way.
SMALL_COLUMN, CELL_SETS = 12, 500
#: Texts whose words are hashed together, which bounds a task's memory.
SLICE_TEXTS = 500
COMMON_BIT = np.uint64(1 << 63)
#: Column with each row's own number.
NUMBER = "row number"


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, all below 2**63."""
    for start in range(0, len(texts), SLICE_TEXTS):
        yield from ngram_sets_of_slice(texts.slice(start, SLICE_TEXTS))
    # a worker stays for later tasks, and would keep this memory while the executor needs it
    pa.default_memory_pool().release_unused()


def ngram_sets_of_slice(texts: pa.Array) -> list[np.ndarray]:
    words, ends = hash_words(texts, BLANK_SEPARATED)
    grams = hash_windows(words, NGRAM_WORDS) >> np.uint64(1)
    sets, start = [], 0
    for end in ends.tolist():
        n = end - start
        if 0 < n < NGRAM_WORDS:
            sets.append(hash_windows(words[start:end], n) >> np.uint64(1))
        else:
            sets.append(np.unique(grams[start : max(start, end - NGRAM_WORDS + 1)]))
        start = end
    return sets


def common_ngrams(docs: DataFrame) -> np.ndarray:
    """N-grams that occur more than once in a sample of the documents."""

    def listed(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in ngram_sets(texts)], pa.list_(pa.int64()))

    share = min(1.0, ORDER_SAMPLE / max(1, docs.count()))
    grams = docs.select("text").sample(share, seed=5).select(F.explode(F.arrow_udf(listed, "array<long>")("text")).alias("gram"))
    rows = grams.groupBy("gram").count().where("count > 1").select("gram").toArrow()
    return np.sort(rows["gram"].to_numpy().astype(np.uint64))


def incidence(text: Column, common: np.ndarray) -> Column:
    """Facts of a text's set.

    ``n``, its size; ``set_id``, its hash; ``columns`` that it has to be looked up in;
    ``blocks``, how many n-grams it has in each block of columns, up to 255.
    """

    def row(grams: np.ndarray) -> tuple[int, int, np.ndarray, bytes]:
        n = len(grams)
        if len(common) and n:
            place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
            order = np.sort(grams | np.where(common[place] == grams, COMMON_BIT, np.uint64(0)))
        else:
            order = grams
        needed = -(-n * LEAST_PERCENT // 100)
        total = mixed(grams + np.uint64(n)).sum(dtype=np.uint64)
        blocks = np.bincount((grams % np.uint64(BLOCKS)).astype(np.int64), minlength=BLOCKS)
        columns = order[: n - needed + 1].view(np.int64)
        return n, int(total.view(np.int64)), columns, np.minimum(blocks, 255).astype(np.uint8).tobytes()

    def compute(texts: pa.Array) -> pa.Array:
        rows = [row(s) for s in ngram_sets(texts)]
        kinds = {"n": pa.int64(), "set_id": pa.int64(), "columns": pa.list_(pa.int64()), "blocks": pa.binary()}
        parts = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(p, k) for p, k in zip(parts, kinds.values(), strict=True)], list(kinds))

    return F.arrow_udf(compute, "n long, set_id long, columns array<long>, blocks binary")(text)


def linked(a: Column, b: Column) -> Column:
    """Whether two texts' n-gram sets are alike."""

    def compute(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        pairs = zip(ngram_sets(ours), ngram_sets(theirs), strict=True)
        counts = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in pairs]
        shared, sizes = np.array(counts, np.int64).reshape(-1, 2).T
        return pa.array(100 * shared >= LEAST_PERCENT * (sizes - shared))

    return F.arrow_udf(compute, "boolean")(a, b)


def sizes_allow(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be alike enough at all."""
    return 100 * F.least(a, b) >= LEAST_PERCENT * F.greatest(a, b)


def block_counts(blocks: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_pylist()), np.uint8).reshape(-1, BLOCKS).astype(np.int16)


def room_for_link(ours: np.ndarray, theirs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    unlike = np.abs(ours - theirs).sum(axis=-1, dtype=np.int64)
    return (100 + LEAST_PERCENT) * unlike <= (100 - LEAST_PERCENT) * sizes


def blocks_allow(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    """Whether two sets' counts by block leave room for enough common n-grams.

    The counts' differences add up to at most the number of n-grams that only one
    set has, and alike sets have few of those.
    """

    def compute(ours: pa.Array, n_ours: pa.Array, theirs: pa.Array, n_theirs: pa.Array) -> pa.Array:
        sizes = n_ours.to_numpy() + n_theirs.to_numpy()
        return pa.array(room_for_link(block_counts(ours), block_counts(theirs), sizes))

    return F.arrow_udf(compute, "boolean")(a, n_a, b, n_b)


def plausible(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of rows that their sets' counts by block don't rule out."""
    ours = rows.select(F.col("row").alias("a"), F.col("n").alias("n_a"), F.col("blocks").alias("ours"))
    theirs = rows.select(F.col("row").alias("b"), F.col("n").alias("n_b"), F.col("blocks").alias("theirs"))
    both = pairs.join(ours, "a").join(theirs, "b")
    return both.where(blocks_allow(both["ours"], both["n_a"], both["theirs"], both["n_b"])).select("a", "b").distinct()


def products(cell: pa.Table) -> pa.Table:
    """Links (a, b) that join groups of a cell: rows of one block of sets, multiplied with those of another.

    Both blocks have the columns ``row``, ``part``, the group it is in, and ``grams``; ``ours`` tells them apart.
    """
    a, b = cell.filter(cell["ours"]), cell.filter(pc.invert(cell["ours"]))
    found = []
    if len(a) and len(b):
        sizes = pc.list_value_length(b["grams"]).to_numpy()
        grams = pc.list_flatten(b["grams"]).to_numpy()
        order = np.argsort(grams, kind="stable")
        grams, owners = grams[order], np.repeat(np.arange(len(b)), sizes)[order]
        names, groups = np.unique(np.concatenate([a["part"].to_numpy(), b["part"].to_numpy()]), return_inverse=True)
        ours, theirs = groups[: len(a)], groups[len(a) :]
        group = np.arange(len(names))
        rows = b["row"].to_numpy()
        for row, own, entries in zip(a["row"].to_pylist(), ours, a["grams"], strict=True):
            entries = entries.values.to_numpy()
            n = len(entries)
            fits = 100 * np.minimum(sizes, n) >= LEAST_PERCENT * np.maximum(sizes, n)
            if not (fits & (group[theirs] != group[own])).any():
                continue
            low, high = np.searchsorted(grams, entries, "left"), np.searchsorted(grams, entries, "right")
            hits = high - low
            places = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            shared = np.bincount(owners[places], minlength=len(b))
            alike = fits & (100 * shared >= LEAST_PERCENT * (sizes + n - shared))
            for k in np.flatnonzero(alike & (group[theirs] != group[own])):
                if group[theirs[k]] != group[own]:
                    found.append((row, int(rows[k])))
                    group[group == group[theirs[k]]] = group[own]
    links = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def possible_links(cell: pa.Table) -> pa.Table:
    """Pairs (a, b) that connect a cell's sets of different parts wherever size and block counts leave room for a link."""
    a, b = cell.filter(cell["ours"]), cell.filter(pc.invert(cell["ours"]))
    found = []
    if len(a) and len(b):
        sizes, counts, parts = b["n"].to_numpy(), block_counts(b["blocks"]), b["part"].to_numpy()
        rows = b["row"].to_numpy()
        names, group = np.unique(np.concatenate([a["row"].to_numpy(), rows]), return_inverse=True)
        ours, theirs = group[: len(a)], group[len(a) :]
        group = np.arange(len(names))
        facts = (a[c].to_pylist() for c in ("row", "n", "part"))
        for own, row, n, part, blocks in zip(ours, *facts, block_counts(a["blocks"]), strict=True):
            open_ones = np.flatnonzero((parts != part) & (group[theirs] != group[own]))
            fit = open_ones[room_for_link(blocks, counts[open_ones], sizes[open_ones] + n)]
            joined, one = np.unique(group[theirs[fit]], return_index=True)
            found += [(row, other) for other in rows[fit[one]].tolist()]
            group[np.isin(group, joined)] = group[own]
    links = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def in_cells(facts: DataFrame) -> DataFrame:
    """``facts`` (gram, row, far, sets, n_far) of columns, dealt into cells (gram, i, j) of bounded size.

    In the cells of its column, every far set (then ``ours``) is once with every set.
    """
    down, across = F.ceil(F.col("n_far") / CELL_SETS), F.ceil(F.col("sets") / CELL_SETS)
    place = F.xxhash64("row")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    ours = facts.where("far").withColumn("i", F.pmod(place, down)).withColumn("j", every(across))
    theirs = facts.withColumn("j", F.pmod(place, across)).withColumn("i", every(down))
    dealt = ours.withColumn("ours", F.lit(True)).unionByName(theirs.withColumn("ours", F.lit(False)))
    return dealt.drop("far", "sets", "n_far")


def multiplied(columns: DataFrame, parts: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (a, b) within large columns (gram, row, n, part, far, sets, n_far) that join different parts.

    Only sets outside a column's largest part, the ``far`` ones, have to meet the others. A first product
    of block counts shows which sets may be linked at all. These form clusters, however many columns they
    share, and each cluster is multiplied once with its n-grams.
    """
    keep = lambda frame, name: write_parquet(frame, table_path(docs.sparkSession, name))

    def listed(texts: pa.Array) -> pa.Array:
        return pa.array([grams.view(np.int64) for grams in ngram_sets(texts)], pa.list_(pa.int64()))

    coarse = in_cells(columns.join(rows.select("row", "blocks"), "row")).groupBy("gram", "i", "j")
    clusters = components(keep(coarse.applyInArrow(possible_links, "a long, b long"), "possible-links"))
    clusters = clusters.select(F.col("component").alias("gram"), F.col("node").alias("row"), F.lit(0).alias("n"))
    clusters = keep(columns_with_parts(clusters, parts), "clusters")
    wanted = broadcast_if_small(clusters.select("row"), 1_000_000)
    grams = docs.join(wanted, "row", "left_semi").select("row", F.arrow_udf(listed, "array<long>")("text").alias("grams"))
    return in_cells(clusters.join(keep(grams, "ngram-sets"), "row")).groupBy("gram", "i", "j").applyInArrow(products, "a long, b long")


def compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) of rows whose sets are alike."""
    wanted = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), 1_000_000)
    texts = docs.join(wanted, "row", "left_semi")
    texts = write_parquet(texts, table_path(docs.sparkSession, "compared-texts"))
    ours = texts.select(F.col("row").alias("a"), F.col("text").alias("ours"))
    theirs = texts.select(F.col("row").alias("b"), F.col("text").alias("theirs"))
    return pairs.join(ours, "a").join(theirs, "b").where(linked(F.col("ours"), F.col("theirs"))).select("a", "b")


def columns_with_parts(columns: DataFrame, parts: DataFrame) -> DataFrame:
    """Those ``columns`` (gram, row, n) whose sets lie in more than one of the ``parts`` (node, component).

    Adds each set's ``part`` and whether it is ``far`` from the column's largest one, and the number of
    sets and of far ones.
    """
    placed = columns.join(parts, columns["row"] == parts["node"], "left").select(
        "gram", "row", "n", F.coalesce("component", "row").alias("part")
    )
    placed = write_parquet(placed, table_path(columns.sparkSession, "parts-of-columns"))
    sizes = placed.groupBy("gram", "part").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("members")
    )
    apart = sizes.groupBy("gram").agg(
        F.max(F.struct("size", "part")).alias("largest"),
        F.sum("size").alias("sets"),
        F.sum("members").alias("members"),
        F.count(F.lit(1)).alias("parts"),
    )
    # a text that many documents quote fills many columns with the same sets: one of those is enough
    one = apart.where("parts > 1").groupBy("sets", "members").agg(F.min(F.struct("gram", "largest")).alias("one"))
    n_far = F.col("sets") - F.col("largest.size")
    far = F.col("part") != F.col("largest.part")
    return placed.join(one.select("one.*", "sets"), "gram").select(
        "gram", "row", "n", "part", "sets", n_far.alias("n_far"), far.alias("far")
    )


def links(docs: DataFrame, rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the first rows of distinct sets that connect all sets that are alike."""
    spark = docs.sparkSession
    keep = lambda frame, name: write_parquet(frame, table_path(spark, name))
    entries = sets.select("row", "n", F.explode("columns").alias("gram"))
    shared = entries.groupBy("gram").agg(F.min(F.struct("row", "n")).alias("hub"), F.count(F.lit(1)).alias("sets"))
    columns = keep(entries.join(shared.where("sets > 1").select("gram", "hub"), "gram"), "shared-columns")
    fitting = columns.where((F.col("row") != F.col("hub.row")) & sizes_allow(F.col("n"), F.col("hub.n")))
    first = keep(fitting.select(F.col("row").alias("a"), F.col("hub.row").alias("b")).distinct(), "hub-pairs")
    first = keep(compared(keep(plausible(first, rows), "plausible-hub-pairs"), docs), "hub-links")

    parts = broadcast_if_small(components(first), 1_000_000)
    left = keep(columns_with_parts(columns, parts), "columns-left")
    large = F.col("sets") > SMALL_COLUMN
    small = left.where(~large)
    far = small.where("far").select("gram", F.col("row").alias("a"), F.col("n").alias("n_a"), F.col("part").alias("part_a"))
    rest = small.select(
        "gram", F.col("row").alias("b"), F.col("n").alias("n_b"), F.col("part").alias("part_b"), F.col("far").alias("far_b")
    )
    apart = (F.col("part_a") != F.col("part_b")) & (~F.col("far_b") | (F.col("a") < F.col("b")))
    second = far.join(rest, "gram").where(apart & sizes_allow(F.col("n_a"), F.col("n_b"))).select("a", "b").distinct()
    second = compared(keep(plausible(keep(second, "other-pairs"), rows), "plausible-other-pairs"), docs)
    return first.union(second).union(keep(multiplied(left.where(large), parts, docs, rows), "cell-links"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, written so that every later job sees the same numbers."""
    rows = docs.withColumn(NUMBER, F.monotonically_increasing_id())
    return write_parquet(rows, table_path(docs.sparkSession, "numbered-documents"))


def first_of_each(numbered_docs: DataFrame) -> DataFrame:
    """``(row, doc_id, n, first)`` for every row; ``first`` has the ``doc_id`` and ``row`` that lead its group.

    That is the row with the smallest id, or the smallest number where ids are equal or null.
    """
    spark = numbered_docs.sparkSession
    docs = numbered_docs.select(F.col(NUMBER).alias("row"), "doc_id", "text")
    with texts_per_batch(spark):
        found = docs.select("row", "doc_id", incidence(F.col("text"), common_ngrams(docs)).alias("i"))
        rows = write_parquet(found.select("row", "doc_id", "i.*"), table_path(spark, "incidence"))
        own_set = rows.where("n > 0")
        sets = own_set.groupBy("set_id").agg(
            F.min("row").alias("row"), F.max("n").alias("n"), F.any_value("columns").alias("columns")
        )
        groups = components(links(docs, rows, sets))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    firsts = own_set.groupBy("set_id").agg(F.min("row").alias("node"), F.min(own).alias("own"))
    leaders = firsts.join(groups, "node").groupBy("component").agg(F.min("own").alias("leader"))
    placed = firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = placed.join(broadcast_if_small(leaders, 1_000_000), "component", "left").select(
        "set_id", F.coalesce("leader", "own").alias("first")
    )
    # the empty set is no group, and all of its documents would meet in one task
    key = F.when(F.col("n") > 0, F.col("set_id"))
    return rows.withColumn("set_id", key).join(named, "set_id", "left").select(
        "row", "doc_id", "n", F.coalesce("first", own).alias("first")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row.

    A group is named by its smallest ``doc_id``, or by a negative number of its own if no row in it has an id.
    """
    name = F.coalesce("first.doc_id", -1 - F.col("first.row"))
    return first_of_each(numbered(docs.select("doc_id", "text"))).select(
        "doc_id", F.col("n").alias("n_shingles"), name.alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of like ones: that with the smallest id."""
    rows = numbered(docs)
    copies = first_of_each(rows).where("first.row != row").select(F.col("row").alias(NUMBER))
    return rows.join(broadcast_if_small(copies, 1_000_000), NUMBER, "left_anti").select(*docs.columns)


def similarity_classes(spark: SparkSession, base: str) -> DataFrame:
    """Number of n-grams and group of like documents for the whole corpus."""
    return similar_documents(read_table(spark, base, "documents"))
