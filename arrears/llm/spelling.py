"""Group spelling variants: find words one edit apart, and name the common word that each rare one stands for.

All words are kept in a trie whose edges are rows of a table. A frontier of states (word,
position, node, edits) is joined with the edges, level by level. Along an edge a state reads the
edge's letters, or all but one edit of them. A state that ends at a word's node after one edit has
found a neighbour.

Two words one edit apart agree in the first half of either one or in the rest. So each word
starts at the node of its first half, with the edit still to come, and once more backwards in a
trie of reversed words. There few words branch off, which keeps the frontier small. Nodes where
nothing branches off are skipped: the number of levels grows with the branches on a path and not
with the length of words.

Repeated rows count as often as they occur. Null and empty texts have no words, and no words give no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.columns import texts_per_batch
from arrears.session import table_path, write_parquet

#: A word: a run of Latin letters with or without accents.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words that a task counts before it hands their counts on.
COUNTED_WORDS = 200_000
#: A word's form has to be so many times as frequent as the word.
TIMES_AS_FREQUENT = 5


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, with A-Z in lower case."""
    return WORD.findall((text or "").encode().translate(LOWER).decode())


def word_counts(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``(word, n)`` for the words of all texts that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        table = lambda: pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield table()
                    counts.clear()
        yield table()

    parts = docs.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= least_letters)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def part(word: Column, start: Column, length: Column) -> Column:
    return F.substring(word, start + 1, length)


def sides(words: DataFrame) -> DataFrame:
    """Every word forwards and backwards, with the position where its search starts."""
    half = F.length("word") / 2
    forwards = F.struct(F.lit(False).alias("back"), F.col("word").alias("letters"), F.floor(half).cast("int").alias("start"))
    backwards = F.struct(F.lit(True).alias("back"), F.reverse("word").alias("letters"), F.ceil(half).cast("int").alias("start"))
    return words.select("word", "n", F.inline(F.array(forwards, backwards)))


def node(end: Column) -> Column:
    """The trie's node after the first ``end`` letters."""
    return F.xxhash64("back", part(F.col("letters"), F.lit(0), end))


def trie_edges(words: DataFrame) -> DataFrame:
    """``(node, label, child, onward, near, near_n)``: the letters from node to node.

    ``onward`` has the letters that follow ``child``, and ``near`` the word that ends there, if one does.
    A node is kept if words part there, end there or start their search there.
    """
    lowest = F.floor((F.length("letters") - 1) / 2).cast("int")
    places = sides(words).withColumn("depth", F.explode(F.sequence(lowest, F.length("letters"))))
    entries = places.withColumn("node", node(F.col("depth")))
    following = part(F.col("letters"), F.col("depth"), F.lit(1))
    kept = entries.groupBy("node").agg(
        F.collect_set(following).alias("next"), F.max(F.col("depth") == F.col("start")).alias("starts")
    ).where("size(next) > 1 or array_contains(next, '') or starts")
    # Spark takes the size of exploded rows for that of the words, and would broadcast them all
    onward = kept.select("node", F.array_join("next", "").alias("onward")).hint("merge")
    stops = entries.join(onward, "node").groupBy("back", "word", "n", "letters").agg(
        F.sort_array(F.collect_list(F.struct("depth", "node", "onward"))).alias("stops")
    )
    steps = stops.where(F.size("stops") > 1).select(
        "word",
        "n",
        "letters",
        F.inline(
            F.zip_with(
                F.slice("stops", F.lit(1), F.size("stops") - 1),
                F.slice("stops", F.lit(2), F.size("stops") - 1),
                lambda a, b: F.struct(
                    a["node"].alias("node"),
                    b["node"].alias("child"),
                    b["onward"].alias("onward"),
                    a["depth"].alias("low"),
                    b["depth"].alias("high"),
                ),
            )
        ),
    )
    ends = F.col("high") == F.length("letters")
    label = part(F.col("letters"), F.col("low"), F.col("high") - F.col("low"))
    return steps.groupBy("node", label.alias("label"), "child", "onward").agg(
        F.max(F.when(ends, F.col("word"))).alias("near"), F.max(F.when(ends, F.col("n"))).alias("near_n")
    )


def one_level(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """The states to which those of ``frontier`` come along the edges of their nodes.

    An edit is made where word and label first differ, and a state with one goes on only where
    the word does. So almost all states are the words' own paths.
    """
    length, position = F.length("label"), F.col("position")
    state = lambda letters, edits: F.struct((position + letters).alias("position"), edits.alias("edits"))

    def edited(letters: Column) -> Column:
        """The state after reading so many of the word's letters, one edit from the label; else null."""
        piece = part(F.col("letters"), position, letters)
        return F.when((F.length(piece) == letters) & (F.levenshtein(piece, "label", 1) == 1), state(letters, F.lit(1)))

    same = part(F.col("letters"), position, length) == F.col("label")
    after = (
        F.when(same, F.array(state(length, F.col("edits"))))
        .when(F.col("edits") == 0, F.array(edited(length - 1), edited(length), edited(length + 1)))
    )
    moved = frontier.join(edges, "node").withColumn("state", F.explode(F.array_compact(after)))
    reached = moved.select("word", "letters", "state.*", F.col("child").alias("node"), "onward", "near", "near_n")
    following = part(F.col("letters"), F.col("position"), F.lit(1))
    # an empty string follows every node, so a word at its end always stays
    return reached.where((F.col("edits") == 0) | F.contains("onward", following))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter.

    Words must be distinct and have three letters or more.
    """
    keep = lambda frame, name: write_parquet(frame, table_path(frame.sparkSession, name))
    edges = keep(trie_edges(words), "spelling-edges")
    start = node(F.col("start")).alias("node")
    frontier = sides(words).select("word", "letters", F.col("start").alias("position"), F.lit(0).alias("edits"), start).hint("merge")
    left = F.length("letters") - F.col("position")
    found = None
    while found is None or not frontier.isEmpty():
        states = keep(one_level(frontier, edges), "spelling-states")
        pairs = states.where(F.col("near").isNotNull() & (left == 1 - F.col("edits"))).select("word", "near", "near_n")
        found = pairs if found is None else found.union(pairs)
        frontier = states.where((F.col("onward") != "") & (left + 1 > F.col("edits"))).drop("onward", "near", "near_n")
    return found.where(F.levenshtein("word", "near", 1) == 1).distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, the last word that following forms leads to.

    Every round doubles the steps taken; forms grow more frequent at each step, so no path is long or comes back.
    """
    reached = write_parquet(forms.withColumn("root", F.col("form")), table_path(forms.sparkSession, "spelling-roots"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        stepped = reached.join(onward, "root", "left").select("word", "form", F.coalesce("further", "root").alias("root"))
        reached = write_parquet(stepped, table_path(forms.sparkSession, "spelling-roots"))


def spelling_variants(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """Each frequent enough word of all texts with its neighbours, the word it is a variant of, and that one's root.

    Only words of ``least_letters`` (3 or more) and ``least_count`` occurrences take part. A word's ``form`` is its most frequent neighbour,
    the first in code-point order of equals, if that is ``TIMES_AS_FREQUENT`` times as frequent.
    """
    if least_letters < 3:
        raise ValueError("words must have three letters or more")
    spark = docs.sparkSession
    with texts_per_batch(spark):
        counts = write_parquet(word_counts(docs, least_letters, least_count), table_path(spark, "word-counts"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = counts.join(neighbours(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "word", "left")
    chosen = -F.col("best.less") >= TIMES_AS_FREQUENT * F.col("n")
    placed = near.select(
        "word",
        F.when(chosen, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.less")).alias("form_n"),
    )
    placed = write_parquet(placed, table_path(spark, "spelling-forms"))
    roots = with_roots(placed.where("form is not null").select("word", "form")).select("word", "root")
    return placed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
