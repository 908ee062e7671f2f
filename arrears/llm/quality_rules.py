"""Rule-based quality filter that runs its cheapest, most selective rules first.

A document fails as soon as one rule rejects it, so the order of the rules
decides how much work is done, never which documents are kept. Each rule's cost
and selectivity are measured on a small sample of the corpus, and the rules are
ordered by rejections per second.

Everything is built-in column expressions. A null or empty text has no words and
is rejected by ``few_words``. Repeated rows and repeated ids are judged one by one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.columns import BLANKS, bind, words_of
from arrears.session import read_table

Measures = dict[str, Column]


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words that stand in a window of ``width`` words found twice or more in the text.

    Windows are sorted by a hash with their position in its low bits, so windows
    that may be equal become neighbours; only those are then compared word by word.
    """

    def windows_alike(w: Column, low_bits: Column) -> Column:
        def packed(i: Column) -> Column:
            parts = [F.get(w, i + j) for j in range(width)]
            return F.xxhash64(*parts).bitwiseAND(F.bitwise_not(low_bits)).bitwiseOR(i)

        def has_twin(s: Column) -> Callable[[Column, Column], Column]:
            high = F.bitwise_not(low_bits)
            same = lambda a, b: F.coalesce(a.bitwiseAND(high) == b.bitwiseAND(high), F.lit(False))
            return lambda x, i: same(x, F.get(s, i + 1)) | (
                (i > 0) & same(x, F.get(s, F.greatest(i - 1, F.lit(0))))
            )

        starts = F.sequence(F.lit(0).cast("long"), (F.size(w) - width).cast("long"))
        ordered = F.sort_array(F.transform(starts, packed))
        return bind(ordered, lambda s: F.transform(F.filter(s, has_twin(s)), lambda x: x.bitwiseAND(low_bits)))

    def confirmed(w: Column, positions: Column) -> Column:
        def window(i: Column) -> Column:
            return F.struct(*[F.get(w, i + j).alias(f"w{j}") for j in range(width)])

        def repeated(s: Column) -> Column:
            return F.filter(
                s,
                lambda x, i: F.coalesce(x["window"] == F.get(s, i + 1)["window"], F.lit(False))
                | ((i > 0) & (x["window"] == F.get(s, F.greatest(i - 1, F.lit(0)))["window"])),
            )

        pairs = F.sort_array(F.transform(positions, lambda i: F.struct(window(i).alias("window"), i.alias("at"))))
        return bind(pairs, lambda s: F.sort_array(F.transform(repeated(s), lambda x: x["at"])))

    def covered(starts: Column) -> Column:
        width_ = F.lit(width).cast("long")
        reach = F.transform(
            starts, lambda x, i: F.least(width_, F.coalesce(F.get(starts, i + 1) - x, width_))
        )
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(w: Column) -> Column:
        low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(w)))) - 1
        alike = bind(low_bits, lambda low: windows_alike(w, low))
        return bind(
            alike,
            lambda found: F.when(F.size(found) == 0, F.lit(0).cast("long")).otherwise(
                bind(confirmed(w, found), covered)
            ),
        )

    return bind(words, lambda w: F.when(F.size(w) < width + 1, F.lit(0).cast("long")).otherwise(count(w)))


def measures(text: Column) -> Measures:
    """What the rules look at, as expressions over a text column.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, see ``repeated_window_words``; ``all_caps``.
    """
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, BLANKS, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words),
        "all_caps": (F.upper(text) == text) & (F.lower(text) != text),
    }


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents that fail, given the measures it reads."""

    name: str
    rejects: Callable[[Measures], Column]


RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 2 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
    Rule("all_caps", lambda m: m["all_caps"]),
)
#: Rules whose verdict is part of the result's definition, whatever else is added.
BASE_RULES = ("few_words", "repeated_windows")


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by measured rejections per second, best first.

    Each rule runs alone over about ``sample_rows`` documents drawn from the whole
    table. The order changes running time only.
    """
    total = docs.count()
    if total == 0:
        return list(rules)
    sample = docs.select("text").sample(min(1.0, sample_rows / total), seed=7).repartition(1).persist()
    sample.count()
    found = measures(F.col("text"))

    def gain(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sample.select(F.count_if(rule.rejects(found))).first()[0]
        return (rejected + 0.5) / (time.perf_counter() - began)

    gains = {rule.name: gain(rule) for rule in rules}
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gains[rule.name])


def first_rejection(rules: Sequence[Rule], found: Measures) -> Column:
    """Name of the first rule that rejects a document, null if it passes; later rules don't run."""
    cascade = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        cascade = cascade.when(rule.rejects(found), F.lit(rule.name))
    return cascade


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    ordered = order_rules(docs, rules)
    return docs.where(first_rejection(ordered, measures(docs["text"])).isNull())


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdict of every document; other columns of ``docs`` are left out."""
    found = measures(F.col("text"))
    measured = docs.select("doc_id", *[expr.alias(name) for name, expr in found.items()])
    columns = {name: F.col(name) for name in found}
    base = [rule for rule in rules if rule.name in BASE_RULES]
    ordered = order_rules(docs, rules)
    return measured.select(
        "doc_id",
        *[name for name in found if name != "all_caps"],
        first_rejection(base, columns).isNotNull().alias("base_failed"),
        first_rejection(ordered, columns).isNull().alias("kept"),
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document of the corpus."""
    return judge(read_table(spark, base, "documents"))
