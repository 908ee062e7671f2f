"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of some labelled text.
A document is parsed greedily into the longest phrases that occur there; the
language in whose text it needs the fewest phrases, weighted by what it costs to
point into that text, wins.

The automata are built from a bounded sample: per language, ``SAMPLE_TEXTS`` labelled
documents with up to ``SAMPLE_CHARS`` characters each. Whole documents are parsed, in
stretches of ``STRETCH`` letters that numpy steps through side by side. A text that is
null or has no letter is ``und`` (undetermined) with score 0, as is every text if
nothing is labelled; ties go to the language first in the alphabet.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.session import read_table

SAMPLE_TEXTS, SAMPLE_CHARS = 40, 500
#: Letters that are parsed without a break, and letters that are parsed together.
STRETCH, BLOCK_LETTERS = 256, 1 << 21
UNKNOWN, GAP, MOST_SYMBOLS = 0, 1, 120
DEAD, ROOT = 0, 1


@dataclass(frozen=True)
class Languages:
    """``symbols`` maps code points; ``tables[i]`` has language i's next state by state and symbol."""

    names: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    costs: list[float]


def automaton(letters: list[int], n_symbols: int) -> np.ndarray:
    """Transitions of the suffix automaton of a text; the last column stays where it is, as padding."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length = [DEAD, DEAD], [-1, 0]
    last = ROOT
    for letter in letters:
        new = len(moves)
        moves.append({})
        link.append(ROOT)
        length.append(length[last] + 1)
        at = last
        while at != DEAD and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at != DEAD:
            target = moves[at][letter]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at != DEAD and moves[at].get(letter) == target:
                    moves[at][letter] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    table = np.zeros((len(moves), n_symbols + 1), np.uint16 if len(moves) < 1 << 16 else np.uint32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    table[:, n_symbols] = np.arange(len(moves))
    return table


def to_symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    """Symbols of a text in lower case, with one gap for each run of other characters than letters."""
    found = symbols[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = found != GAP
    keep[1:] |= found[:-1] != GAP
    return found[keep]


def learn(labelled: DataFrame) -> Languages:
    """Languages of ``labelled`` (text, lang); rows without either are left out."""
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_CHARS) / 2).cast("int"))
    texts = labelled.where("text is not null and lang is not null").select(
        "lang", F.substring("text", middle, F.lit(SAMPLE_CHARS)).alias("part"), F.xxhash64("text").alias("draw")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "part"))
    sample: dict[str, str] = {}
    for row in texts.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS).orderBy("lang", "rank").collect():
        sample[row["lang"]] = sample.get(row["lang"], "") + "\n" + row["part"].lower()
    symbols = np.array([UNKNOWN if chr(c).isalpha() else GAP for c in range(0x110000)], np.uint8)
    letters = Counter(c for text in sample.values() for c in text if c.isalpha())
    for number, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:MOST_SYMBOLS]):
        symbols[ord(letter)] = GAP + 1 + number
    n_symbols = int(symbols.max()) + 1
    coded = [to_symbols(sample[name], symbols) for name in sorted(sample)]
    tables = [automaton(c.tolist(), n_symbols) for c in coded]
    return Languages(sorted(sample), symbols, tables, [float(np.log2(len(c) + 2)) for c in coded])


def count_phrases(stretches: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each column of ``stretches`` is parsed into."""
    width = table.shape[1]
    flat = table.reshape(-1)
    fresh = np.where(table[ROOT] == DEAD, ROOT, table[ROOT])
    unseen = table[ROOT] == DEAD
    state = np.full(stretches.shape[1], ROOT, np.int64)
    phrases = np.ones(stretches.shape[1], np.int64)
    for row in stretches:
        symbol = row.astype(np.int64)
        state *= width
        state += symbol
        state = flat.take(state).astype(np.int64)
        ended = np.flatnonzero(state == DEAD)
        phrases[ended] += 1
        state[ended] = fresh[symbol[ended]]
    return phrases + unseen[stretches].sum(axis=0)


def phrase_costs(texts: list[str], languages: Languages) -> np.ndarray:
    """Cost of each text (row) in each language (column); infinite for texts without letters."""
    padding = languages.tables[0].shape[1] - 1
    coded = [to_symbols(text, languages.symbols) for text in texts]
    counts = np.array([-(-len(c) // STRETCH) for c in coded])
    starts = np.cumsum(counts) - counts
    padded = np.full((int(counts.sum()), STRETCH), padding, np.uint8)
    flat = padded.reshape(-1)
    for start, c in zip(starts, coded, strict=True):
        flat[start * STRETCH : start * STRETCH + len(c)] = c
    stretches = np.ascontiguousarray(padded.T)
    owner = np.repeat(np.arange(len(texts)), counts)
    costs = np.stack(
        [
            np.bincount(owner, count_phrases(stretches, table), len(texts)) * cost
            for table, cost in zip(languages.tables, languages.costs, strict=True)
        ],
        axis=1,
    )
    costs[[not (c != GAP).any() for c in coded]] = np.inf
    return costs


def identify(text: Column, languages: Languages) -> Column:
    """``(lang, score)`` of a text; the score is how much cheaper the language is than the next best."""

    def judge(costs: np.ndarray) -> tuple[str, float]:
        best = int(costs.argmin())
        if not np.isfinite(costs[best]):
            return "und", 0.0
        others = np.delete(costs, best)
        return languages.names[best], float(1 - costs[best] / others.min()) if len(others) else 1.0

    def compute(texts: pa.Array) -> pa.Array:
        found: list[tuple[str, float]] = []
        block: list[str] = []
        size = 0
        for text in chain((t.as_py() or "" for t in texts), [None]):
            if text is None or (block and size + len(text) > BLOCK_LETTERS):
                known = block and languages.names
                found += map(judge, phrase_costs(block, languages)) if known else [("und", 0.0)] * len(block)
                block, size = [], 0
            if text is not None:
                block.append(text)
                size += len(text)
        # a worker stays for later tasks, and would keep this memory while the executor needs it
        pa.default_memory_pool().release_unused()
        names, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return F.arrow_udf(compute, "lang string, score double")(text)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents with a letter in their text; a missing ``lang`` is filled in, unless no document has one."""
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    languages = learn(docs)
    if not languages.names:
        return written
    told = F.coalesce("lang", identify(F.col("text"), languages)["lang"])
    return written.select(*[told.alias(c) if c == "lang" else F.col(c) for c in docs.columns])


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of them by a hash of the id."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(docs["text"], languages).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
