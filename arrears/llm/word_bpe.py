"""Byte-pair encoding and decoding with a published vocabulary, in numpy.

Texts are cut at white space, so only the distinct words of a batch are merged. All
of them lie in one flat array of symbols: each round finds every neighbouring
pair's rank by binary search over the sorted merge table, and merges the
lowest-ranked pair of every word at once.

The vocabulary file is of the kind that lower-cases text, drops white space and
marks the ends of words. A null or empty text has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.session import read_table

WORD_END = "</w>"
#: What the vocabulary's own pre-tokenizer keeps together, for words without white space.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
#: White space by Unicode; str.split() also cuts at the four information separators.
SPACES = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Texts that are looked at together, and distinct words remembered between such blocks.
BLOCK_TEXTS, MOST_WORDS = 500, 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Merge table sorted by pair, symbol ids of single bytes, and every token's text."""

    tokens: list[str]
    specials: dict[str, int]
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    inner: np.ndarray
    final: np.ndarray


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"]
    specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = [""] * (max([*ids.values(), *specials.values()]) + 1)
    for text, number in (ids | specials).items():
        tokens[number] = text
    merges = spec["model"]["merges"]
    left = np.array([ids[a] for a, _ in merges], np.int64)
    right = np.array([ids[b] for _, b in merges], np.int64)
    pairs = left * len(tokens) + right
    order = np.argsort(pairs)
    letters = byte_letters()
    return Vocabulary(
        tokens,
        specials,
        pairs[order],
        order.astype(np.int64),
        np.array([ids[a + b] for a, b in merges], np.int64)[order],
        np.array([ids[c] for c in letters], np.int64),
        np.array([ids[c + WORD_END] for c in letters], np.int64),
    )


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Token ids of every word, each at least one byte long."""
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    raw = np.frombuffer(b"".join(words), np.uint8)
    symbols = vocabulary.inner[raw]
    symbols[ends - 1] = vocabulary.final[raw[ends - 1]]
    owner = np.repeat(np.arange(len(words)), lengths)
    never = len(vocabulary.pairs)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        pair = symbols[:-1] * len(vocabulary.tokens) + symbols[1:]
        place = np.minimum(np.searchsorted(vocabulary.pairs, pair), never - 1)
        known = (vocabulary.pairs[place] == pair) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(known, vocabulary.ranks[place], never), never)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
        settled = lowest == never
        done.append((owner[settled], symbols[settled]))
        chosen = np.flatnonzero((rank == lowest) & ~settled)
        # of equal letters in a row, every second pair overlaps the one before
        first = np.flatnonzero(np.append(True, np.diff(chosen) != 1)) if len(chosen) else chosen
        within = np.arange(len(chosen)) - np.repeat(first, np.diff(np.append(first, len(chosen))))
        chosen = chosen[within % 2 == 0]
        symbols[chosen] = vocabulary.merged[place[chosen]]
        keep = ~settled
        keep[chosen + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    owners = np.concatenate([o for o, _ in done])
    order = np.argsort(owners, kind="stable")
    ids = np.concatenate([s for _, s in done])[order]
    return np.split(ids, np.cumsum(np.bincount(owners, minlength=len(words)))[:-1])


def lower(text: str) -> str:
    """Lower case letter by letter, so a capital sigma at a word's end stays a plain sigma."""
    return text.replace("Σ", "σ").lower()


class Encoder:
    """Remembers the token ids and token texts of words as joined strings."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.specials)) + ")")
        self.ids: dict[str, str] = {}
        self.texts: dict[str, str] = {}

    def split(self, text: str) -> list[str]:
        if any(c in text for c in SEPARATORS):
            return [w for w in SPACES.split(text) if w]
        return text.split()

    def learn(self, words: list[str]) -> None:
        """Encode words that are new."""
        parts: dict[str, int] = {}
        made_of: list[list[int]] = []
        for word in words:
            numbers = []
            for i, stretch in enumerate(self.special.split(word)):
                if i % 2:
                    numbers.append(-self.vocabulary.specials[stretch])
                else:
                    clean = lower(unicodedata.normalize("NFC", stretch))
                    numbers += [parts.setdefault(p, len(parts)) for p in PARTS.findall(clean)]
            made_of.append(numbers)
        merged = merge_words([p.encode() for p in parts], self.vocabulary) if parts else []
        tokens = self.vocabulary.tokens
        ids = [" ".join(map(str, m)) for m in (x.tolist() for x in merged)]
        texts = [" ".join([tokens[i] for i in x.tolist()]) for x in merged]
        for word, numbers in zip(words, made_of, strict=True):
            self.ids[word] = " ".join([ids[n] if n >= 0 else str(-n) for n in numbers])
            self.texts[word] = " ".join([texts[n] if n >= 0 else tokens[-n] for n in numbers])

    def encode(self, texts: list[str | None]) -> list[tuple[str, str]]:
        """Ids and decoded text of each text, both joined by single spaces."""
        words = [self.split(text or "") for text in texts]
        if len(self.ids) > MOST_WORDS:
            self.ids.clear()
            self.texts.clear()
        self.learn(list(set().union(*words).difference(self.ids)))
        ids, decoded = self.ids.__getitem__, self.texts.__getitem__
        return [(" ".join(map(ids, w)), " ".join(map(decoded, w))) for w in words]


def encoded(text: Column, tokenizer_path: str, digests: bool = False) -> Column:
    """Token ids and the text they decode to, as ``(n_tokens, ids, decoded)``.

    ``ids`` are decimal numbers joined by spaces. With ``digests`` both strings are
    replaced by their SHA-256, so long texts need not travel back.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def digest(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest() if digests else value

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            counts, ids, texts = [], [], []
            for start in range(0, len(batch), BLOCK_TEXTS):
                for numbers, decoded in encoder.encode(batch.slice(start, BLOCK_TEXTS).to_pylist()):
                    counts.append(numbers.count(" ") + 1 if numbers else 0)
                    ids.append(digest(numbers))
                    texts.append(digest(decoded))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["n_tokens", "ids", "decoded"],
            )

    return F.arrow_udf(encode, "n_tokens long, ids string, decoded string")(text)


def encoding_digests(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, base, "documents")
    return docs.select("doc_id", encoded(docs["text"], path, digests=True).alias("e")).select(
        "doc_id",
        "e.n_tokens",
        F.col("e.ids").alias("ids_sha256"),
        F.col("e.decoded").alias("decoded_sha256"),
    )
