"""Merkle fingerprints of documents: sections of paragraphs of sentences of a few words each.

A fingerprint is the tree's root digest and, after a colon, the short digests of its
leaves, laid out as the tree: ``|`` between sections, ``;`` between paragraphs and
``,`` between leaves. A leaf holds up to ``LEAF_WORDS`` words of one sentence, so an
edit within a long sentence leaves the rest of it recognisable. Equal texts have
equal roots. For unequal texts, branches written alike are alike, so only differing
ones are looked into.

A section ends with a paragraph whose digest says so, not after a fixed number, so
an insertion changes its own section only. Blank lines belong to the tree, but have
no leaves: texts aren't alike for them. A null text counts as empty. Each row is
fingerprinted by itself, so repeated rows get equal fingerprints and an empty table
gives none.
"""

from __future__ import annotations

from base64 import b64encode
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Most words in a leaf.
LEAF_WORDS = 8
#: Base64 digits of a leaf as written in a fingerprint; the root is built from whole digests.
LEAF_DIGITS = 6
#: One paragraph in so many ends its section.
SECTION_PARAGRAPHS = 8


def digest(parts: bytes) -> bytes:
    return blake2b(parts, digest_size=16).digest()


def leaves_of(sentence: str) -> list[str]:
    words = sentence.split(" ")
    return [" ".join(words[i : i + LEAF_WORDS]) for i in range(0, len(words), LEAF_WORDS)]


def fingerprint_text(text: str) -> str:
    sections: list[list[str]] = []
    tops, within, paragraphs = [], [], []
    for paragraph in text.split("\n"):
        sentences, written = [], []
        for sentence in paragraph.split(". "):
            leaves = leaves_of(sentence)
            digests = [digest(leaf.encode()) for leaf in leaves]
            sentences.append(digest(b"".join(digests)))
            written += [b64encode(d)[:LEAF_DIGITS].decode() for d, leaf in zip(digests, leaves, strict=True) if leaf.strip()]
        node = digest(b"".join(sentences))
        within.append(node)
        paragraphs.append(",".join(written))
        if node[0] % SECTION_PARAGRAPHS == 0:
            tops.append(digest(b"".join(within)))
            sections.append(paragraphs)
            within, paragraphs = [], []
    if within:
        tops.append(digest(b"".join(within)))
        sections.append(paragraphs)
    return digest(b"".join(tops)).hex() + ":" + "|".join([";".join(s) for s in sections])


def tree_of(fingerprint: str) -> list[str]:
    return fingerprint.partition(":")[2].split("|")


def count_leaves(branches: Counter) -> Counter:
    joined = ",".join(branches.elements()).replace(";", ",")
    return Counter([leaf for leaf in joined.split(",") if leaf])


def likeness_of(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common: 1 if the texts are equal, 0 if none is."""
    if a[:32] == b[:32]:
        return 1.0
    ours, theirs = Counter(tree_of(a)), Counter(tree_of(b))
    same = ours & theirs
    alike = count_leaves(same).total()
    left, right = count_leaves(ours - same), count_leaves(theirs - same)
    total = 2 * alike + left.total() + right.total()
    return 2 * (alike + (left & right).total()) / total if total else 0.0


def changed_of(a: str, b: str) -> list[int]:
    """Paragraphs of ``a``, from 0, that ``b`` lacks."""
    known, number, changed = set(tree_of(b)), 0, []
    paragraphs = {p for branch in known for p in branch.split(";")}
    for branch in tree_of(a):
        own = branch.split(";")
        if branch not in known:
            changed += [number + i for i, p in enumerate(own) if p not in paragraphs]
        number += len(own)
    return changed


def fingerprint(text: Column) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(t or "") for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(compute, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    def compute(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        pairs = zip(ours.to_pylist(), theirs.to_pylist(), strict=True)
        return pa.array([likeness_of(x, y) for x, y in pairs], pa.float64())

    return F.arrow_udf(compute, "double")(a, b)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where an edit took place: paragraphs of the first text, from 0, that the second lacks."""

    def compute(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        pairs = zip(ours.to_pylist(), theirs.to_pylist(), strict=True)
        return pa.array([changed_of(x, y) for x, y in pairs], pa.list_(pa.int32()))

    return F.arrow_udf(compute, "array<int>")(a, b)
