"""The n-gram join over large columns, cut into many cells, against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

from arrears.llm import ngram_join


def grams(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_groups_of_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SMALL_COLUMN", 3)
    monkeypatch.setattr(ngram_join, "CELL_SETS", 4)
    some = random.Random(11)
    word = lambda: f"w{some.randrange(10**6)}"
    texts = []
    for base in ([word() for _ in range(150)] for _ in range(3)):
        for _ in range(25):  # random edits: many copies are alike only by way of others
            copy = list(base)
            for _ in range(some.randrange(6)):
                copy[some.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        chain = list(base)
        for _ in range(12):  # each is alike with the next, the first isn't with the last
            chain[some.randrange(len(chain))] = word()
            chain[some.randrange(len(chain))] = word()
            texts.append(" ".join(chain))
    shared = " ".join(word() for _ in range(40))
    texts += [shared + " " + " ".join(word() for _ in range(some.randrange(5, 60))) for _ in range(20)]
    some.shuffle(texts)

    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert got == dict(enumerate(group))
    assert 5 < len(set(group)) < len(texts) - 30
