"""Passage removal, spelling variants and whitening against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.llm import repeated_text, spelling, whitening

LETTERS = random.Random(3)
PASSAGE = "".join(LETTERS.choice("abcdefg hiß ") for _ in range(900))
OTHER = "".join(LETTERS.choice("abcdefg hi ") for _ in range(700))


def repeated_bytes(texts: list[bytes], size: int) -> list[list[bool]]:
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        covered = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                covered[i : i + size] = [True] * size
        out.append(covered)
    return out


def test_repeats_are_removed_like_brute_force(spark):
    texts = [
        None,
        "",
        "short",
        PASSAGE,
        OTHER + PASSAGE[100:650] + "end",
        PASSAGE[:450] + "x" + PASSAGE[451:],
        OTHER[:399],
        OTHER[50:449],  # one byte too short to repeat
        "z" * 1500,  # repeats itself
        PASSAGE[500:] + OTHER[::-1],
        OTHER[::-1],
        OTHER[::-1],  # a whole text twice, with a repeated id
    ]
    ids = [None, *range(1, 11), 10]
    rows = [(i, t, "a column whose name clashes") for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string").repartition(3)
    got = repeated_text.without_repeats(docs).collect()
    data = [(t or "").encode() for t in texts]
    expected = []
    for i, t, covered in zip(ids, data, repeated_bytes(data, repeated_text.REPEAT_BYTES), strict=True):
        turns = [k for k in range(len(t) + 1) if (k < len(t) and covered[k]) != (k > 0 and covered[k - 1])]
        kept = bytes(b for b, c in zip(t, covered, strict=True) if not c)
        expected.append((i, tuple(zip(turns[::2], turns[1::2], strict=True)), kept))
    assert Counter((r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got) == Counter(expected)
    assert sum(bool(spans) for _, spans, _ in expected) == 7


def test_repeats_across_slices(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", 1000)
    long = "".join(LETTERS.choice("abcdefghij") for _ in range(5000))
    docs = spark.createDataFrame([(1, long), (2, "start" + long[700:4200])], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.removed] for r in repeated_text.without_repeats(docs).collect()}
    assert got == {1: [(700, 4200)], 2: [(5, 3505)]}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    some = random.Random(5)
    base = ["".join(some.choice("abé") for _ in range(some.randint(3, 9))) for _ in range(120)]
    base += ["aaa", "aaaa", "aaaaa", "b" * 400, "b" * 401, "b" * 200 + "c" + "b" * 199]
    counts = {w: some.choice([1, 2, 5, 11, 60]) for w in base}
    text = " ".join(w.replace("a", "A") for w, n in counts.items() for _ in range(n))
    docs = spark.createDataFrame([(1, text), (None, None), (2, "12 - é"), (2, "")], "doc_id long, text string")
    got = {tuple(r) for r in spelling.spelling_variants(docs, 3, 2).collect()}
    kept = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    forms = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in near.items() if v}
    forms = {w: f for w, f in forms.items() if kept[f] >= 5 * kept[w]}

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    assert got == {(w, forms.get(w), root(w), n, len(near[w]), kept.get(forms.get(w))) for w, n in kept.items()}
    assert any(root(w) != forms[w] for w in forms)


def test_the_trie_is_built_without_broadcasts(spark):
    words = spark.createDataFrame([("letters", 5), ("letter", 9)], "word string, n long")
    plan = spelling.trie_edges(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(docs, 3, 1).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, 2, 1)


def test_whitening_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    offsets = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, [int(x) for x in v], "clashes") for i, v in enumerate(offsets)]
    odd = [(None, None, ""), (-1, [1, None, 3, 4, 5, 6], ""), (-2, [], ""), (-3, [1, 2], "")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, v array<long>, whitened string")
    whitened, learned = whitening.whiten(frame, "v", 4)
    got = {r.vec_id: r for r in whitened.collect()}
    assert set(got) == set(range(300))
    centred = offsets - offsets.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert learned.identity_error < 1e-12 and np.isclose(learned.total_variance, values.sum())
    exact = [int(sum((300 * int(x) - int(s)) ** 2 for x, s in zip(v, offsets.sum(axis=0), strict=True))) for v in offsets]
    assert [got[i].deviation for i in range(300)] == exact


def test_vectors_without_variance(spark):
    schema = "vec_id long, v array<float>"
    same = spark.createDataFrame([(i, [1.5, 2.5]) for i in range(3)] + [(9, [float("nan"), 1.0])], schema)
    assert [r.whitened for r in whitening.whiten(same, "v", 2)[0].collect()] == [[], [], []]
    assert whitening.whiten(spark.createDataFrame([], schema), "v", 2)[0].count() == 0


def test_eigenpairs_of_a_large_matrix_with_restarts():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((400, 400)))[0]
    values = np.concatenate([[900, 900, 500, 40, 39.9], np.linspace(30, 0, 395)])
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda t: matrix @ t, 400, 8)
    assert np.allclose(found, values[:8], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12
