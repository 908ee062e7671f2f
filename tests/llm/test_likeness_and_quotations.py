"""Likeness of fingerprints and quoted notices against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

from collections import Counter

from arrears.llm import license_scan, merkle

TEXTS = [
    "",
    " \n\n ",
    "one line",
    "another text",
    "a few words here\n\nand there\n\nthen the end",
    "others stand here\n\nor elsewhere\n\nuntil the last",
    " ".join(f"w{i}" for i in range(40)),
    " ".join(f"w{i}" for i in range(20)) + " " + " ".join(f"v{i}" for i in range(20)),
    "First. Second. First. Second. Third\n" * 9,
    "First. Second\n" * 30,
    "one line\n",
]


def pieces(text: str) -> Counter:
    found = Counter()
    for paragraph in text.split("\n"):
        for sentence in paragraph.split(". "):
            words = sentence.split(" ")
            found.update(p for i in range(0, len(words), 8) if (p := " ".join(words[i : i + 8])).strip())
    return found


def test_likeness_is_the_share_of_common_pieces():
    prints = [merkle.fingerprint_text(t) for t in TEXTS]
    assert len({p[:32] for p in prints}) == len(TEXTS)
    for a, x in zip(TEXTS, prints, strict=True):
        for b, y in zip(TEXTS, prints, strict=True):
            ours, theirs = pieces(a), pieces(b)
            total = ours.total() + theirs.total()
            expected = 1.0 if a == b else 2 * (ours & theirs).total() / total if total else 0.0
            assert merkle.likeness_of(x, y) == expected, (a, b)
    assert merkle.likeness_of(prints[2], prints[3]) == merkle.likeness_of(prints[4], prints[5]) == 0
    assert merkle.likeness_of(prints[6], prints[7]) == 0.4


def longest_common_pairs(words: list[str], notice: list[str]) -> int:
    """Most word pairs of a notice that stand in a text in the notice's order."""
    ours, theirs = list(zip(words, words[1:])), list(zip(notice, notice[1:]))
    row = [0] * (len(theirs) + 1)
    for pair in ours:
        before = row[:]
        for j, other in enumerate(theirs):
            row[j + 1] = before[j] + 1 if pair == other else max(before[j + 1], row[j])
    return row[-1]


def test_quotations_need_most_of_a_notice_in_its_order(spark):
    notices = [n.text.split() for n in license_scan.NOTICES]
    gpl, bsd = notices[5], notices[6]
    cases = {
        "terms of use " * 12: set(),
        " ".join(gpl): {5},
        " ".join(gpl[9:] + gpl[:9]): set(),  # halves in the wrong order
        " ".join(reversed(bsd)): set(),
        "so " + " ".join(bsd[:4] + ["quite", "freely"] + bsd[4:]): {6},
        " ".join(gpl[:3] + gpl[4:]) + " and " + " ".join(bsd): {5, 6},
        "free software " * 3000: set(),
        "": set(),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = license_scan.quotations(docs).where("notice >= 0").collect()
    for i, (text, expected) in enumerate(cases.items()):
        rows = [r for r in found if r.doc_id == i]
        assert {r.notice for r in rows} == expected and len(rows) == len(expected), text[:60]
        for r in rows:
            words = text.split()[r.start : r.end]
            notice = notices[r.notice]
            assert r.coverage == longest_common_pairs(words, notice) / (len(notice) - 1)
            assert len(words) <= len(notice) + 2 * license_scan.NEAR_DIAGONALS
    twice = spark.createDataFrame([(1, " ".join(gpl + gpl))], "doc_id long, text string")
    spans = license_scan.quotations(twice).where("notice = 5").orderBy("start").collect()
    assert [(r.start, r.end) for r in spans] == [(0, len(gpl)), (len(gpl), 2 * len(gpl))]
    assert license_scan.quotations(docs.limit(0)).count() == 0
