"""Signatures estimate multiset overlap, and classes are what brute force finds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cargoline.llm import near_duplicates, shingles


def plain_overlap(a: str, b: str) -> float:
    def grams(text):
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    x, y = grams(a), grams(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def corpus(seed: int = 3) -> list[str]:
    """Texts made up for the test: one large group of near copies, small groups, and texts alone."""
    rng = random.Random(seed)
    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 60, 300]))) for _ in range(60)]
    base[0] = " ".join(f"w{rng.randrange(3000)}" for _ in range(300))
    texts = base + [edited(rng, base[0], rng.randrange(8)) for _ in range(150)]
    texts += [edited(rng, b, 1) for b in base[1:30]] + [base[1]] * 40
    return texts + [base[2] + " " + base[3], "a b c", "a b c", "a b d", "x y " * 50, "x y " * 48]


def test_signatures_estimate_the_overlap():
    rng = random.Random(1)
    a = " ".join(f"w{rng.randrange(40)}" for _ in range(900)) + " x y" * 60
    others = [edited(rng, a, n) for n in (0, 5, 20, 60)] + [a + " x y" * 100]
    first, *rest = shingles.signatures([t.encode() for t in [a, *others]])
    for other, row in zip(others, rest):
        assert np.mean(first == row) == pytest.approx(plain_overlap(a, other), abs=0.15)


def test_classes_match_brute_force(spark):
    texts = corpus()
    root = list(range(len(texts)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] or plain_overlap(texts[i], texts[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, class_id long")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.with_classes(docs).collect()}
    assert got == {i: find(i) for i in range(len(texts))}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({find(i) for i in range(len(texts))})


def test_near_copies_within_a_template_family(spark):
    """Pages made up for the test share a template (overlap 0.75); 100 of them have one near copy each."""
    rng = random.Random(5)
    def words(n):
        return " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    template = words(260)
    own = [words(40) for _ in range(2000)]
    pages = [f"{template} {o}" for o in own] + [f"{template} {o[:len(o) * 3 // 10]} {words(28)}" for o in own[:100]]
    assert plain_overlap(pages[0], pages[1]) < 0.8 <= plain_overlap(pages[0], pages[2000])
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.with_classes(docs).collect()}
    assert got == {i: i - 2000 if i >= 2000 else i for i in range(len(pages))}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (None, "a b"), (3, " \n"), (3, " \n"), (4, "a b")], "doc_id long, text string")
    classes = [(r["doc_id"], r["class_id"]) for r in near_duplicates.with_classes(docs).collect()]
    assert sorted(classes, key=repr) == sorted([(1, 1), (2, 1), (None, 4), (None, 4), (3, 3), (3, 3), (4, 4)], key=repr)
    assert sorted(r["doc_id"] for r in near_duplicates.one_of_each(docs).collect()) == [1, 3, 4]
    assert near_duplicates.with_classes(docs.limit(0)).count() == 0


def test_rare_passages_are_found_once_per_text(spark, capsys, monkeypatch):
    stored = near_duplicates.stored

    def explained(df, purpose):
        df.explain()
        return stored(df, purpose)

    monkeypatch.setattr(near_duplicates, "stored", explained)
    texts = spark.createDataFrame([(b"1", b"1", b"a b c"), (b"2", b"2", b"a b d")], "node binary, root binary, text binary")
    near_duplicates._sharing_rare_passages(texts)
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
