"""Quality measurements against a plain reading of the same texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from cargoline.llm import quality_rules as quality

# Texts made up for the test: odd white space, repeats, symbols, no words at all.
TEXTS = [
    None, "", " \t\n\x0b\x0c\r ", "one", "a b c", "a b c a b c", "a a a a a", "x\ny\nx\n \n\nx",
    "# * $ % & | < > word", "naïve\u00a0space stays one\u2003word", "\x1c control \x1f", "🙂🙂 a",
    "the cat sat on the mat the cat sat " * 30, " ".join(f"w{i % 97}" for i in range(3000)),
    " ".join(f"u{i}" for i in range(5000)), "a b c d a b c e b c d", "A\r\nA\r\nB",
]


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


@pytest.fixture(scope="module")
def ledger(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    return quality.quality_ledger(docs)


def test_measurements_match_a_plain_reading(ledger):
    rows = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_policies_and_ablations_agree_with_the_ledger(ledger):
    bits = [r["failures"] for r in ledger.collect()]
    for policy in (quality.BASE, quality.STRICT):
        assert ledger.where(quality.passes(policy)).count() == sum(b & policy.mask == 0 for b in bits)
        found = {r["rule"]: (r["failed"], r["only_this_rule"]) for r in quality.ablations(ledger, policy).collect()}
        expected = {rule: (sum(b >> i & 1 for b in bits), sum(b & policy.mask == 1 << i for b in bits))
                    for i, rule in enumerate(quality.RULES) if rule in policy.rules}
        assert found == expected


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a b", "mine")], "doc_id long, text string, n_words string")
    assert [r["n_words"] for r in quality.quality_ledger(docs).collect()] == [2]
    assert quality.quality_ledger(docs.limit(0)).count() == 0
