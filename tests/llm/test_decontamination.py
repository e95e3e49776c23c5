"""Benchmark passages found by the automaton against a search for every window."""

from __future__ import annotations

import random
import re

import pytest

from cargoline.llm import decontamination


def plain_words(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        own = plain_words(body)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def samples(seed: int) -> tuple[list[tuple], list]:
    """Texts over few words, made up for the test, so that passages overlap in every way."""
    rng = random.Random(seed)
    def text(n):
        return "".join(rng.choice(["a", "B", "é", "d4"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(str(i), text(rng.choice([0, 1, 3, 5, 8, 12, 30]))) for i in range(rng.choice([1, 6]))]
    docs = [None, "", " .,!", *(text(rng.randrange(60)) for _ in range(15)), text(20) + items[-1][1] + text(5)]
    return [(i, x) for i, x in items], docs


@pytest.mark.parametrize("seed", range(60))
def test_spans_match_a_search_for_every_window(seed):
    items, docs = samples(seed)
    window = 3 + seed % 4
    automaton = decontamination.ItemAutomaton([(i, x.encode()) for i, x in items], window)
    for doc in docs:
        words = decontamination.folded_words((doc or "").encode())
        spans, found = automaton.spans(words)
        assert (len(words), sum(b - a for a, b in spans), sorted(found)) == plain(doc, items, window)


@pytest.mark.parametrize("block_bytes", [16_000_000, 40])
def test_columns_and_cleaned_text(spark, block_bytes):
    item = "Which of these twelve words are copied from the item, word by word?"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, "tiny item"), (4, item + " again")], "item_id long, text string")
    docs = [(0, f"Before. {item.upper()} After é.", "x"), (1, "clean Text", "x"), (None, None, None), (2, "", "x"), (3, "a TINY, item!", "x"), (3, "a TINY, item!", "x")]
    found = decontamination.find_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string, n_hit string"), benchmark, block_bytes=block_bytes).collect()
    got = sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"], r["clean_text"]) for r in found), key=repr)
    assert got == sorted([
        (0, 16, 13, ["1", "4"], "Before. ? After é."), (1, 2, 0, [], "clean Text"), (None, 0, 0, [], None), (2, 0, 0, [], ""),
        (3, 3, 2, [""], "a !"), (3, 3, 2, [""], "a !")], key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in decontamination.find_benchmark_text(docs, none).collect()] == [0]
    assert decontamination.find_benchmark_text(docs.limit(0), none).count() == 0


def test_a_filter_on_the_result_searches_no_text_again(spark, capsys):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    decontamination.find_benchmark_text(docs, items).where("2 * n_hit < n_words").select("clean_text").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
