"""Token counts against the tokenizer itself, and packed sequences back to texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cargoline.llm import jobs, packing, token_counts
from cargoline.llm.frequent import most_frequent

# Texts made up for the test: special strings, composed and decomposed accents, odd spaces, a very long word.
TEXTS = ["", " ", "Hello, World's BEST 123!", "a<|endoftext|>b <|StartOfText|> <|startoftext|>", "é é É ΑΣ ΑΣ. İI ß ẞ", "\x1c\x1f\x85  x y　z",
         "don't we'll I'M THEY'RE", "日本語 テスト 🙂👩‍👩‍👧 ½ ² Ⅷ", "x" * 20000, "#$%" * 50 + "\n\t\r\n", "﻿a​b", "the cat " * 3000]


@pytest.mark.parametrize("frequent", [0, 5, 100_000])
def test_counts_equal_the_tokenizer(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    monkeypatch.setattr(token_counts, "HELD", 10)
    path = token_counts.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(None, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.with_token_counts(docs, path).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(TEXTS)} | {None: 0}
    assert token_counts.with_token_counts(docs.limit(0), path).count() == 0


def test_report_on_the_corpus(spark, small_dir):
    library = Tokenizer.from_file(token_counts.tokenizer_path("word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    rows = jobs.token_counts_job(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[r["doc_id"]].encode()), n, n > 2048)


def test_frequent_rows_are_those_with_the_highest_counts(spark):
    counted = spark.createDataFrame([(i, 1000 // (i + 1)) for i in range(500)], "word int, n long")
    kept = {r["word"] for r in most_frequent(counted, 40).collect()}
    assert 30 <= len(kept) <= 40 and kept == set(range(len(kept)))
    assert most_frequent(counted, 500).count() == 500 and most_frequent(counted, 0).count() == 0


def test_best_fit_matches_a_linear_search():
    rng = random.Random(1)
    lengths = [rng.randint(1, 64) for _ in range(500)]
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= n
        else:
            rooms.append(64 - n)
    packed = packing.best_fit(lengths, 64)
    assert sorted(i for s in packed for i in s) == list(range(500))
    assert sorted(64 - sum(lengths[i] for i in s) for s in packed) == sorted(rooms)


def test_packed_documents_round_trip(spark):
    ranks = token_counts.tokenizer_path("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(99, None, "x")], "doc_id long, text string, input_ids string")
    parts = defaultdict(dict)
    for row in packing.pack_documents(docs, ranks, length=128).collect():
        ids, ends = np.frombuffer(row["input_ids"], "<u2"), row["cu_seqlens"]
        assert len(ids) == 128 and ends[0] == 0 and row["position_resets"] == ends[:-1]
        for doc, at, start, end in zip(row["doc_ids"], row["doc_offsets"], ends, ends[1:]):
            parts[doc][at] = ids[start:end].tolist()
    encoding = packing.byte_encoding(ranks)
    whole = {doc: [x for at in sorted(p) for x in p[at]] for doc, p in parts.items()}
    assert all(ids[-1] == 50256 for ids in whole.values())
    assert {doc: encoding.decode(ids[:-1]) for doc, ids in whole.items()} == dict(enumerate(TEXTS)) | {99: ""}
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0
