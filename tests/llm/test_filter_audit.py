"""The filter audit against running every order of the filters."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from cargoline.llm import filter_audit as audit
from cargoline.llm.jobs import filter_audit_job

LONG = " ".join(f"w{i}" for i in range(250))
# Texts made up for the test; each filter rejects some, several reject most.
DOCUMENTS = [
    (1, "a", LONG), (2, "a", LONG), (3, "b", LONG), (4, "b", "short text"), (5, None, "short text"), (6, "a", None), (7, "a", ""),
    (8, "a", "word " * 300), (9, "b", LONG + " #"), (10, "b", LONG.upper()), (11, "b", "W$ " * 300), (12, "a", LONG + "\n| x"),
    (13, None, "W$ " * 300), (14, "a", "é" * 900), (15, "", LONG), (0, "b", LONG.upper() + " "),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 1, 1), (8, 0, 1), (9, 1, None), (11, None, 1), (12, 1, 1), (99, 1, 1)]


def rejected(id, text) -> dict[str, bool]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(other < id and (t or "") == text for other, _, t in DOCUMENTS),
    }


def by_hand() -> set[tuple]:
    fails = {id: rejected(id, text) for id, _, text in DOCUMENTS}
    good = {id for id, quality, _ in LABELS if quality == 1}
    toxic = {id for id, _, t in LABELS if t == 1}
    rows = []
    for part in {source or "" for _, source, _ in DOCUMENTS}:
        ids = [id for id, source, _ in DOCUMENTS if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                failing = {id for id in ids if fails[id][letter]}
                out = left & failing
                left -= out
                total[letter] += len(out)
                alone = sum(sum(fails[id].values()) == 1 for id in failing)
                rows.append((part, "".join(order), step, len(left), len(out), len(failing - out), alone, len(out & good), len(out & toxic)))
        rows = [(*r, total[r[1][r[2] - 1]]) if r[0] == part and len(r) == 9 else r for r in rows]
    return set(rows)


def test_every_step_of_every_order(spark, tmp_path):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, source string, text string").withColumn("failures", F.lit("another column"))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit_job(spark, str(tmp_path)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 3 * 120 * 5 and set(rows) == by_hand()


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, LONG), (None, LONG), (1, LONG), (1, LONG), (2, LONG)], "doc_id long, text string")
    found = audit.with_failures(docs).select("doc_id", "failures").collect()
    assert sorted((r[0] or 0, r[1]) for r in found) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 16)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit.audit_filters(audit.with_failures(docs), "source", {}).count() == 0
