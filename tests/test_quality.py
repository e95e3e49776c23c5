"""Each kind of assertion finds a fault planted in rows built here."""

from __future__ import annotations

import pytest

from cargoline.operators import quality as Q


def test_not_null_counts_nulls_per_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "c")], "a int, b string")
    got = {r.column_name: r.failures for r in Q.check_not_null(df, "t", ["a", "b"]).collect()}
    assert got == {"a": 1, "b": 2}


def test_unique_counts_repeated_values_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,), (None,), (None,)], "k int")
    assert Q.check_keys({"t": df}, [("t", "k", "unique", None)]).collect() == [("t", "k", "unique", None, 2)]


def test_relationship_ignores_null_keys_and_finds_orphans(spark):
    child = spark.createDataFrame([(1, 3), (None, 1), (9, 9), (9, None)], "fk long, other int")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "pk int")
    assertions = [("c", "fk", "relationships", "p.pk"), ("c", "other", "relationships", "p.pk"), ("p", "pk", "unique", None), ("c", "fk", "unique", None)]
    found = Q.check_keys({"c": child, "p": parent}, assertions).collect()
    assert [tuple(r) for r in found] == [(*a, n) for a, n in zip(assertions, [2, 2, 1, 1])]


def test_checks_of_empty_tables_pass(spark):
    none = spark.createDataFrame([], "k int")
    assert Q.check_keys({"t": none}, [("t", "k", "unique", None), ("t", "k", "relationships", "t.k")]).select("failures").collect() == [(0,), (0,)]


def test_failed_checks_stop_a_run(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    report = Q.check_keys({"t": df}, [("t", "k", "unique", None)]).unionByName(Q.check_not_null(df, "t", ["k"]))
    with pytest.raises(Q.QualityError, match="column_name=k, check_name=unique, failures=1") as error:
        Q.require_passing(report)
    assert error.value.failures == 2
    Q.require_passing(report.where("failures = 0"))


def test_accepted_values_counts_distinct_outsiders(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (2,), (5,), (None,)], "v int")
    assert Q.check_accepted_values(df, "t", "v", [0, 1]).first().failures == 2


def test_not_empty_gate(spark):
    assert Q.check_not_empty(spark.createDataFrame([], "a int"), "t").first().passed is False
    assert Q.check_not_empty(spark.createDataFrame([(1,)], "a int"), "t").first().row_count == 1
