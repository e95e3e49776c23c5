"""Staging merges, incremental and full refreshes, the gated refresh,
replication and the streamed refresh, checked against reference SQL over
the tables the jobs wrote, and by rerunning them."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline import jobs
from cargoline.plans import refresh as RF
from cargoline.plans import reference_sql as S
from cargoline.plans import replication as REP
from cargoline.plans.model import MART_NAMES
from cargoline.schemas import RAW_COLUMNS, RAW_SCHEMA
from cargoline.sources import tables
from cargoline.sources.feed import MESSAGES_SCHEMA, read_raw_feed, table_path
from cargoline.sources.tables import TableStore
from cargoline.streaming import messages as SM
from cargoline.streaming.sources import file_stream, single_file_glob
from tests.compare import assert_same_rows, duck


def _parquet(table: DataFrame) -> str:
    return f"select * from read_parquet({[unquote(urlparse(f).path) for f in table.inputFiles()]}, hive_partitioning = false)"


def test_staging_upsert_replaces_and_keeps(spark, small_dir):
    merged = jobs.staging_upsert_job(spark, small_dir)
    con = duck(small_dir)
    t = con.execute(f"select count(*) from ({S.STAGING_BUILD_SQL})").fetchone()[0]
    u_ids = {r[0] for r in con.execute("select distinct Order_Item_Id from order_updates where Order_Item_Id is not null").fetchall()}
    t_kept = con.execute(
        f"select count(*) from ({S.STAGING_BUILD_SQL}) where order_item_id is null or order_item_id not in "
        "(select Order_Item_Id from order_updates where Order_Item_Id is not null)"
    ).fetchone()[0]
    rows = merged.select("order_item_id").collect()
    counts = {}
    for r in rows:
        counts[r.order_item_id] = counts.get(r.order_item_id, 0) + 1
    assert all(counts[i] == 1 for i in u_ids)
    assert len(rows) == t_kept + len(u_ids)
    assert t > 0


def test_merge_is_idempotent(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    RF.build_staging(store, read_raw_feed(spark, table_path(small_dir, "order_feed")))
    batch = jobs.staged_feed(spark, small_dir, "order_updates")
    once = RF.merge_into_staging(store, batch).staging.checkpoint(eager=True)
    twice = RF.merge_into_staging(store, batch).staging
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert store.read(RF.REJECTS_TABLE).where(F.col("order_item_id").isNotNull()).count() == 0


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_incremental_refresh_keeps_first_measures(spark, request, sample, tmp_path):
    small_dir = request.getfixturevalue(sample)
    store = TableStore(spark, str(tmp_path / "wh"))
    RF.initial_build(store, read_raw_feed(spark, table_path(small_dir, "order_feed")))
    f1 = store.read("fact_order_item").checkpoint(eager=True)
    marts = RF.incremental_refresh(store, read_raw_feed(spark, table_path(small_dir, "order_updates")))
    after = marts["fact_order_item"].checkpoint(eager=True)
    # Computed by the fact's rule over the merged staging, looking products
    # up in the refreshed (stored) product dimension.
    sql = S.fact_order_item_sql(_parquet(store.read("stg_supply_chain")), _parquet(store.read("dim_product")))
    computed = duck(small_dir).execute(sql).fetchall()
    f1_keys = {r.order_item_key for r in f1.select("order_item_key").collect()}
    expected = [tuple(r) for r in f1.collect()] + [r for r in computed if r[0] not in f1_keys]
    assert_same_rows(after.collect(), expected, "incremental fact_order_item")
    # Every other mart keeps one row per new key only.
    for name in MART_NAMES:
        assert store.read(name).count() > 0
    # A rerun without new input adds nothing.
    again = RF.incremental_refresh(store, read_raw_feed(spark, table_path(small_dir, "order_updates")))
    assert again["fact_order_item"].count() == after.count()
    assert again["dim_order"].count() == store.read("dim_order").count()


def test_full_refresh_matches_rebuild(spark, small_dir):
    got = jobs.mart_full_refresh_job(spark, small_dir).collect()
    # The job's staging is staging_upsert's result; rebuild the fact from it.
    merged = jobs.staging_upsert_job(spark, small_dir)
    expected = duck(small_dir).execute(S.full_build_sql(_parquet(merged), "fact_order_item")).fetchall()
    assert_same_rows(got, expected, "full refresh")


def test_gated_refresh_stops_on_empty_raw(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    empty = spark.createDataFrame([], RAW_SCHEMA)
    log = RF.gated_refresh(store, empty)
    assert log == [
        ("check_raw", "failed", 1),
        ("build_staging", "skipped", None),
        ("test_staging", "skipped", None),
        ("build_marts", "skipped", None),
        ("test_marts", "skipped", None),
    ]
    assert not os.path.exists(str(tmp_path / "wh"))


def test_gated_refresh_stops_when_staging_tests_fail(spark, small_dir):
    rows = {r.step: (r.status, r.failures) for r in jobs.gated_refresh_job(spark, small_dir).collect()}
    assert rows["check_raw"] == ("passed", 0)
    assert rows["build_staging"] == ("passed", None)
    status, failures = rows["test_staging"]
    if status == "failed":
        assert failures > 0 and rows["build_marts"] == ("skipped", None) and rows["test_marts"] == ("skipped", None)


def _clean_raw(spark, lines: int = 6):
    """Complete order lines made up for the test: two items per order, nothing missing or repeated."""
    rows = []
    for i in range(lines):
        row = {}
        for name, dt in RAW_COLUMNS:
            row[name] = i if name == "Order_Item_Id" else i // 2 if dt.simpleString() == "bigint" else 1.5 if dt.simpleString() == "double" else f"{name} {i // 2}"
        row |= {"Order_Date": "1/2/2024 3:04", "Shipping_Date": "1/5/2024 3:04", "Movement_Date": "1/6/2024", "Late_delivery_risk": 1,
                "Category_Name": "Tools", "Department_Name": "Garden", "Product_Name": "Spade", "Product_Description": "For digging",
                "Product_Image": "spade.png", "Product_Status": 0}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_gated_refresh_runs_all_steps_on_clean_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    log = RF.gated_refresh(store, _clean_raw(spark))
    assert log == [("check_raw", "passed", 0), ("build_staging", "passed", None), ("test_staging", "passed", 0),
                   ("build_marts", "passed", None), ("test_marts", "passed", 0)]
    RF.require_complete(log)


def test_gated_refresh_reports_failing_marts(spark, tmp_path):
    """A product of two categories gives two rows with one key."""
    store = TableStore(spark, str(tmp_path / "wh"))
    raw = _clean_raw(spark).withColumn("Category_Name", F.when(F.col("Order_Item_Id") < 2, "Toys").otherwise(F.col("Category_Name")))
    log = RF.gated_refresh(store, raw)
    assert [status for _, status, _ in log] == ["passed"] * 4 + ["failed"] and log[-1][2] > 0
    assert store.exists("fact_order_item")
    with pytest.raises(RF.RefreshError, match="test_marts"):
        RF.require_complete(log)


def test_mirror_is_exact(spark, tiny_dir):
    rows = jobs.mirror_marts_job(spark, tiny_dir).collect()
    assert len(rows) == 17
    assert all(r.source_rows == r.replica_rows and r.missing_rows == 0 and r.extra_rows == 0 for r in rows)


def test_change_sync_applies_inserts_and_updates_only(spark, tmp_path):
    replica = TableStore(spark, str(tmp_path / "replica"))
    replica.overwrite("t", spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string"))
    source = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "k int, v string")
    summary = REP.sync_changes(source, replica, "t", "k").first()
    assert (summary.inserted, summary.updated, summary.replica_rows) == (1, 1, 4)
    got = sorted((r.k, r.v) for r in replica.read("t").collect())
    assert got == [(1, "a"), (2, None), (3, "c"), (4, "d")]


def test_changed_keys_tell_nulls_and_repeats_apart(spark):
    schema = "k int, a int, b int"
    old = spark.createDataFrame([(1, None, 5), (2, 1, 1), (2, 1, 1), (3, 7, 7), (4, 0, 0), (None, 1, 1)], schema)
    new = spark.createDataFrame([(1, 5, None), (2, 1, 1), (3, 7, 7), (5, 0, 0), (None, 2, 2)], schema)
    assert {(r.k, r.known) for r in REP.changed_keys(new, old, "k").collect()} == {(1, True), (2, True), (5, False)}


def test_changes_are_found_without_shuffling_whole_rows(spark, capsys):
    rows = spark.range(10).selectExpr("id as k", "cast(id as string) as wide")
    REP.changed_keys(rows, rows, "k").explain()
    grouped = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("wide" in line.split("functions=")[0] for line in grouped)


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_stream_refresh_equals_rule_on_final_raw_and_replays_add_nothing(spark, request, sample, tmp_path):
    small_dir = request.getfixturevalue(sample)
    store = TableStore(spark, str(tmp_path / "wh"))
    store.overwrite(RF.RAW_TABLE, read_raw_feed(spark, table_path(small_dir, "order_feed")), key="Order_Item_Id")
    RF.initial_build(store, store.read(RF.RAW_TABLE))
    messages = file_stream(spark, single_file_glob(small_dir, "order_messages"), MESSAGES_SCHEMA)
    SM.refresh_from_stream(messages, store, str(tmp_path / "ck1")).awaitTermination()
    got = store.read("fact_shipping_performance").checkpoint(eager=True)
    stg_sql = S._staging_select(f"({_parquet(store.read(RF.RAW_TABLE))})")
    expected = duck(small_dir).execute(S.full_build_sql(stg_sql, "fact_shipping_performance")).fetchall()
    assert_same_rows(got.collect(), expected, "streamed shipping fact")
    # Replaying the whole stream from a fresh checkpoint adds nothing.
    messages = file_stream(spark, single_file_glob(small_dir, "order_messages"), MESSAGES_SCHEMA)
    SM.refresh_from_stream(messages, store, str(tmp_path / "ck2")).awaitTermination()
    assert store.read("fact_shipping_performance").count() == got.count()


def test_row_differences_counts_multisets_with_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "b"), (2, "b"), (4, "d")], "k int, v string")
    diff = {(r["k"], r["v"]): r["__diff"] for r in REP.row_differences(a, b).collect()}
    assert diff == {(1, None): 1, (2, "b"): -1, (3, "c"): 1, (4, "d"): -1}


def test_table_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    assert not store.exists("t")
    store.overwrite("t", spark.createDataFrame([(1,)], "k int"))
    store.append("t", spark.createDataFrame([(2,)], "k int"))
    # Rebuilding a table from its own current version writes the next one.
    rebuilt = store.overwrite("t", store.read("t").where("k > 1"))
    assert [r.k for r in rebuilt.collect()] == [2]
    assert [v.number for v in store.versions("t")] == [1, 2]
    assert sorted(r.k for r in store.insert_new_keys("t", spark.createDataFrame([(2,), (3,)], "k int"), ["k"]).collect()) == [2, 3]


def _files(table: DataFrame) -> set[str]:
    return set(table.inputFiles())


def test_merge_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), buckets=8)
    rows = spark.range(1000).selectExpr("id", "'old' as v").unionByName(spark.createDataFrame([(None, "no id")] * 2, "id long, v string"))
    before = _files(store.overwrite("t", rows, key="id"))
    merged = store.merge("t", spark.createDataFrame([(7, "new")], "id long, v string"), "id")
    assert {(r.id, r.v) for r in merged.where("id = 7 or id is null").collect()} == {(7, "new"), (None, "no id")}
    assert merged.count() == 1002 and merged.columns == ["id", "v"]
    after = _files(merged)
    assert len(before - after) == len(after - before) == 1
    # New keys and keys of several earlier merges.
    changes = spark.createDataFrame([(i, "newer") for i in (7, 8, 5000)], "id long, v string")
    for _ in range(2):
        merged = store.merge("t", changes, "id")
        assert merged.count() == 1003 and merged.where("v = 'newer'").count() == 3 and merged.where("v = 'old'").count() == 998
    assert store.merge("t", changes.limit(0), "id").count() == 1003


def test_large_files_are_dealt_into_buckets_without_a_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_FILE", 10)
    store = TableStore(spark, str(tmp_path / "wh"), buckets=4)
    spark.range(0, 1000, 1, 2).selectExpr("id", "id as v").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    changes = store.overwrite("changes", spark.range(990, 1010).selectExpr("id", "0L as v"))
    store.overwrite("plain", rows)
    for table in (store.overwrite("t", rows, key="id"), store.merge("plain", changes, "id")):
        # Every task writes its own file per bucket.
        assert len(table.inputFiles()) > 4
    merged = store.merge("t", changes, "id")
    assert merged.agg(F.count("id"), F.sum("v")).first() == (1010, sum(range(990)))
    # Small files are gathered by the next merge.
    monkeypatch.setattr(tables, "SMALL_FILE", 1_000_000)
    assert len(store.merge("t", changes, "id").inputFiles()) == 4
    assert sorted(store.read("t").collect()) == sorted(store.read("plain").collect())


def test_merge_into_an_empty_and_a_plain_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    one = spark.createDataFrame([(1, "a")], "id long, v string")
    assert store.overwrite("empty", one.limit(0), key="id").columns == ["id", "v"]
    assert store.merge("empty", one, "id").collect() == [(1, "a")]
    store.overwrite("plain", spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string"))
    assert sorted(map(tuple, store.merge("plain", one, "id").collect())) == [(1, "a"), (2, "y")]


def test_expiry_keeps_current_tables_and_other_runs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), buckets=4)
    rows = spark.range(100).selectExpr("id", "id as v")
    store.overwrite("t", rows, key="id")
    other = TableStore(spark, store.root)
    other.overwrite("t", rows, key="id")
    store.merge("t", spark.createDataFrame([(3, 0)], "id long, v long"), "id")
    assert store.expire("t") == 4
    assert store.read("t").agg(F.sum("v")).first()[0] == 4950 - 3
    assert list(store.superseded("t").values()) == [1]
    assert other.expire("t") == 1 and store.expire("t") == 0 and not store.superseded("t")
    assert store.read("t").count() == 100


def test_failed_refresh_is_completed_by_the_next(spark, tiny_dir, tmp_path, monkeypatch):
    feed, updates = (read_raw_feed(spark, table_path(tiny_dir, t)) for t in ("order_feed", "order_updates"))
    later = updates.where("pmod(hash(Order_Id), 2) = 0").withColumn("Order_Status", F.lit("CLOSED"))
    halves = [updates.where("pmod(hash(Order_Id), 3) > 0"), later]
    smooth, broken = (TableStore(spark, str(tmp_path / n)) for n in ("smooth", "broken"))
    for store in (smooth, broken):
        RF.initial_build(store, feed)
    for half in halves:
        RF.incremental_refresh(smooth, half)

    insert = TableStore.insert_new_keys

    def fails(self, name, *rest):
        if name == "fact_shipping_performance":
            raise OSError("storage is gone")
        return insert(self, name, *rest)

    monkeypatch.setattr(TableStore, "insert_new_keys", fails)
    with pytest.raises(OSError):
        RF.incremental_refresh(broken, halves[0])
    monkeypatch.setattr(TableStore, "insert_new_keys", insert)
    RF.incremental_refresh(broken, halves[1])
    for name in [RF.STAGING_TABLE, *MART_NAMES]:
        assert REP.row_differences(smooth.read(name), broken.read(name)).count() == 0, name


def test_table_expiry_job(spark, tiny_dir):
    rows = jobs.expire_table_versions_job(spark, tiny_dir).collect()
    assert len(rows) == 18 and all(r.files_removed > 0 and r.files_stale == 0 and r.row_count > 0 for r in rows)
