"""Landed CSV lines, JSON messages and API polls, each checked against a
plain-Python reading of the same rows."""

from __future__ import annotations

import csv
import datetime
import json
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cargoline import jobs
from cargoline.schemas import RAW_COLUMNS, RAW_NAMES
from pyspark.sql import types as T

from cargoline.sources import csv_feed, json_feed
from cargoline.sources.csv_feed import csv_load
from cargoline.sources.feed import POLLS_SCHEMA, read_polls
from cargoline.sources.json_feed import decode_records
from cargoline.streaming.messages import land_batch
from cargoline.streaming.polls import detect_new_orders_batch, detect_new_orders_stream, start_publishing
from cargoline.streaming.sources import broker_messages, file_stream

NULLS = {"", "NULL", "null"}


def _fits_text(text: str, dt) -> bool:
    if text in NULLS:
        return True
    if isinstance(dt, T.LongType):
        return re.fullmatch(r"\s*[+-]?\d+\s*", text) is not None
    if isinstance(dt, T.DoubleType):
        try:
            float(text)
            return True
        except ValueError:
            return False
    return True


def brute_force_load_report(folder: str) -> dict[str, tuple[int, int, int]]:
    rows = pq.read_table(os.path.join(folder, "feed_lines.parquet")).to_pylist()
    out: dict[str, list[int]] = {}
    for r in rows:
        counts = out.setdefault(r["file_name"], [0, 0, 0])
        if r["line_no"] == 1:
            continue
        fields = next(csv.reader([r["line"]], quotechar='"', doublequote=True))
        ok = len(fields) == len(RAW_COLUMNS) and all(_fits_text(f, dt) for f, (_, dt) in zip(fields, RAW_COLUMNS))
        counts[0] += 1
        counts[1 if ok else 2] += 1
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_load_report_matches_python_csv(spark, request, sample):
    folder = request.getfixturevalue(sample)
    got = {r.file_name: (r.lines_parsed, r.rows_loaded, r.rows_rejected) for r in jobs.csv_load_report_job(spark, folder).collect()}
    assert got == brute_force_load_report(folder)
    assert all(p == l + j for p, l, j in got.values())
    loaded = jobs.raw_csv_load_job(spark, folder).count()
    assert loaded == sum(v[1] for v in got.values())


def test_positional_load_reads_quotes_and_null_tokens(spark, tmp_path):
    # Made-up lines for the test: a header, a quoted comma, null tokens, a
    # short line and a text value in an integer column.
    header = ",".join(RAW_NAMES)
    base = ["x"] * 64
    ints = {i for i, (_, dt) in enumerate(RAW_COLUMNS) if not isinstance(dt, T.StringType)}
    for i in ints:
        base[i] = "1"
    good = list(base)
    good[0] = '"DEB,IT"'
    good[8] = '"say ""hi"""'
    good[9] = "NULL"
    good[10] = "Null"
    good[1] = "null"
    short = base[:61]
    bad_int = list(base)
    bad_int[RAW_NAMES.index("Order_Item_Quantity")] = "x"
    lines = spark.createDataFrame(
        [("f.csv", 1, header), ("f.csv", 2, ",".join(good)), ("f.csv", 3, ",".join(short)), ("f.csv", 4, ",".join(bad_int))],
        "file_name string, line_no bigint, line string",
    )
    loaded, rejects = csv_feed.csv_load(lines, str(tmp_path / "load"))
    rows = loaded.collect()
    assert len(rows) == 1 and sorted(r.line_no for r in rejects.collect()) == [3, 4]
    r = rows[0]
    assert (r.Type, r.Category_Name, r.Customer_City, r.Customer_Country, r.Days_for_shipping_real) == (
        "DEB,IT", 'say "hi"', None, "Null", None)


def _python_fits(value, dt) -> bool:
    if value is None:
        return True
    if isinstance(dt, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(dt, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    return isinstance(value, str)


def python_rejects(folder: str) -> set[tuple[int, int]]:
    out = set()
    for m in pq.read_table(os.path.join(folder, "order_messages.parquet")).to_pylist():
        pos = (m["topic_partition"], m["msg_offset"])
        try:
            obj = json.loads(m["value"]) if m["value"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or obj.get("Order_Item_Id") is None:
            out.add(pos)
            continue
        if not all(_python_fits(obj.get(n), dt) for n, dt in RAW_COLUMNS):
            out.add(pos)
    return out


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_stream_decode_matches_python_json(spark, request, sample):
    folder = request.getfixturevalue(sample)
    got = {(r.topic_partition, r.msg_offset) for r in jobs.stream_decode_messages_job(spark, folder).collect()}
    assert got == python_rejects(folder)


def test_decode_rejects_misfits(spark):
    # Made-up messages for the test.
    msgs = [
        '{"Order_Item_Id": 1, "Sales": 2.5, "Type": "CASH", "extra": {"a": 1}}',
        '{"Order_Item_Id": 2, "Order_Item_Quantity": "3"}',
        '{"order_item_id": 3}',
        '{"Order_Item_Id": 4, "Sales": "2.5"}',
        '{"Order_Item_Id": 5, "Type": 7}',
        '{"Order_Item_Id": 6.5}',
        '{"Order_Item_Id": null}',
        '{"Order_Item_Id": 8',
        None,
        "[1]",
        '{"Order_Item_Id": 9, "Sales": 1e3, "Customer_City": "S\\u00e3o"}',
    ]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "i int, value string")
    out = {r.i: r for r in json_feed.decode_records(df, keep=["i"]).collect()}
    assert [i for i in sorted(out) if out[i].rejected] == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert out[0].Sales == 2.5 and out[0].Type == "CASH" and out[0].Order_Item_Quantity is None
    assert out[10].Sales == 1000.0 and out[10].Customer_City == "São"


def test_publish_round_trip(spark, tiny_dir):
    values = [r.value for r in jobs.stream_publish_orders_job(spark, tiny_dir).collect()]
    src = pq.read_table(os.path.join(tiny_dir, "order_updates.parquet")).to_pylist()
    parsed = [json.loads(v) for v in values]
    assert all(list(p) == RAW_NAMES for p in parsed)
    def key(d):
        return json.dumps([d[n] for n in RAW_NAMES], sort_keys=True)

    assert Counter(map(key, parsed)) == Counter(map(key, src))


def python_polls(folder: str):
    latest, every = {}, {}
    for p in pq.read_table(os.path.join(folder, "poll_responses.parquet")).to_pylist():
        k = (p["feed_id"], p["poll_seq"])
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        orders = body.get("orders") if isinstance(body, dict) else None
        if not isinstance(orders, list) or not orders:
            continue

        def field(o, name, kind):
            v = o.get(name) if isinstance(o, dict) else None
            if kind == "int":
                return v if isinstance(v, int) and not isinstance(v, bool) else None
            return v if isinstance(v, str) else None

        last = orders[-1]
        latest[k] = (field(last, "Order_Item_Id", "int"), field(last, "Order_Id", "int"), field(last, "Order_Status", "str"))
        for i, o in enumerate(orders, 1):
            every[k + (i,)] = (field(o, "Order_Item_Id", "int"), field(o, "Order_Id", "int"))
    return latest, every


def python_changes(folder: str) -> set[tuple[int, int, int]]:
    latest, _ = python_polls(folder)
    polls_by_feed: dict[int, list[int]] = {}
    for p in pq.read_table(os.path.join(folder, "poll_responses.parquet")).to_pylist():
        polls_by_feed.setdefault(p["feed_id"], []).append(p["poll_seq"])
    out = set()
    for feed, seqs in polls_by_feed.items():
        last = None
        for n, seq in enumerate(sorted(seqs)):
            shown = latest.get((feed, seq), (None,))[0]
            if shown is None:
                continue
            if n == 0:
                last = shown
            elif shown != last:
                out.add((feed, seq, shown))
                last = shown
    return out


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_polls_match_python(spark, request, sample):
    folder = request.getfixturevalue(sample)
    latest, every = python_polls(folder)
    got_latest = {(r.feed_id, r.poll_seq): (r.order_item_id, r.order_id, r.order_status) for r in jobs.poll_latest_order_job(spark, folder).collect()}
    assert got_latest == latest
    got_every = {(r.feed_id, r.poll_seq, r.position): (r.order_item_id, r.order_id) for r in jobs.poll_all_orders_job(spark, folder).collect()}
    assert got_every == every
    changes = python_changes(folder)
    streamed = {tuple(r) for r in jobs.poll_change_detection_job(spark, folder).collect()}
    assert streamed == changes
    table = read_polls(spark, os.path.join(folder, "poll_responses.parquet"))
    assert {tuple(r) for r in detect_new_orders_batch(table).collect()} == changes


def test_change_detection_resumes_after_restart(spark, small_dir, tmp_path):
    """Polls arrive in two files; the query is stopped after the first and
    restarted on the same checkpoint. Together the runs emit exactly what one
    pass over all polls emits."""
    table = pq.read_table(os.path.join(small_dir, "poll_responses.parquet"))
    rows = table.to_pylist()
    cut = sorted(r["poll_seq"] for r in rows)[len(rows) // 2]
    src = tmp_path / "polls"
    src.mkdir()
    first = [r for r in rows if r["poll_seq"] <= cut]
    second = [r for r in rows if r["poll_seq"] > cut]
    pq.write_table(pa.Table.from_pylist(first, schema=table.schema), str(src / "part-1.parquet"))
    stream = file_stream(spark, str(src), POLLS_SCHEMA)
    out, msgs, ck = str(tmp_path / "out"), str(tmp_path / "msgs"), str(tmp_path / "ck")
    start_publishing(detect_new_orders_stream(stream), out, msgs, ck).awaitTermination()
    pq.write_table(pa.Table.from_pylist(second, schema=table.schema), str(src / "part-2.parquet"))
    stream = file_stream(spark, str(src), POLLS_SCHEMA)
    start_publishing(detect_new_orders_stream(stream), out, msgs, ck).awaitTermination()
    emitted = [tuple(r) for r in spark.read.parquet(out).select("feed_id", "poll_seq", "order_item_id").collect()]
    assert len(emitted) == len(set(emitted))
    assert set(emitted) == python_changes(small_dir)
    published = [json.loads(r.value) for r in spark.read.text(msgs).collect()]
    assert sorted(m["Order_Item_Id"] for m in published) == sorted(item for _, _, item in emitted)


def test_late_polls_are_taken_in_order(spark, tmp_path):
    """Polls made up for the test: 1 and 3 arrive first, then 2 and 4."""
    def polls(*rows):
        now = datetime.datetime(2024, 1, 1)
        body = '{"orders": [{"Order_Item_Id": %d, "Order_Id": 1, "Sales": 2.5}]}'
        return spark.createDataFrame([(7, seq, now, 200, body % item) for seq, item in rows], POLLS_SCHEMA).coalesce(1)
    src, out, msgs, ck = (str(tmp_path / n) for n in ("polls", "out", "msgs", "ck"))
    for rows in ([(1, 10), (3, 10)], [(2, 11), (4, 12)]):
        polls(*rows).write.mode("append").parquet(src)
        start_publishing(detect_new_orders_stream(file_stream(spark, src, POLLS_SCHEMA)), out, msgs, ck).awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("poll_seq", "order_item_id").collect()) == [(2, 11), (3, 10), (4, 12)]
    decoded = decode_records(spark.read.text(msgs), "value").collect()
    assert sorted(r.Order_Item_Id for r in decoded if not r.rejected) == [10, 11, 12]


def test_batches_without_rows_and_broker_records(spark, tmp_path):
    when = datetime.datetime(2024, 1, 1)
    records = spark.createDataFrame([(None, bytearray(b'{"Order_Item_Id": 5}'), "orders", 3, 8, when, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    good, bad = land_batch(broker_messages(records), str(tmp_path), 0)
    assert [(r.topic_partition, r.msg_offset, r.Order_Item_Id) for r in good.collect()] == [(3, 8, 5)] and bad.count() == 0
    good, bad = land_batch(broker_messages(records.limit(0)), str(tmp_path), 1)
    assert good.count() == bad.count() == 0
    header = spark.createDataFrame([("a.csv", 1, "Type,Sales")], "file_name string, line_no long, line string")
    assert [part.count() for part in csv_load(header, str(tmp_path / "csv"))] == [0, 0]


def test_every_message_lands_or_is_rejected_once(spark, small_dir):
    landed = {(r.topic_partition, r.msg_offset) for r in jobs.stream_land_messages_job(spark, small_dir).collect()}
    rejected = {(r.topic_partition, r.msg_offset) for r in jobs.stream_decode_messages_job(spark, small_dir).collect()}
    total = pq.read_table(os.path.join(small_dir, "order_messages.parquet")).num_rows
    assert not landed & rejected
    assert len(landed) + len(rejected) == total


def test_streamed_upsert_keeps_one_row_per_streamed_item(spark, small_dir):
    raw = jobs.stream_upsert_raw_job(spark, small_dir)
    landed = jobs.stream_land_messages_job(spark, small_dir)
    ids = {r.Order_Item_Id for r in landed.select("Order_Item_Id").distinct().collect()}
    counts = {}
    for r in raw.select("Order_Item_Id").collect():
        counts[r.Order_Item_Id] = counts.get(r.Order_Item_Id, 0) + 1
    assert all(counts[i] == 1 for i in ids)
    feed = pq.read_table(os.path.join(small_dir, "order_feed.parquet"), columns=["Order_Item_Id"]).to_pylist()
    kept = sum(1 for r in feed if r["Order_Item_Id"] is None or r["Order_Item_Id"] not in ids)
    assert raw.count() == kept + len(ids)
