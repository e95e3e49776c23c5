"""Orders from the polls into the raw table, with late, missing and repeated polls."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from cargoline import jobs
from cargoline.schemas import DROPPED_RAW_IDS, RAW_COLUMNS
from cargoline.sources.feed import POLLS_SCHEMA, read_polls, table_path
from cargoline.streaming import ingest
from cargoline.streaming.messages import landed
from cargoline.streaming.polls import detect_new_orders_batch, detect_new_orders_stream, start_publishing
from cargoline.streaming.sources import file_stream
from tests.compare import assert_same_rows

START = datetime.datetime(2024, 5, 1)


def poll(feed: int, seq: int, *items, day: int = 0, **more):
    """A poll made up for the test, showing the last of the items."""
    orders = [{"Order_Item_Id": i, "Order_Id": 10 * i, "Sales": 2.5, **more} for i in items]
    return feed, seq, START + datetime.timedelta(days=day, seconds=10 * seq), 200, json.dumps({"orders": orders})


def test_feeds_go_on_without_missing_polls(spark, tmp_path):
    """Feed 1 starts at poll 2, feed 2 lacks poll 3, and feed 3 gets its second poll late."""
    src, out, msgs, ck = (str(tmp_path / n) for n in ("polls", "out", "msgs", "ck"))
    arrivals = [
        [poll(1, 2, 5), poll(1, 3, 6), poll(2, 1, 7), poll(2, 2, 8), poll(2, 4, 9), poll(3, 1, 1), poll(3, 3, 1)],
        [poll(1, 4, 5), poll(3, 2, 2)],
        [poll(4, 1, 1, day=3)],
        [poll(1, 5, 6, day=3), poll(2, 5, 8, day=3)],
    ]
    found = []
    for rows in arrivals:
        spark.createDataFrame(rows, POLLS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        start_publishing(detect_new_orders_stream(file_stream(spark, src, POLLS_SCHEMA)), out, msgs, ck).awaitTermination()
        found.append(sorted(tuple(r) for r in spark.read.parquet(out).select("feed_id", "poll_seq", "order_item_id").collect()))
    assert found[0] == [(2, 2, 8)]
    assert found[1] == [(2, 2, 8), (3, 2, 2), (3, 3, 1)]
    assert found[2] == [(1, 3, 6), (1, 4, 5), (2, 2, 8), (2, 4, 9), (3, 2, 2), (3, 3, 1)]
    every = [p for rows in arrivals for p in rows]
    whole = detect_new_orders_batch(spark.createDataFrame(every, POLLS_SCHEMA)).collect()
    assert found[3] == sorted(map(tuple, whole))


def expected_rows(spark, folder: str) -> list[tuple]:
    """What the raw table must hold, read from the polls by plain Python."""
    polls = {(r.feed_id, r.poll_seq): r for r in read_polls(spark, table_path(folder, "poll_responses")).collect()}
    rows = []
    for feed, seq, _ in detect_new_orders_batch(read_polls(spark, table_path(folder, "poll_responses"))).collect():
        order = json.loads(polls[feed, seq].body)["orders"][-1]
        row = []
        for name, dt in RAW_COLUMNS:
            value, kind = order.get(name), dt.simpleString()
            fits = value is None or (isinstance(value, str) if kind == "string" else not isinstance(value, (str, bool)) and (kind == "double" or isinstance(value, int)))
            if not fits:
                break
            row.append(None if value in ("", "NULL", "null") else value)
        else:
            rows.append(tuple(v for (name, _), v in zip(RAW_COLUMNS, row) if name not in DROPPED_RAW_IDS))
    return rows


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_every_new_order_reaches_raw_once(spark, request, sample):
    folder = request.getfixturevalue(sample)
    rows = expected_rows(spark, folder)
    assert rows
    assert_same_rows(jobs.live_order_ingest_job(spark, folder).collect(), rows, "live orders")


def test_restarts_and_cuts_change_nothing(spark, tmp_path):
    """Texts made up for the test: quotes, commas, line breaks, and the ones that mean null."""
    texts = ['a "quoted", text', "two\nlines", " spaced ", "NULL", "null", "", "Null", "back\\slash", "é"]
    polls = [poll(f, seq, (f * seq) % 5, Product_Name=texts[seq % len(texts)], More=1) for f in range(3) for seq in range(1, 15)]
    polls.append(poll(9, 1, 1))
    polls.append(poll(9, 2, 2, Product_Name=5))
    random.Random(1).shuffle(polls)
    for name, cuts in (("whole", [len(polls)]), ("cut", [5, 17, len(polls)])):
        src, run, at = str(tmp_path / f"{name}-polls"), str(tmp_path / name), 0
        for cut in cuts:
            spark.createDataFrame(polls[at:cut], POLLS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
            ingest.publish_new_orders(file_stream(spark, src, POLLS_SCHEMA), f"{run}/topic", f"{run}/ck1").awaitTermination()
            ingest.ingest_orders(file_stream(spark, f"{run}/topic", ingest.BROKER_SCHEMA), run, f"{run}/ck2").awaitTermination()
            at = cut
    whole, cut = (ingest.ingested(spark, str(tmp_path / n)) for n in ("whole", "cut"))
    assert whole.count() > 20 and whole.exceptAll(cut).count() == cut.exceptAll(whole).count() == 0
    names = {r.Product_Name for r in whole.collect()}
    assert names == {None if t in ("NULL", "null", "") else t for t in texts}
    assert [json.loads(r.value)["Product_Name"] for r in landed(spark, f"{tmp_path}/whole/messages", rejected=True).collect()] == [5]


def test_streams_that_bring_nothing(spark, tmp_path):
    run = str(tmp_path)
    spark.createDataFrame([], POLLS_SCHEMA).write.parquet(f"{run}/polls")
    ingest.publish_new_orders(file_stream(spark, f"{run}/polls", POLLS_SCHEMA), f"{run}/topic", f"{run}/ck1").awaitTermination()
    assert ingest.ingested(spark, run).count() == 0
    assert landed(spark, f"{run}/messages", rejected=False).count() == 0
