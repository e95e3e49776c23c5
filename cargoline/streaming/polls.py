"""Detect new orders from repeated API polls, per feed.

A feed's polls mostly repeat the same page. A poll's newest order is emitted
when its item id differs from the last one shown; the first poll of a feed
only sets the baseline. State per feed (last item shown, next poll number)
lives in the stream's checkpoint, so a restarted query resumes without
re-emitting or missing a change.

Polls are numbered 1, 2, ... per feed. One that arrives before its
predecessors waits in the state until they have come, or until event time has
passed it by ``PATIENCE``: then they are taken for lost, and the feed goes on.
So does a feed whose first polls were never seen.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cargoline.sources.polls import shown_items
from cargoline.streaming.sources import write_batch

# The state function runs in Python workers; ship it by value so executors
# need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMITTED_SCHEMA = "feed_id long, poll_seq long, order_item_id long, record string"
STATE_SCHEMA = "last_item long, next_seq long, begun boolean, waiting string"

#: How late a poll may arrive. Later ones are dropped; missing ones are waited for as long.
PATIENCE = "1 day"


def _advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Run one feed's polls through its state, in the order of their numbers."""
    last_item, next_seq, begun, waiting = state.get if state.exists else (None, 1, False, "{}")
    early = {int(seq): poll for seq, poll in json.loads(waiting).items()}
    for batch in () if state.hasTimedOut else batches:
        times = batch["polled_at"].astype("datetime64[ms]").astype("int64")
        for seq, time, shown, record in zip(batch["poll_seq"].tolist(), times.tolist(), batch["shown"].tolist(), batch["record"].tolist()):
            if seq >= next_seq:
                early[int(seq)] = [time, *((None, None) if shown is None or pd.isna(shown) else (int(shown), record))]
    now, emitted = state.getCurrentWatermarkMs(), []
    while early:
        seq = next_seq if next_seq in early else min(early)
        if seq != next_seq and early[seq][0] >= now:
            break
        _, item, record = early.pop(seq)
        if item is not None and item != last_item:
            if begun:
                emitted.append((key[0], seq, item, record))
            last_item = item
        begun, next_seq = True, seq + 1
    state.update((last_item, next_seq, begun, json.dumps(early)))
    if early:
        state.setTimeoutTimestamp(max(early[min(early)][0], now) + 1)
    yield pd.DataFrame(emitted, columns=["feed_id", "poll_seq", "order_item_id", "record"]).astype(
        {"feed_id": "int64", "poll_seq": "int64", "order_item_id": "int64", "record": "object"})


def detect_new_orders_stream(polls: DataFrame) -> DataFrame:
    """Emitted polls of a stream of polls, with the item shown and the order's record."""
    shown = shown_items(polls).withWatermark("polled_at", PATIENCE)
    return shown.groupBy("feed_id").applyInPandasWithState(
        _advance, EMITTED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def detect_new_orders_batch(polls: DataFrame) -> DataFrame:
    """The same rule over a complete table of polls, with window functions.

    Each showing poll is compared with the previous showing poll of its feed;
    the feed's first poll is recognised by its poll number.
    """
    shown = shown_items(polls)
    by_feed = Window.partitionBy("feed_id")
    with_first = shown.withColumn("__first_seq", F.min("poll_seq").over(by_feed))
    showing = with_first.where(F.col("shown").isNotNull())
    ordered = Window.partitionBy("feed_id").orderBy("poll_seq")
    prev = F.lag("shown").over(ordered)
    flagged = showing.withColumn("__prev", prev)
    emit = (F.col("poll_seq") != F.col("__first_seq")) & ~F.col("shown").eqNullSafe(F.col("__prev"))
    return flagged.where(emit).select("feed_id", "poll_seq", F.col("shown").alias("order_item_id"))


def start_publishing(emitted: DataFrame, table: str, messages: str, checkpoint: str):
    """Start the detection query: each micro-batch's emitted rows go to the
    ``table`` folder and, with the order's record as JSON message, to the ``messages`` folder that
    stands in for the topic. Batch folders are replaced on replay."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("record"), table, batch_id)
        batch.select(F.col("record").alias("value")).write.mode("overwrite").text(
            f"{messages}/batch={batch_id}"
        )

    return (
        emitted.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
