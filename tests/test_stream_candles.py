"""The streaming candle job's watermark, one file per micro-batch.

Made-up trades of one symbol, times in seconds after 10:00:00, delay 1 s,
width 10 s.  The watermark a batch filters with is the one computed after
the previous batch, so the trade at 4 s in batch 2 is kept, while the trade
at 6 s in batch 3 is dropped (its window ended at 10 s, before the
watermark of 11 s); the trade at 10.5 s is kept because its window is still
open.  The window at 30 s never closes, so it is never emitted.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from candlewick.config import local_path, scratch_path
from candlewick.operators.trades import with_event_time
from candlewick.streaming.jobs import trade_file_stream, watermarked_candles

BATCHES = [[(1, 1.0), (5, 2.0)], [(12, 3.0), (3, 4.0)], [(4, 5.0)], [(6, 6.0), (10.5, 7.0)],
           [(35, 8.0)]]


def _at(second):
    return dt.datetime(2024, 3, 1, 10, 0, second)


def _stage(folder):
    seq = 0
    for index, batch in enumerate(BATCHES):
        rows = []
        for seconds, price in batch:
            seq += 1
            ms = int(round(seconds * 1000))
            text = f"2024-03-01T10:00:{ms // 1000:02d}.{ms % 1000:03d}"
            rows.append((seq, "AAA", price, 1.0, "X", text, text))
        names = ["seq", "symbol", "price", "size", "exchange", "timestamp", "ingestion_time"]
        path = os.path.join(folder, f"trades-{index:03d}.parquet")
        pq.write_table(pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)}), path)
        stamp = 1_700_000_000 + index
        os.utime(path, (stamp, stamp))


def test_late_trade_dropped_by_previous_watermark(spark):
    source = local_path(scratch_path(spark, "trades-source"))
    os.makedirs(source)
    _stage(source)
    sink, checkpoint = scratch_path(spark, "candles-sink"), scratch_path(spark, "candles-ckpt")
    trades = with_event_time(trade_file_stream(spark, source, max_files_per_trigger=1))
    query = (watermarked_candles(trades, "10 seconds", "1 second").writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    got = sorted((r.window_start, r.open_price, r.high_price, r.low_price, r.close_price, r.volume,
                  r.trade_count) for r in spark.read.parquet(sink).collect())
    assert got == [(_at(0), 1.0, 5.0, 1.0, 5.0, 4.0, 4), (_at(10), 3.0, 7.0, 3.0, 7.0, 2.0, 2)]


def test_partition_that_lags_behind_loses_no_trade(spark):
    """Made-up messages: partition 1 is read after partition 0 and its trades are a minute older."""
    import time

    from pyspark.sql import functions as F

    from candlewick.operators import candles as C
    from candlewick.operators.trades import decode_trades, encode_trades
    from candlewick.streaming import jobs

    source = scratch_path(spark, "backlog-topic")
    rows = [(k, f"S{p}", 1.0 + k, 1.0, "X", f"2024-03-01T10:{m:02d}:{k * 5:02d}", "", p, batch)
            for batch, (p, m) in enumerate([(0, 2), (0, 3), (1, 1), (1, 2)]) for k in range(12)]
    messages = encode_trades(spark.createDataFrame(
        rows, "seq long, symbol string, price double, size double, exchange string, timestamp string, "
        "ingestion_time string, topic_partition int, batch int")).withColumn("offset", F.col("batch") * 100 + F.col("seq"))
    messages = messages.withColumn("log_time", F.current_timestamp())
    for batch in range(4):
        messages.where(F.col("batch") == batch).coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.01)
    found = {}
    for name, partitions in (("one", None), ("each", [0, 1])):
        sink = scratch_path(spark, "backlog-candles")
        jobs.start_candle_job(spark, source, sink, scratch_path(spark, "backlog-checkpoint"), partitions=partitions,
                              trigger={"availableNow": True}, max_files_per_trigger=1).awaitTermination()
        found[name] = sorted(spark.read.parquet(sink).select(C.CANDLE_COLUMNS).collect())
    batch = C.ohlcv(decode_trades(messages), order_by=["topic_partition", "offset"])
    closed = F.col("window_end") <= F.lit("2024-03-01 10:02:54").cast("timestamp")  # the lowest mark
    assert found["each"] == sorted(batch.where(closed).select(C.CANDLE_COLUMNS).collect())
    assert not any(r.symbol == "S1" for r in found["one"])


def test_state_partitions_follow_the_cores(spark):
    """A session set up for large shuffles; made-up trades."""
    from candlewick.operators.trades import encode_trades
    from candlewick.sources.topics import write_topic
    from candlewick.streaming import jobs

    source = scratch_path(spark, "few-partitions-topic")
    trades = spark.createDataFrame([(k, "AAA", 1.0, 1.0, "X", f"2024-03-01T10:00:{k:02d}", "") for k in range(30)],
                                   "seq long, symbol string, price double, size double, exchange string, "
                                   "timestamp string, ingestion_time string")
    write_topic(encode_trades(trades), source)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = jobs.start_candle_job(spark, source, scratch_path(spark, "few-partitions-candles"),
                                      scratch_path(spark, "few-partitions-ckpt"), trigger={"availableNow": True})
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert {s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]} == {24}
