"""Candles that late trades repair, and the count of what a plain job drops, on trades made up for the test."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from candlewick.config import scratch_path
from candlewick.operators import candles as C
from candlewick.operators import trades as T
from candlewick.schemas import CANDLE_COLUMNS
from candlewick.streaming import audit, jobs, repair

T0 = dt.datetime(2024, 3, 4, 23, 58, tzinfo=dt.timezone.utc)
DRAIN = {"availableNow": True}


def _messages(spark):
    """Trades in order of arrival: some late by up to two hours, copies, one without a price, one without a time."""
    rng, rows = random.Random(4), []
    for k in range(300):
        late = rng.choice([0, 0, 0, 3, 40, 7000])
        at = T0 + dt.timedelta(seconds=k * 2 - late)
        rows.append((rng.choice(["AAA", "BBB"]), rng.choice([None, 1.5, 2.5, 3.5]), rng.uniform(0, 9), "X",
                     at.strftime("%Y-%m-%dT%H:%M:%S.%f") if k % 50 else "n/a", "", k))
    rows += [rows[20], rows[150]]
    df = spark.createDataFrame(rows, "symbol string, price double, size double, exchange string, timestamp string, "
                               "ingestion_time string, seq long")
    return T.encode_trades(df).select(
        (F.col("seq") % 2).cast("int").alias("topic_partition"), F.col("seq").alias("offset"), "key", "value",
        F.timestamp_micros(F.lit(int(T0.timestamp()) * 1_000_000) + F.col("seq")).alias("log_time"))


def _publish(messages, source, cuts):
    for low, high in zip(cuts, cuts[1:]):
        messages.where((F.col("offset") >= low) & (F.col("offset") < high)).coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.01)  # files are read in the order of their age


@pytest.mark.parametrize("cuts", [[0, 300], [0, 40, 41, 170, 300]])
def test_table_equals_batch_candles_of_closed_windows(spark, cuts):
    source, table, checkpoint = (scratch_path(spark, f"repair-{name}") for name in ("topic", "table", "checkpoint"))
    messages = _messages(spark)
    for low, high in zip(cuts, cuts[1:]):  # a stop and restart after each part
        _publish(messages, source, [low, high])
        repair.start_repaired_candle_job(spark, source, table, checkpoint, trigger=DRAIN).awaitTermination()
    trades = T.decode_trades(messages).where("symbol is not null")
    latest = trades.agg(F.max("event_time")).first()[0]
    want = (C.ohlcv(trades, order_by=["topic_partition", "offset"])
            .where(F.col("window_end") <= F.lit(latest) - F.expr("interval 1 second")).select(CANDLE_COLUMNS))
    want = sorted(want.collect())

    def same():
        return sorted(repair.repaired_candles(spark, table).collect()) == want

    assert same() and len(want) > 50
    last = len(cuts) - 2  # the last micro-batch again, as after a failure before its commit
    own = T.decode_trades(messages.where(F.col("offset") >= cuts[-2]), dedupe=False).where("event_time is not null")
    repair._take(own, last, table, "10 seconds", "1 second")
    assert same()


def test_dropped_trades_are_counted_while_the_job_runs(spark):
    source, sink, checkpoint = (scratch_path(spark, f"dropped-{name}") for name in ("topic", "candles", "checkpoint"))
    messages = _messages(spark).dropDuplicates(["offset"])
    _publish(messages, source, [0, 100, 200, 300])
    counter = audit.DroppedTrades()
    spark.streams.addListener(counter)
    try:
        query = jobs.start_candle_job(spark, source, sink, checkpoint, trigger=DRAIN, max_files_per_trigger=1)
        query.awaitTermination()
        per_symbol = audit.dropped_per_symbol(T.decode_trades(messages), spark.read.parquet(sink),
                                              audit.last_watermark(query.lastProgress))
        total = per_symbol.agg(F.sum("dropped")).first()[0]
        for _ in range(100):  # progress reaches listeners a moment later
            if counter.dropped.get("candles") == total:
                break
            time.sleep(0.1)
        assert total > 10 and counter.dropped["candles"] == total
    finally:
        spark.streams.removeListener(counter)
