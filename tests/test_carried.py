"""Scoring that goes on from what earlier candles left, against scoring everything at once.

The candles are made up for the tests; series have gaps, and some symbols come or go.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candlewick.config import scratch_path
from candlewick.operators import candles as C
from candlewick.operators import frames
from candlewick.plans import batch as B
from candlewick.schemas import CANDLE, SIGNAL_COLUMNS
from candlewick.streaming import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SIGNAL = [c for c in SIGNAL_COLUMNS if c != "timestamp"]


@pytest.fixture(scope="module")
def candles(spark):
    rng, rows = random.Random(2), []
    for symbol, first, last in (("AAA", 0, 40), ("BBB", 0, 3), ("CCC", 30, 40), ("DDD", 5, 26), ("EE/E", 0, 12)):
        close = 100.0
        for hour in range(first, last):
            for slot in rng.sample(range(360), rng.randint(0, 3)):
                start = T0 + dt.timedelta(hours=hour, seconds=10 * slot)
                close *= 1 + rng.gauss(0, 0.01)
                rows.append((symbol, start, start + dt.timedelta(seconds=10), close, close * 1.01, close * 0.99, close,
                             rng.uniform(0, 50), 3))
    return spark.createDataFrame(rows, CANDLE)


def _same(a, b, columns):
    a, b = a.select(*columns), b.select(*columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def topic(spark):
    """A signal job's folders, and a function that publishes candles to it."""
    source, sink, checkpoint = (scratch_path(spark, f"warm-{name}") for name in ("topic", "signals", "checkpoint"))

    def publish(rows, minute):
        messages = C.encode_candles(rows).select(
            F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("offset"), "key", "value",
            F.lit(T0 + dt.timedelta(days=9, minutes=minute)).alias("log_time"))
        messages.coalesce(1).write.mode("append").parquet(source)

    return source, sink, checkpoint, publish


CUTS = [T0 + dt.timedelta(hours=h) for h in (20, 30)]
DRAIN = {"availableNow": True}


def test_stream_starts_from_history_and_restarts_without_it(spark, candles, topic):
    """Replays of history are skipped, and no symbol warms up again."""
    source, sink, checkpoint, publish = topic
    start = F.col("window_start")
    history = candles.where(start < CUTS[0])
    publish(candles.where((start < CUTS[1]) & (start >= CUTS[0] - dt.timedelta(hours=3))), 0)
    jobs.start_signal_job(spark, source, sink, checkpoint, trigger=DRAIN, history=history).awaitTermination()
    publish(candles.where(start >= CUTS[1]), 1)
    jobs.start_signal_job(spark, source, sink, checkpoint, trigger=DRAIN).awaitTermination()
    later = B.signals_from_candles(candles).where(start >= CUTS[0])
    assert later.where("signal = 'WAIT'").count() > 0
    _same(spark.read.parquet(sink), later, SIGNAL)


def test_moved_job_takes_frames_and_place_along(spark, candles, topic):
    """The second job has other state partitions and keys, and reads only what the first has not."""
    source, sink, stopped, publish = topic
    moved, start = f"{stopped}-moved", F.col("window_start")
    publish(candles.where(start < CUTS[0]), 0)
    jobs.start_signal_job(spark, source, sink, stopped, trigger=DRAIN).awaitTermination()
    publish(candles.where((start < CUTS[1]) & (start >= CUTS[0])), 1)
    jobs.move_signal_job(spark, source, sink + "-2", stopped, moved, partitions=3, buckets=5, trigger=DRAIN).awaitTermination()
    publish(candles.where(start >= CUTS[1]), 2)
    jobs.start_signal_job(spark, source, sink + "-2", moved, starting="latest", buckets=5, trigger=DRAIN).awaitTermination()
    second = spark.read.parquet(sink + "-2")
    _same(spark.read.parquet(sink).union(second), B.signals_from_candles(candles), SIGNAL)
    assert second.where(start < CUTS[0]).count() == 0
    state = spark.read.format("statestore").option("stateVarName", "frames").load(moved)
    assert {r[0] for r in state.select("partition_id").distinct().collect()} <= {0, 1, 2}
