"""Stream frames against a brute-force model, across micro-batches and a restart.

The candles are made up for the test: five symbols hashed into two state
buckets (so buckets hold several symbols), replayed windows, a window sent
twice in one batch with different values, candles arriving after later
ones, and a stop and restart from the checkpoint between batches.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick.config import local_path, scratch_path
from candlewick.operators.indicators import summaries_from_arrays
from candlewick.streaming.frames import SUMMARIES, stream_frames
from candlewick.streaming.jobs import STATE_PROVIDER

LOOKBACK = 3
T0 = dt.datetime(2024, 1, 2, 9, 30, tzinfo=dt.timezone.utc)
SCHEMA = ("symbol string, window_start timestamp, close_price double, high_price double, "
          "low_price double, volume double, log_time timestamp")


def _candle(symbol, slot, close, logged):
    start = T0 + dt.timedelta(seconds=10 * slot)
    return (symbol, start, float(close), float(close) + 1.0, float(close) - 1.0, 10.0 * slot + 1.0,
            T0 + dt.timedelta(minutes=logged))


BATCHES = [
    [_candle("AAA", s, 100 + s, 1) for s in range(4)]
    + [_candle("BBB", 0, 50, 1), _candle("BBB", 1, 51, 1), _candle("CCC", 0, 7, 1)],
    # AAA slot 2 is a replay; BBB slot 2 arrives twice, the copy logged first wins;
    # DDD is new.
    [_candle("AAA", 4, 104, 2), _candle("AAA", 2, 999, 2), _candle("BBB", 2, 52, 3),
     _candle("BBB", 2, 88, 2), _candle("DDD", 0, 0, 2)],
    # AAA slot 1 arrives after slot 4; EEE is new; CCC resumes after a gap.
    [_candle("AAA", 1, 555, 3), _candle("EEE", 5, 9, 3), _candle("CCC", 9, 8, 3),
     _candle("AAA", 5, 105, 3)],
]


def _model(batches, n):
    """Frames by plain iteration: per batch in window then log order, a
    candle at or before the symbol's last window taken is skipped."""
    state, out = {}, []
    for batch in batches:
        for c in sorted(batch, key=lambda c: (c[0], c[1], c[6])):
            symbol, start = c[0], c[1]
            taken, last, frame = state.get(symbol, (0, None, []))
            if last is not None and start <= last:
                continue
            frame = (frame + [c[2:6]])[-n:]
            state[symbol] = (taken + 1, start, frame)
            out.append((symbol, start.replace(tzinfo=None), taken + 1,
                        tuple(f[0] for f in frame), tuple(f[1] for f in frame),
                        tuple(f[2] for f in frame), tuple(f[3] for f in frame)))
    return sorted(out)


def _write_batch(folder, index, rows):
    names = ["symbol", "window_start", "close_price", "high_price", "low_price", "volume", "log_time"]
    table = pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)})
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(table, path)
    # The file source takes files in modification order, one per trigger.
    stamp = 1_700_000_000 + index
    os.utime(path, (stamp, stamp))


def _run(spark, source, sink, checkpoint, **kwargs):
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(source))
    query = (stream_frames(stream, LOOKBACK, buckets=2, **kwargs).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()


@pytest.mark.parametrize("stop_after", [None, 1, 2])
def test_stream_frames_equal_model(spark, stop_after):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    source = local_path(scratch_path(spark, "frames-source"))
    os.makedirs(source)
    sink, checkpoint = scratch_path(spark, "frames-sink"), scratch_path(spark, "frames-ckpt")
    first = len(BATCHES) if stop_after is None else stop_after
    for i, rows in enumerate(BATCHES[:first]):
        _write_batch(source, i, rows)
    _run(spark, source, sink, checkpoint)
    if stop_after is not None:
        for i, rows in enumerate(BATCHES[first:], start=first):
            _write_batch(source, i, rows)
        _run(spark, source, sink, checkpoint)
    got = sorted((r.symbol, r.window_start, r.candle_number, tuple(r.closes), tuple(r.highs),
                  tuple(r.lows), tuple(r.volumes)) for r in spark.read.parquet(sink).collect())
    assert got == _model(BATCHES, LOOKBACK)


def test_summaries_equal_those_of_the_arrays(spark):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    source = local_path(scratch_path(spark, "summaries-source"))
    os.makedirs(source)
    endless = [_candle("INF", slot, close, 1) for slot, close in enumerate([1, "inf", "inf", 2.1, 0.7, 0.1])]
    for i, rows in enumerate([BATCHES[0] + endless, *BATCHES[1:]]):
        _write_batch(source, i, rows)
    found = []
    for summaries in (False, True):
        sink, checkpoint = scratch_path(spark, "summaries-sink"), scratch_path(spark, "summaries-ckpt")
        _run(spark, source, sink, checkpoint, summaries=summaries)
        rows = spark.read.parquet(sink).where(f"candle_number >= {LOOKBACK}")
        if not summaries:
            rows = rows.select("*", *[c.alias(name) for name, c in summaries_from_arrays(LOOKBACK).items()])
        found.append(sorted(str(tuple(r)) for r in rows.select("symbol", "window_start", "candle_number", *SUMMARIES).collect()))
    assert found[0] == found[1] and len(found[0]) == 9
