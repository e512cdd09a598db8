import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import trades as T
from candlewick.plans import batch as B
from tests.helpers import same_float, utc

UTC = dt.timezone.utc
CANDLE_FIELDS = ["open_price", "high_price", "low_price", "close_price", "volume", "trade_count"]


def _fixture_trades(spark):
    rows = [
        (1, "AAA", "2024-03-01T10:00:01.000500+00:00", 10.0, 1.0),
        (2, "AAA", "2024-03-01T10:00:05.250000+00:00", 12.0, 2.0),
        (3, "BBB/USD", "2024-03-01T10:00:06.000001+00:00", 50.0, 0.5),
        (4, "AAA", "2024-03-01T10:00:09.999999+00:00", 11.0, 3.0),
        (5, "AAA", "2024-03-01T10:00:09.500000+00:00", 9.0, 4.0),
        (6, "AAA", "2024-03-01T10:00:10.000400+00:00", 13.0, 5.0),
        (7, "AAA", "2024-03-01T10:00:35+00:00", None, 1.0),
        (8, "AAA", "2024-03-01T10:00:36.100000+00:00", 14.0, 6.0),
        (9, "AAA", "not a time", 99.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "seq long, symbol string, timestamp string, price double, size double")
    return T.with_event_time(df)


def test_ohlcv_small_case(spark):
    got = {(r.symbol, r.window_start.replace(tzinfo=UTC).strftime("%H:%M:%S")):
           (r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.trade_count)
           for r in C.ohlcv(_fixture_trades(spark)).collect()}
    assert got == {
        ("AAA", "10:00:00"): (10.0, 12.0, 9.0, 9.0, 10.0, 4),
        ("AAA", "10:00:10"): (13.0, 13.0, 13.0, 13.0, 5.0, 1),
        ("AAA", "10:00:30"): (14.0, 14.0, 14.0, 14.0, 7.0, 2),
        ("BBB/USD", "10:00:00"): (50.0, 50.0, 50.0, 50.0, 0.5, 1),
    }


def test_ohlcv_event_order_changes_only_open_close(spark):
    got = C.ohlcv(_fixture_trades(spark), order_by=["event_time", "seq"]).filter(
        (F.col("symbol") == "AAA") & (F.col("trade_count") == 4)).first()
    assert (got.open_price, got.close_price) == (10.0, 11.0)


def _compare(got_df, want):
    got = {(r.symbol, utc(r.window_start)): r.asDict() for r in got_df.collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g["window_end"].replace(tzinfo=UTC) - key[1] == g["window_end"].replace(tzinfo=UTC) - utc(g["window_start"])
        for f in CANDLE_FIELDS:
            assert same_float(g[f], w[f], rel=1e-12 if f == "volume" else 0.0), (key, f, g[f], w[f])


def test_candle_aggregation_strict_mode_fails_on_malformed(spark, sf001):
    with pytest.raises(Exception, match="malformed trade message"):
        B.candle_aggregation(spark, sf001, on_error="fail").count()


def test_encode_then_decode_round_trips(spark, sf001):
    candles = B.ohlcv_10s(spark, sf001)
    messages = C.encode_candles(candles).select(
        F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("offset"),
        "key", "value", F.current_timestamp().alias("log_time"))
    decoded = C.decode_candles(messages)
    usable = C.usable_candles(candles)
    cols = ["symbol", "window_start", "window_end", "open_price", "high_price", "low_price",
            "close_price", "volume", "trade_count"]
    assert usable.select(*cols).exceptAll(decoded.select(*cols)).count() == 0
    assert decoded.select(*cols).exceptAll(usable.select(*cols)).count() == 0
    first = C.encode_candles(candles).first().value
    assert first.startswith('{"symbol":') and '"window_start":"2024-03-' in first


def test_backfill_merge_is_idempotent_and_source_wins(spark, sf001):
    merged = B.candle_backfill_merge(spark, sf001)
    target = B.decode_candle_feed(spark, sf001)
    source = B.ohlcv_10s(spark, sf001)
    keys = target.select("symbol", "window_start").union(source.select("symbol", "window_start")).distinct()
    assert merged.count() == keys.count()
    again = C.merge_candles(merged, source)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    assert source.exceptAll(merged.join(source.select("symbol", "window_start"), ["symbol", "window_start"])
                            .select(*source.columns)).count() == 0


def test_volume_is_exact_in_any_order(spark):
    """Totals above ten billion, next to tiny and negative sizes; made-up values."""
    import math
    import random
    from fractions import Fraction

    from pyspark.sql import functions as F

    rng = random.Random(8)
    sizes = [rng.choice([1e-8, 1, 1e6, 1e9, 1e13, -3e4]) * rng.random() for _ in range(3000)]
    want = float(sum(map(Fraction, sizes)))
    assert want > 1e15
    for seed in range(3):
        random.Random(seed).shuffle(sizes)
        df = spark.createDataFrame([(x,) for x in sizes], "size double").repartition(seed + 1)
        got = df.agg(C.exact_sum("size")).first()[0]
        assert got == first if seed else math.isclose(got, want, rel_tol=2e-16)
        first = got
    odd = spark.createDataFrame([("a", None), ("b", 1.0), ("b", None), ("c", 1.0), ("c", math.inf), ("d", math.nan),
                                 ("d", 1.0), ("e", 1e300), ("e", 2.0), ("f", 5e-324), ("g", 0.1), ("g", 0.2)], "k string, size double")
    got = {r.k: r.v for r in odd.groupBy("k").agg(C.exact_sum(F.col("size")).alias("v")).collect()}
    assert math.isnan(got.pop("d"))
    assert got == {"a": None, "b": 1.0, "c": math.inf, "e": 1e300, "f": 0.0, "g": 0.1 + 0.2}
