import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlewick.operators import frames as FR
from candlewick.operators import indicators as I
from candlewick.operators import rules as R
from candlewick.plans import batch as B
from tests.helpers import same_float, utc

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)

EVEN = [100.0] * 10
SURGE = [100.0] * 7 + [300.0] * 3
CASES = {
    "UP": ([100, 101, 102, 103, 104, 105, 106, 107, 108, 109], EVEN, 0.5, [1, 2, 3], "BUY", 0.95),
    "UPVOL": ([100, 101, 102, 103, 104, 105, 106, 107, 108, 109], SURGE, 0.5, [1, 2, 3, 4], "BUY", 0.95),
    "DOWN": ([109, 108, 107, 106, 105, 104, 103, 102, 101, 100], EVEN, 0.5, [3, 5, 6], "SELL", 0.8),
    "DOWNVOL": ([109, 108, 107, 106, 105, 104, 103, 102, 101, 100], SURGE, 0.5, [3, 5, 6, 8], "SELL", 0.95),
    "HOT": ([100, 102, 101, 103, 104, 105, 106, 107, 108, 109], EVEN, 0.5, [1, 2, 7], "BUY", 0.8),
    "TIE": ([120, 100, 100, 100, 100, 100, 100, 104, 104, 104], SURGE, 0.5, [1, 3, 6, 8], "HOLD", 0.5),
    "CALM": ([100, 101, 99, 100, 101, 99, 100, 101, 99, 100], EVEN, 0.5, [], "HOLD", 0.5),
    "EDGE": ([200, 201, 200, 201, 200, 201, 200, 201, 200, 201], EVEN, 0.5, [1], "HOLD", 0.5),
    "FLAT": ([100] * 10, EVEN, 0.0, [3], "HOLD", 0.5),
    "NOISE": ([0.1] * 10, EVEN, 0.0, [1, 3], "BUY", 0.8),
    "ZERO": ([0, 101, 102, 103, 104, 105, 106, 107, 108, 109], EVEN, 0.0, [1, 3], "BUY", 0.8),
}


def _case_candles(spark):
    rows = []
    for name, (closes, vols, pad, *_ ) in CASES.items():
        for i, (c, v) in enumerate(zip(closes, vols)):
            ws = BASE + dt.timedelta(seconds=10 * i)
            rows.append((name, ws, ws + dt.timedelta(seconds=10), float(c), c + pad, c - pad, float(c), v, 1))
    return spark.createDataFrame(rows, "symbol string, window_start timestamp, window_end timestamp, "
                                       "open_price double, high_price double, low_price double, "
                                       "close_price double, volume double, trade_count long")


def test_golden_cases(spark):
    sig = B.signals_from_candles(_case_candles(spark))
    ind = I.with_indicators(FR.frame_summaries(_case_candles(spark)))
    votes = {r.symbol: list(r.rules) for r in R.with_votes(ind.filter("candle_number = 10")).collect()}
    rows = {r.symbol: r for r in sig.filter(F.col("reasons").isNotNull()).collect()}
    waits = sig.filter(F.col("signal") == "WAIT").collect()
    assert len(waits) == 9 * len(CASES)
    assert {w.reason for w in waits} == {f"Collecting data ({k}/10)" for k in range(1, 10)}
    for name, (*_, rules, signal, conf) in CASES.items():
        assert votes[name] == rules, name
        assert (rows[name].signal, rows[name].confidence) == (signal, conf), name
    assert rows["ZERO"].indicators.momentum is None
    assert rows["UP"].indicators.rsi == 0.0 and rows["HOT"].indicators.rsi == 90.9
    assert rows["DOWN"].reasons == ["RSI oversold (0.0)", "SMA crossover bearish", "Negative momentum (-8.26%)"]
    assert rows["CALM"].reasons == ["No clear trend detected"]
    assert rows["EDGE"].indicators.sma_short == 200.6667


def test_logged_signals_from_indicator_values(spark):
    # Indicator values as printed next to four logged signals.
    logged = [("NVDA", 184.9850, 184.9075, 0.03, 56.5, True, [1, 4], "BUY", 0.8),
              ("NVDA", 184.9933, 184.9115, 0.06, 65.0, True, [1, 4], "BUY", 0.8),
              ("AMD", 206.5017, 206.5235, -0.13, 37.5, False, [5], "HOLD", 0.5),
              ("AMZN", 247.5583, 247.7725, -0.17, 7.3, False, [3, 5], "HOLD", 0.5)]
    df = spark.createDataFrame([r[:6] for r in logged], "symbol string, sma_short double, sma_long double, "
                               "momentum double, rsi double, volume_increase boolean")
    votes = R.with_votes(df)
    bull, bear = F.col("bullish_points"), F.col("bearish_points")
    d = R.decision(bull, bear)
    got = votes.select("rules", d.alias("s"), R.confidence(d, bull, bear).alias("c")).collect()
    for g, want in zip(got, logged):
        assert (list(g.rules), g.s, g.c) == (want[6], want[7], want[8])


def _compare_signals(got_df, want):
    got = {(r.symbol, utc(r.window_start)): r for r in got_df.collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g.signal, g.confidence, g.reason, g.current_price) == (
            w["signal"], w["confidence"], w["reason"], w["current_price"]), key
        assert (list(g.reasons) if g.reasons is not None else None) == w["reasons"], key
        if w["indicators"] is None:
            assert g.indicators is None
        else:
            for f, v in w["indicators"].items():
                assert same_float(getattr(g.indicators, f), v), (key, f)
        assert (g.timestamp is None) == (w["reasons"] is None)


def w_cols(want):
    return sorted(next(iter(want.values())).keys())


@pytest.mark.parametrize("build,cols", [
    (FR.trailing, ["candle_number", "closes", "highs", "lows", "volumes"]),
    (FR.frame_summaries, ["candle_number", *FR.SUMMARY_COLUMNS]),
])
def test_split_frames_equal_whole_symbol_frames(spark, sf001, build, cols):
    candles = B.ohlcv_10s(spark, sf001)
    cols = ["symbol", "window_start", *cols]
    whole = build(candles).select(*cols)
    split = build(candles, split="1 hour").select(*cols)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0


def test_trades_to_signals_properties(spark, sf001):
    sig = B.trades_to_signals(spark, sf001)
    usable = B.ohlcv_10s(spark, sf001)
    from candlewick.operators.candles import usable_candles
    assert sig.count() == usable_candles(usable).count()
    confs = {r.confidence for r in sig.select("confidence").distinct().collect()}
    assert confs <= {0.0, 0.5, 0.8, 0.95}
    bad = sig.filter((F.col("indicators.rsi") < 0) | (F.col("indicators.rsi") > 100)).count()
    assert bad == 0
    waits = sig.groupBy("symbol").agg(F.sum((F.col("signal") == "WAIT").cast("int")).alias("w"),
                                      F.count("*").alias("n"))
    assert waits.filter(F.col("w") != F.least(F.col("n"), F.lit(9))).count() == 0


def test_report_text(spark):
    sig = B.signals_from_candles(_case_candles(spark))
    framed = FR.frame_summaries(_case_candles(spark))
    scored = R.signals(I.with_indicators(framed), keep=("open_price", "high_price", "low_price",
                                                        "close_price", "volume"))
    rep = {(r.symbol, r.window_start): r.report for r in R.report(scored).collect()}
    down = rep[("DOWN", (BASE + dt.timedelta(seconds=90)).replace(tzinfo=None))]
    assert down == (
        "📥 DOWN | O:100.0000 H:100.5000 L:99.5000 C:100.0000 | Vol:100.00\n"
        "   🔴 SELL | Confidence: 80%\n"
        "      → RSI oversold (0.0)\n"
        "      → SMA crossover bearish\n"
        "      → Negative momentum (-8.26%)\n"
        "      📈 RSI:0.0 | Momentum:-8.26% | SMA:101.0000/104.5000")
    first = rep[("UP", BASE.replace(tzinfo=None))]
    assert first == "📥 UP | O:100.0000 H:100.5000 L:99.5000 C:100.0000 | Vol:100.00\n   ⏳ WAIT | Confidence: 0%"
    zero = rep[("ZERO", (BASE + dt.timedelta(seconds=90)).replace(tzinfo=None))]
    assert "Momentum:None%" in zero
    assert sig.count() == len(rep)
