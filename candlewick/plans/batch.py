"""Batch queries over a folder of tables (``<root>/<name>.parquet``).

Every function takes ``(spark, root)`` plus optional parameters with the
deployed defaults, and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.config import CANDLE_WIDTH, LOOKBACK, use_utc
from candlewick.operators import candles as C
from candlewick.operators import events as E
from candlewick.operators import frames as FR
from candlewick.operators import indicators as I
from candlewick.operators import lateness as L
from candlewick.operators import outcomes as O
from candlewick.operators import rules as R
from candlewick.operators import symbols as S
from candlewick.operators import trades as T
from candlewick.schemas import CANDLE_COLUMNS, SIGNAL_COLUMNS
from candlewick.sources.tables import read_table

HOURLY = "1 hour"


def trades_with_time(spark: SparkSession, root: str) -> DataFrame:
    """The trade history with each trade's event time."""
    use_utc(spark)
    return T.with_event_time(read_table(spark, root, "trade_ticks"))


def _candle_feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "candle_feed")


# ---------------------------------------------------------------- trades

def trade_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each trade's event time as the candle job derives it."""
    return trades_with_time(spark, root).select("seq", "symbol", "event_time")


def select_symbols(spark: SparkSession, root: str, mode: str | None = S.STOCK,
                   symbols: list[str] | None = None) -> DataFrame:
    """Trades of the chosen universe: an explicit list, or a preset by mode."""
    if symbols is None:
        S.check_mode(mode)
    use_utc(spark)
    trades = read_table(spark, root, "trade_ticks")
    if symbols is not None:
        return S.select_symbols(trades, symbols)
    return S.select_symbols(trades, universe=read_table(spark, root, "universe"), mode=mode)


def trade_ingest(spark: SparkSession, root: str, mode: str = S.STOCK, now=None) -> DataFrame:
    """The ingestion job: preset trades as JSON messages keyed by symbol."""
    chosen = select_symbols(spark, root, mode)
    stamped = T.stamp_ingestion(T.normalize_trades(chosen, keep=("seq",)), now)
    return T.encode_trades(stamped).select("seq", "key", "value")


def decode_trade_feed(spark: SparkSession, root: str, on_error: str = T.LENIENT) -> DataFrame:
    """Typed trades, one row per well-formed message of the trade topic."""
    use_utc(spark)
    return T.decode_trades(read_table(spark, root, "trade_feed"), on_error)


def trade_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Trade messages that cannot yield a trade, with the reason."""
    use_utc(spark)
    return T.trade_rejects(read_table(spark, root, "trade_feed"))


def late_trade_audit(spark: SparkSession, root: str, width: str = CANDLE_WIDTH,
                     delay: str = "1 second") -> DataFrame:
    """Trades a watermark of ``delay`` would drop when history is replayed."""
    return L.late_trades(trades_with_time(spark, root), width, delay)


# ---------------------------------------------------------------- candles

def ohlcv_10s(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second candles over the trade history, open and close by arrival."""
    return C.ohlcv(trades_with_time(spark, root), CANDLE_WIDTH)


def ohlcv_1h(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles over the trade history, the backfill width."""
    return C.ohlcv(trades_with_time(spark, root), HOURLY)


def ohlcv_event_order(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second candles with open and close by event time, ties by seq."""
    return C.ohlcv(trades_with_time(spark, root), CANDLE_WIDTH, order_by=["event_time", "seq"])


def candle_aggregation(spark: SparkSession, root: str, width: str = CANDLE_WIDTH,
                       on_error: str = T.LENIENT) -> DataFrame:
    """The candle job replayed over the whole trade topic."""
    trades = decode_trade_feed(spark, root, on_error).filter(F.col("symbol").isNotNull())
    return C.ohlcv(trades, width, order_by=["topic_partition", "offset"])


def encode_candles(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second candles serialised as candle-topic messages."""
    return C.encode_candles(ohlcv_10s(spark, root))


def decode_candle_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid candles of the candle topic, replays ignored."""
    return C.decode_candles(_candle_feed(spark, root))


def candle_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Candle messages the signal job cannot use, with the reason."""
    return C.candle_rejects(_candle_feed(spark, root))


def candle_backfill_merge(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored candles with batch-recomputed windows upserted over them."""
    return C.merge_candles(decode_candle_feed(spark, root), ohlcv_10s(spark, root), start, end)


def event_trade_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles of the shared events table read as trades."""
    use_utc(spark)
    trades = E.events_as_trades(spark.read.parquet(f"{root.rstrip('/')}/events.parquet"))
    return C.ohlcv(trades, HOURLY, order_by=E.EVENT_ORDER)


# ---------------------------------------------------------------- frames and indicators

def candle_frames(candles: DataFrame, lookback: int = LOOKBACK, split: str = FR.RANGE_WIDTH) -> DataFrame:
    """Candles with their frame summaries (see :mod:`candlewick.operators.frames`)."""
    return FR.frame_summaries(candles, lookback, split=split)


def _feed_indicators(spark: SparkSession, root: str, lookback: int = LOOKBACK,
                     detail: bool = False) -> DataFrame:
    frames = candle_frames(decode_candle_feed(spark, root), lookback)
    return I.with_indicators(frames, lookback, detail=detail)


def trailing_candles(spark: SparkSession, root: str, lookback: int = LOOKBACK) -> DataFrame:
    """Each candle with its symbol's last ``lookback`` closes, highs, lows, volumes."""
    frames = FR.trailing(decode_candle_feed(spark, root), lookback)
    return frames.select("symbol", "window_start", "closes", "highs", "lows", "volumes")


def signal_warmup(spark: SparkSession, root: str, lookback: int = LOOKBACK) -> DataFrame:
    """Warm-up rows of each symbol's first ``lookback - 1`` candles."""
    w = Window.partitionBy("symbol").orderBy("window_start")
    frames = decode_candle_feed(spark, root).select(
        "symbol", "window_start", F.row_number().over(w).alias("candle_number"))
    k = F.col("candle_number")
    return frames.filter(k < lookback).select(
        "symbol", "window_start", F.lit("WAIT").alias("signal"), F.lit(0.0).alias("confidence"),
        R.warmup_reason(k, lookback).alias("reason"))


def sma(spark: SparkSession, root: str) -> DataFrame:
    """Three- and ten-candle moving averages of the close."""
    return _feed_indicators(spark, root).select("symbol", "window_start", "sma_short", "sma_long")


def momentum(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of the close across the ten-candle frame."""
    return _feed_indicators(spark, root).select("symbol", "window_start", "momentum")


def volume_surge(spark: SparkSession, root: str) -> DataFrame:
    """Recent against frame volume, and whether it surges."""
    return _feed_indicators(spark, root, detail=True).select(
        "symbol", "window_start", "vol_recent", "vol_avg", "volume_increase")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """Simplified relative strength index with its mean gain and loss."""
    return _feed_indicators(spark, root, detail=True).select(
        "symbol", "window_start", "avg_gain", "avg_loss", "rsi")


def price_position(spark: SparkSession, root: str) -> DataFrame:
    """Last close within the ten-candle high-low range."""
    return _feed_indicators(spark, root).select("symbol", "window_start", "price_position")


def candle_indicators(spark: SparkSession, root: str) -> DataFrame:
    """All unrounded indicators per candle."""
    return _feed_indicators(spark, root).select("symbol", "window_start", *I.INDICATOR_COLUMNS)


# ---------------------------------------------------------------- rules and signals

def _full_votes(spark: SparkSession, root: str) -> DataFrame:
    ind = _feed_indicators(spark, root)
    return R.with_votes(ind.filter(F.col("candle_number") >= LOOKBACK))


def signal_votes(spark: SparkSession, root: str) -> DataFrame:
    """Fired rules and each side's points for every full-frame candle."""
    return _full_votes(spark, root).select("symbol", "window_start", "rules", "bullish_points",
                                           "bearish_points")


def signal_decision(spark: SparkSession, root: str) -> DataFrame:
    """BUY, SELL or HOLD with its confidence for every full-frame candle."""
    votes = _full_votes(spark, root)
    bull, bear = F.col("bullish_points"), F.col("bearish_points")
    decided = R.decision(bull, bear)
    return votes.select("symbol", "window_start", decided.alias("signal"),
                        R.confidence(decided, bull, bear).alias("confidence"))


def signal_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Reason texts of the fired rules for every full-frame candle."""
    return _full_votes(spark, root).select("symbol", "window_start", R.reasons().alias("reasons"))


def signals_from_candles(candles: DataFrame, lookback: int = LOOKBACK, now=None,
                         split: str = FR.RANGE_WIDTH) -> DataFrame:
    """The signal chain over candles: drop unusable ones, frame, score."""
    frames = candle_frames(C.usable_candles(candles), lookback, split)
    return R.signals(I.with_indicators(frames, lookback), lookback, now).select(*SIGNAL_COLUMNS)


def signal_generation(spark: SparkSession, root: str, lookback: int = LOOKBACK, now=None) -> DataFrame:
    """The signal job replayed over the whole candle topic."""
    return signals_from_candles(decode_candle_feed(spark, root), lookback, now)


def trades_to_signals(spark: SparkSession, root: str, width: str = CANDLE_WIDTH,
                      lookback: int = LOOKBACK, now=None) -> DataFrame:
    """Trade history to candles to signals."""
    return signals_from_candles(C.ohlcv(trades_with_time(spark, root), width), lookback, now,
                                split=FR.range_width(width))


def signals_day_ranges(spark: SparkSession, root: str, width: str = CANDLE_WIDTH,
                       lookback: int = LOOKBACK, now=None, split: str = "1 day") -> DataFrame:
    """Trade history to signals with frames cut at ``split`` ranges of the
    caller's choice.  Same rows as :func:`trades_to_signals`."""
    return signals_from_candles(C.ohlcv(trades_with_time(spark, root), width), lookback, now, split=split)


def signals_hourly(spark: SparkSession, root: str, lookback: int = LOOKBACK, now=None) -> DataFrame:
    """Signals over hourly candles of the trade history."""
    return trades_to_signals(spark, root, HOURLY, lookback, now)


def feed_to_signals(spark: SparkSession, root: str, lookback: int = LOOKBACK, now=None,
                    on_error: str = T.LENIENT) -> DataFrame:
    """Raw trade topic to candles to signals."""
    return signals_from_candles(candle_aggregation(spark, root, on_error=on_error), lookback, now)


def event_trade_signals(spark: SparkSession, root: str, lookback: int = LOOKBACK, now=None) -> DataFrame:
    """Signals over hourly candles of the events table read as trades."""
    return signals_from_candles(event_trade_candles(spark, root), lookback, now, split=FR.range_width(HOURLY))


def preset_signals(spark: SparkSession, root: str, mode: str = S.STOCK, lookback: int = LOOKBACK,
                   now=None) -> DataFrame:
    """Signals of the default preset only.  A symbol's candles depend only on
    its own trades, so the trades are filtered first, at the scan."""
    chosen = select_symbols(spark, root, mode)
    candles = C.ohlcv(T.with_event_time(chosen), CANDLE_WIDTH)
    return signals_from_candles(candles, lookback, now)


def latest_signals(spark: SparkSession, root: str, lookback: int = LOOKBACK, now=None) -> DataFrame:
    """Each symbol's signal for its most recent valid candle.

    Only each symbol's last ``lookback`` candles are framed and scored: they
    hold all that its latest signal depends on.
    """
    latest = Window.partitionBy("symbol").orderBy(F.desc("window_start"))
    candles = C.usable_candles(decode_candle_feed(spark, root)).withColumn("_age", F.row_number().over(latest))
    board = signals_from_candles(candles.filter(F.col("_age") <= lookback).drop("_age"), lookback, now)
    return board.withColumn("_age", F.row_number().over(latest)).filter(F.col("_age") == 1).drop("_age")


def signal_report(spark: SparkSession, root: str, lookback: int = LOOKBACK, now=None) -> DataFrame:
    """Every consumed candle and its signal rendered as the printed text block."""
    frames = candle_frames(C.usable_candles(decode_candle_feed(spark, root)), lookback)
    candle = tuple(c for c in CANDLE_COLUMNS if c not in ("symbol", "window_start"))
    scored = R.signals(I.with_indicators(frames, lookback), lookback, now, keep=candle)
    return R.report(scored)


# ---------------------------------------------------------------- what signals were worth

def signal_backtest(spark: SparkSession, root: str, width: str = CANDLE_WIDTH,
                    lookback: int = LOOKBACK) -> DataFrame:
    """The positions that following the signals over the trade history would have taken."""
    return backtest(C.ohlcv(trades_with_time(spark, root), width), lookback, FR.range_width(width))


def backtest(candles: DataFrame, lookback: int = LOOKBACK, split: str = FR.RANGE_WIDTH) -> DataFrame:
    """The positions that following the signals over ``candles`` would have taken."""
    frames = candle_frames(C.usable_candles(candles), lookback, split)
    return O.positions(R.signals(I.with_indicators(frames, lookback), lookback, keep=("candle_number",)))


def rule_outcomes(spark: SparkSession, root: str, horizon: int = O.HORIZON) -> DataFrame:
    """How often each rule fired over the candle topic, and how the price moved afterwards."""
    return O.rule_outcomes(_feed_indicators(spark, root), horizon)
