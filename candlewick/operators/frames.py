"""Trailing frames: each candle with its symbol's last N candles.

Frames count candles, not time, so they span gaps in trading.  A frame is
summarised by a handful of columns from which every indicator follows:

==============  =====================================================
``candle_number``  position of the candle in its symbol's series
``first_close``    close of the frame's oldest candle
``last_close``     close of the candle itself
``close_short``    sum of the last ``short`` closes
``close_sum``      sum of the frame's closes
``volume_short``   sum of the last ``short`` volumes
``volume_sum``     sum of the frame's volumes
``gain_sum``       sum of the rises over the frame's close-to-close steps
``loss_sum``       sum of the falls (as positive sizes) over those steps
``high_max``       highest high of the frame
``low_min``        lowest low of the frame
==============  =====================================================

Every sum adds its terms oldest first, starting from 0.  Batch frames are
window functions; Spark re-aggregates a sliding row frame from its oldest row
each time it moves, which is exactly that fold.  Streams keep the last N
candles as state and fold the same terms
(:func:`candlewick.operators.indicators.summaries_from_arrays`).

Each symbol's series is cut into time ranges that are framed independently:
the candles just before a range are copied into it as context, with the number
of candles before them.  So no task holds a whole symbol, however long its
history or large its share of the candles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from candlewick.config import LOOKBACK, SHORT_WINDOW

FRAME_ARRAYS = {"closes": "close_price", "highs": "high_price", "lows": "low_price",
                "volumes": "volume"}
SUMMARY_COLUMNS = ["first_close", "last_close", "close_short", "close_sum", "volume_short",
                   "volume_sum", "gain_sum", "loss_sum", "high_max", "low_min"]


def _array_columns(w: WindowSpec, lookback: int, short: int) -> list[Column]:
    frame = w.rowsBetween(-(lookback - 1), 0)
    return [F.collect_list(src).over(frame).alias(name) for name, src in FRAME_ARRAYS.items()]


def _summary_columns(w: WindowSpec, lookback: int, short: int) -> list[Column]:
    frame = w.rowsBetween(-(lookback - 1), 0)
    recent = w.rowsBetween(-(short - 1), 0)
    steps = w.rowsBetween(-(lookback - 2), 0)
    close, volume = F.col("close_price"), F.col("volume")
    change = F.col("_change")
    return [
        F.lag(close, lookback - 1).over(w).alias("first_close"),
        close.alias("last_close"),
        F.sum(close).over(recent).alias("close_short"),
        F.sum(close).over(frame).alias("close_sum"),
        F.sum(volume).over(recent).alias("volume_short"),
        F.sum(volume).over(frame).alias("volume_sum"),
        F.sum(F.when(change > 0, change).otherwise(F.lit(0.0))).over(steps).alias("gain_sum"),
        F.sum(F.when(change > 0, F.lit(0.0)).otherwise(F.abs(change))).over(steps).alias("loss_sum"),
        F.max("high_price").over(frame).alias("high_max"),
        F.min("low_price").over(frame).alias("low_min"),
    ]


def _with_change(df: DataFrame, w: WindowSpec) -> DataFrame:
    return df.withColumn("_change", F.col("close_price") - F.lag("close_price", 1).over(w))


# Width of the time ranges that are framed one by one: 8,640 ten-second candles.
RANGE_WIDTH = "1 day"
RANGE_CANDLES = 8_640


def trailing(candles: DataFrame, lookback: int = LOOKBACK, split: str = RANGE_WIDTH) -> DataFrame:
    """Add ``candle_number`` and the arrays ``closes``, ``highs``, ``lows`` and
    ``volumes`` of the last ``lookback`` candles (oldest first)."""
    return _framed(candles, lookback, SHORT_WINDOW, split, _array_columns, changes=False)


def frame_summaries(candles: DataFrame, lookback: int = LOOKBACK, short: int = SHORT_WINDOW,
                    split: str = RANGE_WIDTH) -> DataFrame:
    """Add ``candle_number`` and the frame summary columns to every candle."""
    return _framed(candles, lookback, short, split, _summary_columns, changes=True)


def range_width(width: str) -> str:
    """The range that holds ``RANGE_CANDLES`` candles of a width."""
    amount, unit = width.split()
    return f"{int(amount) * RANGE_CANDLES} {unit}"


def _framed(candles: DataFrame, lookback: int, short: int, split: str,
            columns: Callable[[WindowSpec, int, int], list[Column]], changes: bool) -> DataFrame:
    from candlewick.operators.candles import width_micros

    if lookback < 1:
        raise ValueError("lookback must be at least 1")
    carried = max(lookback, short, 2) - 1
    micros = F.unix_micros("window_start")
    ranged = candles.withColumn("_range", F.floor(micros / F.lit(width_micros(split))).cast("long"))
    keys = ["symbol", "_range"]
    last = Window.partitionBy(*keys).orderBy(F.desc("window_start"))
    row = F.struct("window_start", *FRAME_ARRAYS.values())
    tails = (ranged.select(*keys, row.alias("_candle"), F.row_number().over(last).alias("_k"),
                           F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"))
             .filter(F.col("_k") <= carried)
             .groupBy(*keys, "_n").agg(F.sort_array(F.collect_list("_candle"), asc=False).alias("_tail")))
    # One row per symbol and range.  Each earlier range has at least one candle,
    # so as many ranges as candles to carry are enough.
    series = Window.partitionBy("symbol").orderBy(F.desc("_range"))
    before = F.flatten(F.collect_list("_tail").over(series.rowsBetween(1, carried)))
    context = (tails.select(
        *keys, F.slice(before, 1, carried).alias("_before"),
        F.sum("_n").over(series.rowsBetween(1, Window.unboundedFollowing)).alias("_earlier"))
        .select(*keys, (F.col("_earlier") - F.size("_before")).alias("_skipped"),
                F.explode("_before").alias("_c")))
    own = ranged.withColumns({"_context": F.lit(False), "_skipped": F.lit(None).cast("long")})
    context = context.select(*keys, F.lit(True).alias("_context"), "_skipped",
                             *[F.col("_c")[c].alias(c) for c in ("window_start", *FRAME_ARRAYS.values())])
    both = own.unionByName(context, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy("window_start")
    base = _with_change(both, w) if changes else both
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    number = F.row_number().over(w) + F.coalesce(F.max("_skipped").over(so_far), F.lit(0))
    framed = base.select("*", number.cast("long").alias("candle_number"), *columns(w, lookback, short))
    return framed.filter(~F.col("_context")).drop("_range", "_context", "_skipped", "_change")
