"""Ten-candle indicators as Column expressions over a trailing frame.

Every sum adds its terms oldest first, starting from 0, in double precision,
and divides afterwards.  Later rules compare the two moving averages without
tolerance, so on a flat series any other summation order would flip signals.
All indicators are null until a symbol has ``lookback`` candles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.config import LOOKBACK, SHORT_WINDOW, VOLUME_SURGE_FACTOR

INDICATOR_COLUMNS = ["sma_short", "sma_long", "momentum", "volume_increase", "rsi",
                     "price_position"]


def fold_sum(values: Column) -> Column:
    """Left fold ``((0 + x1) + x2) + ...`` over an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _last(values: Column, n: int) -> Column:
    return F.slice(values, -n, n)


def _full(frame_number: Column, lookback: int) -> Column:
    return frame_number >= lookback


def sma(closes: Column, n: int) -> Column:
    """Mean of the last ``n`` closes: their left-folded sum divided by ``n``."""
    return fold_sum(_last(closes, n)) / n


def momentum(closes: Column) -> Column:
    """Percent change from the frame's first close to its last, null when the
    first close is 0: ``(last - first) / first * 100``."""
    first = F.element_at(closes, 1)
    last = F.element_at(closes, -1)
    return F.try_divide(last - first, first) * F.lit(100.0)


def volume_means(volumes: Column, lookback: int, short: int = SHORT_WINDOW):
    """Mean of the last ``short`` volumes and of the whole frame."""
    return fold_sum(_last(volumes, short)) / short, fold_sum(volumes) / lookback


def gain_loss(closes: Column, lookback: int):
    """Mean gain and mean loss over the frame's close-to-close changes.

    Each of the ``lookback - 1`` changes counts: a rise is a gain, anything
    else a loss of its size, and zeros are kept in both means.
    """
    steps = lookback - 1
    changes = F.zip_with(F.slice(closes, 2, steps), F.slice(closes, 1, steps),
                         lambda now, before: now - before)
    gains = F.transform(changes, lambda d: F.when(d > 0, d).otherwise(F.lit(0.0)))
    losses = F.transform(changes, lambda d: F.when(d > 0, F.lit(0.0)).otherwise(F.abs(d)))
    return fold_sum(gains) / steps, fold_sum(losses) / steps


def rsi(avg_gain: Column, avg_loss: Column) -> Column:
    """Simplified relative strength ``100 - 100 / (1 + gain / loss)``.

    With no losses the ratio is taken as 0, so a series that only rises or
    stays flat reads 0, not the textbook 100 (and counts as oversold).
    """
    rs = F.when(avg_loss != 0, avg_gain / avg_loss).otherwise(F.lit(0.0))
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)


def price_position(closes: Column, highs: Column, lows: Column) -> Column:
    """Last close within the frame's low-high range: 0 at the low, 1 at the
    high, 0.5 when the range is not positive."""
    lo = F.array_min(lows)
    span = F.array_max(highs) - lo
    return F.when(span > 0, (F.element_at(closes, -1) - lo) / span).otherwise(F.lit(0.5))


def summaries_from_arrays(lookback: int = LOOKBACK, short: int = SHORT_WINDOW) -> dict[str, Column]:
    """The frame summary columns folded from the trailing arrays ``closes``,
    ``highs``, ``lows`` and ``volumes`` (as streams keep them)."""
    closes, highs, lows, volumes = (F.col(c) for c in ("closes", "highs", "lows", "volumes"))
    steps = lookback - 1
    changes = F.zip_with(F.slice(closes, 2, steps), F.slice(closes, 1, steps),
                         lambda now, before: now - before)
    return {
        "first_close": F.element_at(closes, 1),
        "last_close": F.element_at(closes, -1),
        "close_short": fold_sum(_last(closes, short)),
        "close_sum": fold_sum(closes),
        "volume_short": fold_sum(_last(volumes, short)),
        "volume_sum": fold_sum(volumes),
        "gain_sum": fold_sum(F.transform(changes, lambda d: F.when(d > 0, d).otherwise(F.lit(0.0)))),
        "loss_sum": fold_sum(F.transform(changes, lambda d: F.when(d > 0, F.lit(0.0)).otherwise(F.abs(d)))),
        "high_max": F.array_max(highs),
        "low_min": F.array_min(lows),
    }


def with_summaries_from_arrays(frames: DataFrame, lookback: int = LOOKBACK,
                               short: int = SHORT_WINDOW) -> DataFrame:
    cols = summaries_from_arrays(lookback, short)
    return frames.select("*", *[c.alias(n) for n, c in cols.items()])


def with_indicators(frames: DataFrame, lookback: int = LOOKBACK, short: int = SHORT_WINDOW,
                    surge: float = VOLUME_SURGE_FACTOR, detail: bool = False) -> DataFrame:
    """Add the unrounded indicators to candles carrying frame summaries
    (:func:`candlewick.operators.frames.frame_summaries`).

    ``detail`` also keeps the intermediate ``vol_recent``, ``vol_avg``,
    ``avg_gain`` and ``avg_loss``.
    """
    if lookback < max(short, 2):
        raise ValueError("lookback must be at least the short window and at least 2")
    full = _full(F.col("candle_number"), lookback)
    first, last = F.col("first_close"), F.col("last_close")
    steps = lookback - 1
    cols = {
        "sma_short": F.col("close_short") / short,
        "sma_long": F.col("close_sum") / lookback,
        "momentum": F.try_divide(last - first, first) * F.lit(100.0),
        "vol_recent": F.col("volume_short") / short,
        "vol_avg": F.col("volume_sum") / lookback,
        "avg_gain": F.col("gain_sum") / steps,
        "avg_loss": F.col("loss_sum") / steps,
    }
    out = frames.select("*", *[F.when(full, c).alias(n) for n, c in cols.items()])
    lo = F.col("low_min")
    span = F.col("high_max") - lo
    out = out.select(
        "*",
        (F.col("vol_recent") > F.col("vol_avg") * F.lit(surge)).alias("volume_increase"),
        F.when(full, rsi(F.col("avg_gain"), F.col("avg_loss"))).alias("rsi"),
        F.when(full, F.when(span > 0, (last - lo) / span).otherwise(F.lit(0.5))).alias("price_position"),
    )
    if not detail:
        out = out.drop("vol_recent", "vol_avg", "avg_gain", "avg_loss")
    return out
