"""Which trades an event-time watermark discards when history is replayed.

The watermark a trade meets is the latest event time among all trades that
arrived before it (lower ``seq``, over all symbols) minus the delay.  That is
a running maximum in arrival order over the whole table.  It is computed as
a distributed prefix scan: the trades are cut into ranges of about
``RANGE_SIZE`` in arrival order, each range's maximum is taken in one aggregate,
maxima of earlier ranges are combined in a table with one row per range, and
running maxima are taken inside each range.  There are as many partitions as
ranges, so a task orders a few ranges, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.config import CANDLE_WIDTH, WATERMARK_DELAY
from candlewick.operators.ranges import with_ranges

# Trades in one range.
RANGE_SIZE = 250_000


def with_watermark_seen(trades: DataFrame, delay: str = WATERMARK_DELAY, order_col: str = "seq",
                        time_col: str = "event_time", range_size: int = RANGE_SIZE) -> DataFrame:
    """Add ``watermark``: latest ``time_col`` among rows earlier in
    ``order_col``, minus ``delay``; null for the first row."""
    ranged, count = with_ranges(trades, order_col, range_size)
    per_range = ranged.groupBy("_range").agg(F.max(time_col).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this single ordered pass is short even over a very long history.
    prior = per_range.select("_range", F.max("_range_max").over(earlier).alias("_prior"))
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    # The order inside a range also serves the join: each task sorts its rows once.
    seen = ranged.repartition(count, "_range").withColumn("_inside", F.max(time_col).over(inside))
    return (seen.join(prior, "_range")
            .withColumn("watermark", F.greatest("_prior", "_inside") - F.expr(f"interval {delay}"))
            .drop("_range", "_prior", "_inside"))


def late_trades(trades: DataFrame, width: str = CANDLE_WIDTH, delay: str = WATERMARK_DELAY,
                order_col: str = "seq", range_size: int = RANGE_SIZE) -> DataFrame:
    """Trades whose window had closed under the watermark when they arrived.

    A trade is late when ``window_end`` (its event time floored to the
    width, plus the width) is at or before the watermark.  ``lateness_ms``
    is the watermark minus the event time in whole milliseconds.
    """
    # Trades without an event time never set the watermark; they drop out with the window.
    seen = with_watermark_seen(trades.select(order_col, "symbol", "event_time"), delay, order_col, range_size=range_size)
    seen = seen.withColumn("window_end", F.window("event_time", width).end)
    late = seen.filter(F.col("window_end") <= F.col("watermark"))
    lateness = F.floor((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1000)
    return late.select(order_col, "symbol", "event_time", "window_end", "watermark",
                       lateness.cast("long").alias("lateness_ms"))
