"""How many trades a running candle job dropped as late: in all while it runs, and per symbol.

A window that the job has closed holds all trades it did not drop.  So the
dropped trades of a window are those in the topic less those counted in its
candle, which sizes the loss a batch backfill must repair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from candlewick.config import CANDLE_WIDTH


class DroppedTrades(StreamingQueryListener):
    """Counts what running queries drop behind their watermark, by query name.

    Register it with ``spark.streams.addListener`` before the candle job starts;
    ``dropped["candles"]`` then grows with each micro-batch.  Copies of a late
    message count each.
    """

    def __init__(self):
        self.dropped: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        self.dropped.setdefault(event.name, 0)

    def onQueryProgress(self, event) -> None:
        late = sum(operator.numRowsDroppedByWatermark for operator in event.progress.stateOperators)
        self.dropped[event.progress.name] = self.dropped.get(event.progress.name, 0) + late

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def last_watermark(progress) -> dt.datetime | None:
    """The watermark of a query's latest progress report."""
    text = ((progress or {}).get("eventTime") or {}).get("watermark")
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc) if text else None


def dropped_per_symbol(trades: DataFrame, candles: DataFrame, watermark: dt.datetime | None,
                       width: str = CANDLE_WIDTH) -> DataFrame:
    """``(symbol, dropped)`` for symbols with dropped trades.

    ``trades`` are all trades the job has read and ``candles`` those it has
    emitted.  A window without a candle is still open if it ends after the
    ``watermark``; otherwise all its trades were dropped.
    """
    read = (trades.filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("symbol", F.window("event_time", width).alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("end"), "n"))
    joined = read.join(candles.select("symbol", "window_start", "trade_count"), ["symbol", "window_start"], "left")
    closed = F.col("trade_count").isNotNull() | (F.col("end") <= F.lit(watermark))
    dropped = F.sum(F.when(closed, F.col("n") - F.coalesce("trade_count", F.lit(0))))
    return joined.groupBy("symbol").agg(dropped.alias("dropped")).filter(F.col("dropped") > 0)
