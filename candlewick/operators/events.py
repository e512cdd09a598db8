"""The shared ``events`` table read as trades, for cross-checking candle and
signal logic against an independent SQL engine on data of a different shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import jsonread as J


def events_as_trades(events: DataFrame) -> DataFrame:
    """Map events to trades.

    symbol = ``event_type``, price = ``value``, size = the top-level field
    ``k`` of ``props`` (a JSON number, or a string holding one), seq =
    ``event_id`` and event time = ``ts`` truncated to the millisecond, read
    as UTC.  Rows without ``ts`` or ``event_type`` are skipped.
    """
    kept = events.filter(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    return (
        J.with_json_fields(kept, "props", ["k"])
        .select(
            F.col("event_id").alias("seq"),
            F.col("event_type").alias("symbol"),
            F.col("value").cast("double").alias("price"),
            F.coalesce(J.json_number("k", allow_nan=False), J.quoted_number("k")).alias("size"),
            F.date_trunc("millisecond", F.col("ts").cast("timestamp")).alias("event_time"),
        )
    )


# Arrival order of event trades: event_id, and for a repeated id the smaller
# price first.
EVENT_ORDER = ["seq", "price"]
