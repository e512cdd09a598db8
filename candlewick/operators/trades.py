"""Trades: projection to the wire schema, JSON encoding and decoding, rejects."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import jsonread as J
from candlewick.functions.timeparse import event_time, wall_clock_text
from candlewick.schemas import TRADE_FIELDS

STRICT = "fail"
LENIENT = "drop"


def with_event_time(trades: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add ``event_time``: the trade's ISO time truncated to milliseconds, zone ignored."""
    return trades.withColumn("event_time", event_time(text_col))


def normalize_trades(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project feed records to the six trade fields, with double price and size.
    ``keep`` names columns to carry along in front of them."""
    return records.select(
        *keep,
        F.col("symbol").cast("string").alias("symbol"),
        F.col("timestamp").cast("string").alias("timestamp"),
        F.col("price").cast("double").alias("price"),
        F.col("size").cast("double").alias("size"),
        F.col("exchange").cast("string").alias("exchange"),
        F.col("ingestion_time").cast("string").alias("ingestion_time"),
    )


def _now_column(now: _dt.datetime | str | None) -> Column:
    if now is None:
        return wall_clock_text(F.current_timestamp())
    if isinstance(now, _dt.datetime):
        return F.lit(now.strftime("%Y-%m-%dT%H:%M:%S.%f"))
    return F.lit(str(now))


def stamp_ingestion(trades: DataFrame, now: _dt.datetime | str | None = None) -> DataFrame:
    """Set ``ingestion_time`` to the processing time as zone-less UTC text to the
    microsecond, or to a fixed ``now``."""
    return trades.withColumn("ingestion_time", _now_column(now))


def encode_trades(trades: DataFrame, msg_type: str | None = None) -> DataFrame:
    """Key each trade by its symbol and serialise the six fields as JSON.

    Nulls are written as ``null``; doubles are JSON numbers that read back to
    the same value.  ``msg_type`` adds a leading ``type`` tag.
    """
    fields = [F.col(c) for c in TRADE_FIELDS]
    if msg_type is not None:
        fields = [F.lit(msg_type).alias("type")] + fields
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    extra = [c for c in trades.columns if c not in TRADE_FIELDS]
    return trades.select(*extra, F.col("symbol").alias("key"), value.alias("value"))


def _decoded_columns() -> list[Column]:
    def text(name: str) -> Column:
        return J.json_string(name).alias(name)

    def number(name: str) -> Column:
        return F.coalesce(J.json_number(name), J.quoted_number(name)).alias(name)

    return [text("symbol"), number("price"), number("size"), text("exchange"),
            text("timestamp"), text("ingestion_time")]


def decode_trades(messages: DataFrame, on_error: str = LENIENT, dedupe: bool = True,
                  keep_value: bool = False) -> DataFrame:
    """Typed trades from trade messages, one row per distinct message.

    A message is malformed unless its value is exactly one JSON object.  In
    ``drop`` mode malformed messages are left out; in ``fail`` mode the first
    one fails the run.  Fields are read by exact name: text fields take a
    JSON string, price and size a JSON number or a string holding one.  Any
    other kind reads as null.  ``event_time`` follows :func:`with_event_time`.
    Copies of one message (same partition and offset) count once; a message
    sent again at another offset is a second row.  Streams pass
    ``dedupe=False`` and remove copies with a watermark-bounded step instead.
    ``keep_value`` keeps the message text as ``value``.
    """
    if on_error not in (STRICT, LENIENT):
        raise ValueError(f"on_error must be {STRICT!r} or {LENIENT!r}")
    fields = ["symbol", "price", "size", "exchange", "timestamp", "ingestion_time"]
    parsed = J.with_json_fields(messages.select("topic_partition", "offset", "value"), "value", fields,
                                barrier=not dedupe)
    ok = F.col("_obj").isNotNull()
    if on_error == STRICT:
        ok = F.when(ok, ok).otherwise(F.raise_error(F.concat(
            F.lit("malformed trade message at partition "), F.col("topic_partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"))))
    kept = ["value"] if keep_value else []
    decoded = parsed.select("topic_partition", "offset", *kept, ok.alias("_ok"), *_decoded_columns())
    # Copies of a message (same partition and offset) are identical, so any
    # one stands for it.  The de-duplication keys on partition and offset
    # only: filters on the decoded fields (here and in callers) then stay
    # above it instead of being pushed below the parse, which would evaluate
    # the parse a second time.
    if dedupe:
        decoded = decoded.dropDuplicates(["topic_partition", "offset"])
        return with_event_time(decoded.filter(F.col("_ok")).drop("_ok"))
    return J.computed_once(with_event_time(decoded)).filter(F.col("_ok")).drop("_ok")


def trade_rejects(messages: DataFrame) -> DataFrame:
    """Trade messages that cannot yield a trade, with the reason.

    ``malformed``: the value is not exactly one JSON object; ``no_symbol``:
    it has no string symbol; ``no_time``: its timestamp gives no event time.
    Key and value are kept unchanged, one row per distinct message.
    """
    parsed = J.with_json_fields(messages.select("topic_partition", "offset", "key", "value"),
                                "value", ["symbol", "timestamp"], barrier=True)
    parsed = parsed.select("*", J.json_string("symbol").alias("_symbol"),
                           event_time(J.json_string("timestamp")).alias("_time"))
    obj, symbol, ts = F.col("_obj"), F.col("_symbol"), F.col("_time")
    reason = (F.when(obj.isNull(), F.lit("malformed"))
              .when(symbol.isNull(), F.lit("no_symbol"))
              .when(ts.isNull(), F.lit("no_time")))
    return (J.computed_once(parsed.select("topic_partition", "offset", "key", "value", reason.alias("reason")))
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(["topic_partition", "offset"]))
