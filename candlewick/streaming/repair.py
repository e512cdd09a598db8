"""The candle job with a stored table that late trades repair while it runs.

An aggregate behind a watermark drops what comes too late.  This job keeps the
trades instead, by event hour, and builds candles from them: a window's when the
watermark passes its end, and again whenever a later micro-batch brings a trade
for it.  Only those windows are read and built.

The table folder holds three tables, each with one folder per micro-batch.  A
micro-batch that is repeated after a failure replaces its own folders and
changes nothing else.

==============  =============================================================
``trades``      all trades read, by micro-batch and event hour
``candles``     the candles each micro-batch built; the newest of a window counts
``progress``    latest event time read so far, and the late trades of the batch
==============  =============================================================
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import CANDLE_WIDTH, CHECKPOINT_INTERVAL, WATERMARK_DELAY, use_utc
from candlewick.operators import candles as C
from candlewick.operators import trades as T
from candlewick.schemas import CANDLE_COLUMNS
from candlewick.sources.tables import stored_table, write_table
from candlewick.sources.topics import read_topic

STORED_TRADES = """topic_partition int, offset bigint, symbol string, price double, size double, event_time timestamp,
    window_end timestamp, batch bigint, hour bigint"""
STORED_CANDLES = """symbol string, window_start timestamp, window_end timestamp, open_price double, high_price double,
    low_price double, close_price double, volume double, trade_count bigint, batch bigint"""
PROGRESS = "latest timestamp, late bigint"
_HOUR = 3_600_000_000


def _hour(micros):
    return F.floor(micros / _HOUR).cast("long")


def _take(trades: DataFrame, batch: int, table: str, width: str, delay: str) -> None:
    """Store a micro-batch's trades, then build the windows it closes or changes."""
    spark = trades.sparkSession
    micros, wide = F.unix_micros("event_time"), C.width_micros(width)
    end = F.timestamp_micros(micros - F.pmod(micros, F.lit(wide)) + wide)
    write_table(trades.select("topic_partition", "offset", "symbol", "price", "size", "event_time",
                              end.alias("window_end"), _hour(micros).alias("hour")),
                f"{table}/trades/batch={batch}", partition_by=["hour"])
    stored = stored_table(spark, f"{table}/trades", STORED_TRADES)
    own = stored.where(F.col("batch") == batch)

    before = stored_table(spark, f"{table}/progress/batch={batch - 1}", PROGRESS).select("latest").first()
    before = F.lit(before[0] if before else None).cast("timestamp")
    held_back = F.expr(f"interval {delay}")
    closed_before = F.coalesce(F.col("window_end") <= before - held_back, F.lit(False))
    write_table(own.agg(F.greatest(F.max("event_time"), before).alias("latest"), F.count_if(closed_before).alias("late")),
                f"{table}/progress/batch={batch}")
    latest = stored_table(spark, f"{table}/progress/batch={batch}", PROGRESS).first().latest
    closed = F.col("window_end") <= F.lit(latest) - held_back

    # Windows that were open and now close have trades of the last hours only.
    recent = _hour(F.unix_micros(before - held_back) - wide)
    closing = stored.where(closed & ~closed_before & (F.col("hour") >= F.coalesce(recent, F.lit(-(1 << 62)))))
    window = ["hour", "symbol", "window_end"]
    due = own.where(closed).select(*window).union(closing.select(*window)).distinct()
    # One row per event hour that the micro-batch touches: small, and it keeps all other hours from being read.
    hours = F.broadcast(due.select("hour").distinct())
    kept = stored.join(hours, "hour", "left_semi").join(due, window, "left_semi")
    once = kept.dropDuplicates(["topic_partition", "offset"])
    write_table(C.ohlcv(once, width, ["topic_partition", "offset"]), f"{table}/candles/batch={batch}")


def start_repaired_candle_job(spark: SparkSession, source: str, table: str, checkpoint: str, *, fmt: str = "parquet",
                              width: str = CANDLE_WIDTH, delay: str = WATERMARK_DELAY, on_error: str = T.LENIENT,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None,
                              options: dict | None = None):
    """The candle job with a stored table under the folder ``table`` in place of a topic.

    A window enters the table when the latest event time read, less ``delay``,
    reaches its end.  Trades that come later correct its candle, or add it if
    the window had none.  The width must divide an hour.
    """
    if 3_600_000_000 % C.width_micros(width):
        raise ValueError(f"width {width!r} does not divide an hour")
    use_utc(spark)
    messages = read_topic(spark, source, fmt=fmt, stream=True, options=options, max_files_per_trigger=max_files_per_trigger)
    trades = T.decode_trades(messages, on_error, dedupe=False).where("symbol is not null and event_time is not null")
    return (trades.writeStream.queryName("repaired-candles").option("checkpointLocation", checkpoint)
            .foreachBatch(partial(_take, table=table.rstrip("/"), width=width, delay=delay))
            .trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL})).start())


def repaired_candles(spark: SparkSession, table: str) -> DataFrame:
    """The candles of a repaired table: of each window the one built last."""
    rest = [c for c in CANDLE_COLUMNS if c not in C.KEY]
    built = stored_table(spark, f"{table.rstrip('/')}/candles", STORED_CANDLES)
    return (built.groupBy(*C.KEY).agg(F.max_by(F.struct(*rest), "batch").alias("_c"))
            .select(*C.KEY, *[F.col("_c")[c].alias(c) for c in rest]).select(*CANDLE_COLUMNS))
