"""Topics with partitions and gapless offsets, kept as folders that jobs read like a broker's.

Each append is one folder of messages, numbered on from the append before.  The
next offset of every partition is stored with it, so an append that is repeated
after a failure gives its messages the same offsets again.

All messages of a key share a partition, which may hold a large share of them.
They are numbered in ranges of messages: each range is counted first and then
numbered on its own, so no task sorts a whole partition.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.config import CHECKPOINT_INTERVAL, use_utc
from candlewick.operators import trades as T
from candlewick.operators.ranges import with_ranges
from candlewick.sources.tables import stored_table, write_table
from candlewick.streaming.jobs import trade_file_stream

PARTITIONS = 2
RANGE = 100_000  # messages in a range
LOG = "seq bigint, topic_partition int, offset bigint, key string, value string, log_time timestamp"
NEXT = "topic_partition int, next bigint"


def append_messages(messages: DataFrame, topic: str, batch: int, partitions: int = PARTITIONS) -> None:
    """Append keyed messages to a topic folder in ``seq`` order.

    ``messages`` has a unique, rising ``seq`` beside ``key`` and ``value``.
    Appends are numbered from 0 without gaps; the same number again replaces that
    append.
    """
    spark, topic = messages.sparkSession, topic.rstrip("/")
    ranged, _ = with_ranges(messages, "seq", RANGE)
    dealt = ranged.withColumn("topic_partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    before = stored_table(spark, f"{topic}-offsets/append={batch - 1}", NEXT)
    counts = dealt.groupBy("topic_partition", "_range").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("topic_partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .join(before, "topic_partition", "left")
              .select("topic_partition", "_range", (F.coalesce("next", F.lit(0)) + F.col("_earlier")).alias("_start"), "_n"))
    place = F.row_number().over(Window.partitionBy("topic_partition", "_range").orderBy("seq")) - 1
    numbered = dealt.join(starts, ["topic_partition", "_range"]).withColumn("offset", F.col("_start") + place)
    write_table(numbered.select("seq", "topic_partition", "offset", "key", "value",
                                F.current_timestamp().alias("log_time")), f"{topic}/append={batch}")
    ends = starts.select("topic_partition", (F.col("_start") + F.col("_n")).alias("next")).union(before)
    write_table(ends.groupBy("topic_partition").agg(F.max("next").alias("next")), f"{topic}-offsets/append={batch}")


def read_log(spark: SparkSession, topic: str) -> DataFrame:
    """All messages of a topic folder with their ``seq``."""
    return stored_table(spark, topic, LOG)


def _publish(trades: DataFrame, batch: int, topic: str, partitions: int) -> None:
    stamped = T.stamp_ingestion(T.normalize_trades(trades, keep=("seq",)))
    append_messages(T.encode_trades(stamped), topic, batch, partitions)


def start_trade_log(spark: SparkSession, source: str, topic: str, checkpoint: str, *, partitions: int = PARTITIONS,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Publish trades that arrive as files in ``seq`` order, one message each, to a topic folder.

    The number of partitions must stay the same for the life of the topic.
    """
    use_utc(spark)
    return (trade_file_stream(spark, source, max_files_per_trigger).writeStream.queryName("trade-log")
            .option("checkpointLocation", checkpoint).foreachBatch(partial(_publish, topic=topic, partitions=partitions))
            .trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL})).start())
