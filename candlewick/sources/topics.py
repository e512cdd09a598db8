"""Message topics: ``key``/``value`` records with their partition and offset.

A topic is either a Kafka topic or a folder of Parquet files holding the same
columns as a Kafka capture (``topic_partition``, ``offset``, ``key``,
``value``, ``log_time``).  Both read and write through the same functions, so
jobs run unchanged against a broker or against files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from candlewick import schemas

BYTES_PER_TRIGGER = 4 << 30


def read_topic(spark: SparkSession, source: str, *, fmt: str = "parquet", stream: bool = False,
               starting: str = "earliest", options: dict | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of a topic as rows of :data:`schemas.MESSAGE`.

    ``fmt='parquet'``: ``source`` is a folder of message files.  A stream
    reads the files already there, then new ones as they land.

    ``fmt='kafka'``: ``source`` is the topic name; ``options`` carries at
    least ``kafka.bootstrap.servers``.  ``starting`` is ``earliest`` (the
    candle job) or ``latest`` (the deployed signal job).  Needs the Kafka
    connector on the classpath.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").option("subscribe", source)
        reader = reader.option("startingOffsets", starting)
        if not stream:
            reader = reader.option("endingOffsets", "latest")
        for k, v in options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("log_time"),
        )
    if stream:
        reader = limited(spark.readStream.schema(schemas.MESSAGE), max_files_per_trigger)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.parquet(source)
    return spark.read.schema(schemas.MESSAGE).parquet(source)


def limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Bound what a file stream takes per micro-batch, so that a job joining a long topic starts with a part of it."""
    if max_files:
        return reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))


def as_messages(rows: DataFrame) -> DataFrame:
    """Give messages for a topic folder what a broker would: a partition, an offset and a log time.

    Readers tell copies of a message by partition and offset, and order trades
    by them.  The offset is ``seq`` where the rows have one; other messages,
    such as candles, are told apart by their content.  Columns that are
    already there stay.
    """
    offset = F.col("seq") if "seq" in rows.columns else F.xxhash64("value").bitwiseAND(F.lit((1 << 63) - 1))
    made = {"topic_partition": F.lit(0), "offset": offset, "log_time": F.current_timestamp()}
    return rows.withColumns({name: c for name, c in made.items() if name not in rows.columns})


def write_topic(messages: DataFrame, target: str, *, fmt: str = "parquet", mode: str = "append",
                options: dict | None = None, order_by: list[str] | None = None) -> None:
    """Publish ``key``/``value`` rows (extra columns are kept in files).

    ``order_by`` sorts the messages first, so that readers of the files see,
    for example, each symbol's trades in ``seq`` order.  The sort is a range
    partitioning, which splits a hot key over many tasks instead of one.
    """
    if order_by:
        messages = messages.orderBy(*order_by)
    if fmt == "kafka":
        writer = messages.select("key", "value").write.format("kafka").option("topic", target)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    as_messages(messages).write.mode(mode).parquet(target)
