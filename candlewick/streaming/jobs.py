"""The long-running jobs: ingestion, candles, signals and the full chain.

Each ``start_*`` function builds the streaming plan, starts it and returns
the :class:`~pyspark.sql.streaming.StreamingQuery`.  Sources are topics
(:func:`candlewick.sources.read_topic`) or a folder of trade files; sinks
are Parquet folders, written exactly once through the checkpoint.  The
deployed cadence is a 60-second trigger, which is also how often offsets
and state are checkpointed; ``trigger={"availableNow": True}`` drains what
is there and stops, for replays and tests.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import CANDLE_WIDTH, CHECKPOINT_INTERVAL, LOOKBACK, WATERMARK_DELAY, use_utc
from candlewick.operators import candles as C
from candlewick.operators import indicators as I
from candlewick.operators import rules as R
from candlewick.operators import symbols as S
from candlewick.operators import trades as T
from candlewick.operators.carried import carry
from candlewick.schemas import MESSAGE, SIGNAL_COLUMNS, TRADE
from candlewick.sources.topics import as_messages, limited, read_topic
from candlewick.streaming.frames import FRAME_BUCKETS, frames_left, saved_frames, stream_frames

JOINED = "published_after timestamp"
LEAST_STATE_PARTITIONS = 24  # so that a job first started on few cores can still use more later
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_partitions(spark: SparkSession) -> int:
    """Over how many partitions a new job spreads its state: two for each core, and no more than a shuffle has.

    Every micro-batch opens and commits the state of all partitions, with or
    without rows for them.  The session's shuffle partitions are chosen for whole
    tables, while a micro-batch is only a part of one.
    """
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(usual, max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))


def _start(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None, name: str | None = None,
           fmt: str = "parquet", options: dict | None = None, partitions: int | None = None):
    """Start a job.  ``partitions`` are those of its state, fixed for the life of a checkpoint."""
    if fmt == "kafka":  # the sink is a topic's name
        df = df.select("key", "value")
        options = {**(options or {}), "topic": sink}
    writer = (df.writeStream.format(fmt).outputMode("append").options(**(options or {}))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger is None:
        writer = writer.trigger(processingTime=CHECKPOINT_INTERVAL)
    else:
        writer = writer.trigger(**trigger)
    conf = df.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(partitions or usual))
    try:  # a query keeps the settings it starts with
        return writer.start() if fmt == "kafka" else writer.start(sink)
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)


def _prepare(spark: SparkSession, stateful_frames: bool = False) -> None:
    use_utc(spark)
    if stateful_frames:
        # The per-symbol frame processor keeps its state in RocksDB.
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
        # Counting the stored rows would look up each key again when it is written or removed.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def watermarked_candles(trades: DataFrame, width: str = CANDLE_WIDTH, delay: str = WATERMARK_DELAY,
                        order_by=("seq",), copy_keys: list[str] | None = None,
                        partitions: Sequence[int] | None = None) -> DataFrame:
    """Candles of a trade stream, each window emitted once when it closes.

    The watermark is the latest event time seen in earlier micro-batches
    minus ``delay``; a trade whose window already ended at or before it is
    dropped (Spark reports how many as ``numRowsDroppedByWatermark``).
    ``copy_keys`` names columns that identify copies of one message: copies
    are removed per window, so that their state ends when the window closes,
    and the removal drops late trades by the same window-end rule.
    ``partitions`` lists the topic's partitions: each then has a watermark of
    its own and the lowest counts, so a partition that is read behind the
    others loses no trade.  Until all have had one, nothing is late.
    """
    usable = trades.filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    parts = [usable] if partitions is None else [usable.filter(F.col("topic_partition") == p) for p in partitions]
    marked = reduce(DataFrame.union, [part.withWatermark("event_time", delay) for part in parts])
    timed = marked.withColumn("_w", F.window("event_time", width))
    if copy_keys:
        timed = timed.dropDuplicates([*copy_keys, "_w"])
    return C.aggregate_windows(timed, "_w", list(order_by))


def trade_candle_stream(spark: SparkSession, source: str, *, fmt: str = "parquet",
                        width: str = CANDLE_WIDTH, delay: str = WATERMARK_DELAY,
                        on_error: str = T.LENIENT, options: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        partitions: Sequence[int] | None = None) -> DataFrame:
    """Candle stream over the trade topic, read from its earliest offset.
    Arrival order within a window is the topic order (partition, offset).
    For ``partitions`` see :func:`watermarked_candles`."""
    _prepare(spark)
    if partitions is not None:  # Spark's default; the job depends on it
        spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    messages = read_topic(spark, source, fmt=fmt, stream=True, starting="earliest",
                          options=options, max_files_per_trigger=max_files_per_trigger)
    trades = T.decode_trades(messages, on_error, dedupe=False)
    return watermarked_candles(trades, width, delay, ("topic_partition", "offset"),
                               copy_keys=["topic_partition", "offset"], partitions=partitions)


def start_candle_job(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                     fmt: str = "parquet", width: str = CANDLE_WIDTH, delay: str = WATERMARK_DELAY,
                     on_error: str = T.LENIENT, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None, options: dict | None = None,
                     sink_fmt: str = "parquet", sink_options: dict | None = None,
                     partitions: Sequence[int] | None = None):
    """The candle job: trade topic in, candle messages (the candle's columns
    plus ``key`` and ``value``) appended to ``sink``.  With ``sink_fmt='kafka'``
    the sink is a Kafka topic, which takes key and value at least once.
    ``partitions`` gives each of these topic partitions its own watermark, for
    topics whose partitions are read at different speeds."""
    candles = trade_candle_stream(spark, source, fmt=fmt, width=width, delay=delay, on_error=on_error,
                                  options=options, max_files_per_trigger=max_files_per_trigger, partitions=partitions)
    return _start(as_messages(C.encode_candles(candles, keep_candle=True)), sink, checkpoint, trigger, "candles",
                  sink_fmt, sink_options, state_partitions(spark))


def signals_of_candle_stream(candles: DataFrame, lookback: int = LOOKBACK, now=None, report: bool = False,
                             before: DataFrame | None = None, buckets: int = FRAME_BUCKETS) -> DataFrame:
    """Signals of a candle stream: stateful trailing frames, then the same
    indicator and rule projections as batch jobs.  ``report`` adds the text
    block of :func:`candlewick.operators.rules.report`.  ``before`` holds
    frames to start with, see :func:`candlewick.streaming.frames.stream_frames`."""
    frames = stream_frames(C.usable_candles(candles), lookback, buckets, before, summaries=True)
    scored = I.with_indicators(frames, lookback)
    if not report:
        return R.signals(scored, lookback, now).select(*SIGNAL_COLUMNS)
    candle = ("open_price", "high_price", "low_price", "close_price", "volume")
    return R.report(R.signals(scored, lookback, now, keep=candle), keep=tuple(SIGNAL_COLUMNS[2:]))


def candle_topic_signals(spark: SparkSession, source: str, *, fmt: str = "parquet",
                         lookback: int = LOOKBACK, starting: str = "earliest", now=None,
                         options: dict | None = None, max_files_per_trigger: int | None = None,
                         published_after=None, report: bool = False, before: DataFrame | None = None,
                         buckets: int = FRAME_BUCKETS) -> DataFrame:
    """Signal stream over the candle topic.  Corrupt or incomplete messages
    are dropped; replays are skipped by the frame state.

    ``published_after`` keeps only messages logged after that time, which is
    how a job joining a folder topic "at the latest offset" skips what was
    there before it started (Kafka does this with ``starting='latest'``).
    """
    _prepare(spark, stateful_frames=True)
    messages = read_topic(spark, source, fmt=fmt, stream=True, starting=starting,
                          options=options, max_files_per_trigger=max_files_per_trigger)
    if published_after is not None:
        messages = messages.filter(F.col("log_time") > F.lit(published_after))
    parsed = C.parse_candles(messages, barrier=True)
    valid = parsed.filter(F.col("status") == "ok")
    return signals_of_candle_stream(valid, lookback, now, report, before, buckets)


def start_signal_job(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                     fmt: str = "parquet", lookback: int = LOOKBACK, starting: str = "earliest",
                     trigger: dict | None = None, max_files_per_trigger: int | None = None,
                     options: dict | None = None, now=None, report: bool = False,
                     history: DataFrame | None = None, before: DataFrame | None = None, buckets: int = FRAME_BUCKETS,
                     partitions: int | None = None):
    """The signal job: candle topic in, one signal row per candle taken.

    A new job scores at once when it gets ``history``, the candles of the topic so
    far, or ``before``, frames to start with
    (:func:`candlewick.streaming.frames.stream_frames`).  Neither gives rows or is
    needed for a restart.

    ``starting='latest'`` joins the topic where it ends at the first start.
    After that the checkpoint decides, so a restarted job also scores what was
    published while it was down.  ``report`` adds the printed text block.
    A new job spreads its state over ``partitions``, or :func:`state_partitions`.
    """
    published_after = None
    if starting == "latest" and fmt != "kafka":
        published_after = joined_after(spark, source, checkpoint)
    if history is not None:
        before = frames_left(carry(C.usable_candles(history), lookback=lookback))
    signals = candle_topic_signals(spark, source, fmt=fmt, lookback=lookback, starting=starting,
                                   options=options, max_files_per_trigger=max_files_per_trigger,
                                   published_after=published_after, now=now, report=report, before=before,
                                   buckets=buckets)
    return _start(signals, sink, checkpoint, trigger, "signals", partitions=partitions or state_partitions(spark))


def move_signal_job(spark: SparkSession, source: str, sink: str, stopped: str, checkpoint: str, *, partitions: int,
                    buckets: int = FRAME_BUCKETS, **job):
    """Go on with a stopped signal job under a new checkpoint, with its state spread over ``partitions``.

    The number of state partitions is fixed for the life of a checkpoint.  The new
    job takes each symbol's frame from the ``stopped`` job's checkpoint and starts
    reading the topic folder where that one ended, so no symbol warms up again.
    ``buckets`` state keys are shared out among the partitions and should be more
    than these.  Other arguments are those of :func:`start_signal_job`, which also
    restarts the moved job, with ``starting="latest"``.
    """
    _keep_join(spark, checkpoint, read_until(spark, source, stopped))
    return start_signal_job(spark, source, sink, checkpoint, starting="latest", before=saved_frames(spark, stopped),
                            buckets=buckets, partitions=partitions, **job)


def read_until(spark: SparkSession, source: str, checkpoint: str):
    """The time after which a stopped job has not read all messages of a topic folder.

    Its checkpoint lists the files it took.  Messages logged at the very last
    moment may be in files it did not see, so the time lies just before: the
    frames skip the candles that come again.
    """
    path = F.regexp_replace(F.get_json_object("value", "$.path"), "^file:/+", "/")
    taken = spark.read.text(f"{checkpoint.rstrip('/')}/sources/0").select(path.alias("path")).where("path is not null")
    here = F.regexp_replace("_metadata.file_path", "^file:/+", "/").alias("path")
    logged = spark.read.schema(MESSAGE).parquet(source).select("log_time", here).join(taken.distinct(), "path", "left_semi")
    return logged.agg(F.max("log_time") - F.expr("interval 1 microsecond")).first()[0]


def start_report_job(spark: SparkSession, signals: str, sink: str, checkpoint: str, *,
                     trigger: dict | None = None):
    """Append the reports of a signal table, as ``start_signal_job(report=True)``
    writes it, to text files."""
    reports = spark.readStream.schema("report string").parquet(signals)
    return _start(reports, sink, checkpoint, trigger, "reports", "text")


def joined_after(spark: SparkSession, source: str, checkpoint: str):
    """The ``log_time`` after which a job that joined a folder topic at its end
    reads.  It is found at the job's first start and kept beside its checkpoint."""
    kept = f"{checkpoint.rstrip('/')}-joined"
    try:
        return spark.read.schema(JOINED).parquet(kept).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    after = latest_published(spark, source)
    _keep_join(spark, checkpoint, after)
    return after


def _keep_join(spark: SparkSession, checkpoint: str, after) -> None:
    spark.createDataFrame([(after,)], JOINED).write.parquet(f"{checkpoint.rstrip('/')}-joined")


def latest_published(spark: SparkSession, source: str):
    """Newest ``log_time`` already in a folder topic (None when empty): the
    point a job joining "at the latest offset" starts after."""
    from candlewick import schemas
    try:
        row = spark.read.schema(schemas.MESSAGE).parquet(source).agg(F.max("log_time")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row[0]


def trade_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trades (``trade_ticks`` rows) arriving as files in a folder, in ``seq`` order."""
    return limited(spark.readStream.schema(TRADE), max_files_per_trigger).parquet(source)


def start_pipeline(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                   width: str = CANDLE_WIDTH, delay: str = WATERMARK_DELAY, lookback: int = LOOKBACK,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None, now=None):
    """Trades to candles to signals as one continuous query: watermarked
    window aggregation, then stateful per-symbol frames and the rules."""
    _prepare(spark, stateful_frames=True)
    trades = T.with_event_time(trade_file_stream(spark, source, max_files_per_trigger))
    candles = watermarked_candles(trades, width, delay, ("seq",))
    return _start(signals_of_candle_stream(candles, lookback, now), sink, checkpoint, trigger, "pipeline",
                  partitions=state_partitions(spark))


def start_ingest_job(spark: SparkSession, source: str, universe: DataFrame, sink: str, checkpoint: str, *,
                     mode: str = S.STOCK, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None, sink_fmt: str = "parquet",
                     sink_options: dict | None = None):
    """The ingestion job: trades of the chosen preset, stamped with the
    micro-batch's processing time and published as JSON keyed by symbol, to a
    topic folder or (``sink_fmt='kafka'``) a Kafka topic.
    The mode is checked before anything starts."""
    S.check_mode(mode)
    _prepare(spark)
    trades = trade_file_stream(spark, source, max_files_per_trigger)
    chosen = S.select_symbols(trades, universe=universe, mode=mode)
    stamped = T.stamp_ingestion(T.normalize_trades(chosen, keep=("seq",)))
    messages = T.encode_trades(stamped).select("seq", "key", "value")
    return _start(as_messages(messages), sink, checkpoint, trigger, "ingest", sink_fmt, sink_options)
