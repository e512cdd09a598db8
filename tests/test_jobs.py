import os
import tempfile

from candlewick.plans import batch as B


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_job_reads_the_topic_the_one_before_wrote(spark, tmp_path):
    """Every published trade reaches its candle, and late trades are counted per symbol."""
    import datetime as dt

    from candlewick.operators import trades as T
    from candlewick.sources.topics import write_topic
    from candlewick.streaming import audit
    from candlewick.streaming import jobs as live

    def trade(seq, symbol, second):  # made-up trades
        at = dt.datetime(2024, 3, 4, 15) + dt.timedelta(seconds=second)
        return seq, symbol, 1.0 + seq, 1.0, "V", at.isoformat(), at.isoformat()

    topic, out, ckpt = (str(tmp_path / name) for name in ("raw", "candles", "ckpt"))
    columns = ["seq", *T.TRADE_FIELDS]
    types = "seq long, symbol string, price double, size double, exchange string, timestamp string, ingestion_time string"
    parts = [[trade(1, "A", 1), trade(2, "B", 2), trade(3, "A", 3)], [trade(4, "A", 40)], [trade(5, "A", 80)],
             [trade(6, "B", 4), trade(7, "B", 5), trade(8, "A", 120)]]
    query = None
    for part in parts:  # one micro-batch each
        rows = spark.createDataFrame(part, types)
        write_topic(T.encode_trades(rows.select(columns)), topic)
        query = live.start_candle_job(spark, topic, out, ckpt, trigger={"availableNow": True})
        query.awaitTermination()
    candles = spark.read.parquet(out)
    first = candles.where("symbol = 'A'").orderBy("window_start").first()
    assert (first.trade_count, first.open_price, first.close_price) == (2, 2.0, 4.0)
    assert live.latest_published(spark, out) is not None and live.latest_published(spark, out + "-none") is None
    messages = T.decode_trades(spark.read.parquet(topic))
    dropped = audit.dropped_per_symbol(messages, candles, audit.last_watermark(query.lastProgress))
    assert [tuple(r) for r in dropped.collect()] == [("B", 2)]


def test_volume_does_not_depend_on_partitioning(spark, sf001):
    from candlewick.operators import candles as C
    from candlewick.operators import trades as T
    from candlewick.sources.tables import read_table

    trades = T.with_event_time(read_table(spark, sf001, "trade_ticks"))
    one, seven = (C.ohlcv(trades.repartition(n), "1 hour") for n in (1, 7))
    assert one.exceptAll(seven).count() == 0 and seven.exceptAll(one).count() == 0


def test_late_trades_do_not_depend_on_the_ranges(spark, sf001):
    from candlewick.operators import lateness as L
    from candlewick.operators import trades as T
    from candlewick.sources.tables import read_table

    trades = T.with_event_time(read_table(spark, sf001, "trade_ticks"))
    assert _rows(L.late_trades(trades, range_size=1000)) == _rows(L.late_trades(trades))


def test_signal_job_joins_at_the_end_once_and_reports(spark, tmp_path):
    """Candles published while the job is down are scored after its restart."""
    import datetime as dt

    from candlewick.operators import candles as C
    from candlewick.operators import rules as R
    from candlewick.schemas import CANDLE, SIGNAL_COLUMNS
    from candlewick.sources.topics import write_topic
    from candlewick.streaming import jobs as live

    def candle(n):  # made-up candles
        start = dt.datetime(2024, 3, 4, 15) + dt.timedelta(seconds=10 * n)
        price = 100.0 + n * (-1) ** n
        return "A", start, start + dt.timedelta(seconds=10), price - 0.5, price + 1, price - 1, price, 5.0 + n, 3

    topic, table, texts = (str(tmp_path / name) for name in ("candles", "signals", "reports"))
    for numbers in (range(3), range(3, 9), range(9, 16)):
        made = spark.createDataFrame([candle(n) for n in numbers], CANDLE)
        write_topic(C.encode_candles(made, keep_candle=True), topic)
        live.start_signal_job(spark, topic, table, table + "-ckpt", starting="latest", report=True,
                              trigger={"availableNow": True}).awaitTermination()
        live.start_report_job(spark, table, texts, texts + "-ckpt", trigger={"availableNow": True}).awaitTermination()
    scored = spark.createDataFrame([candle(n) for n in range(3, 16)], CANDLE)
    columns = [c for c in SIGNAL_COLUMNS if c != "timestamp"]
    got = spark.read.parquet(table)
    assert _rows(got.select(columns)) == _rows(B.signals_from_candles(scored).select(columns))
    want = R.report(got.drop("report").join(scored, ["symbol", "window_start"]))
    assert _rows(got.select("window_start", "report")) == _rows(want.select("window_start", "report"))
    lines = [r.value for r in spark.read.text(texts).collect()]
    assert sorted(lines) == sorted(line for r in got.collect() for line in r.report.split("\n"))


def test_workers_get_the_package_from_the_session(tmp_path):
    """A program in another folder, whose Python workers do not find the package by themselves."""
    import subprocess
    import sys

    import candlewick

    program = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(candlewick.__file__))!r})
from pyspark.sql import SparkSession
from candlewick.config import ship_package, local_path
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
ship_package(spark)
def used(batches):
    import candlewick.config
    for batch in batches:
        yield batch
assert spark.range(3).mapInArrow(used, "id long").count() == 3
print("shipped")
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "shipped" in done.stdout, done.stderr[-2000:]
