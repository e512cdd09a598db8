"""Topics with gapless offsets, on trades made up for the test."""

import pytest
from pyspark.sql import functions as F

from candlewick.config import scratch_path
from candlewick.operators import trades as T
from candlewick.schemas import TRADE
from candlewick.sources.topics import read_topic
from candlewick.streaming import topiclog

DRAIN = {"availableNow": True}


def _trades(spark, low, high):
    """Half of the trades are of one symbol; seq has gaps."""
    return spark.createDataFrame(
        [(3 * k, "HOT" if k % 2 else f"S{k % 7}", None if k == 5 else 1.5, 2.0, "X", "2024-03-04T15:00:00", "t")
         for k in range(low, high)], "seq long, symbol string, price double, size double, exchange string, "
        "timestamp string, ingestion_time string").select(TRADE.fieldNames())


def _check(log, count, partitions):
    seen = {}
    assert len(log) == count
    for r in sorted(log):
        assert 0 <= r.topic_partition < partitions
        assert r.offset == sum(p == r.topic_partition for p in seen.values())
        seen[r.seq] = r.topic_partition
    assert len({(r.key, r.topic_partition) for r in log}) == len({r.key for r in log})


@pytest.mark.parametrize("partitions", [1, 3])
def test_offsets_go_on_over_appends_and_restarts(spark, monkeypatch, partitions):
    monkeypatch.setattr(topiclog, "RANGE", 50)
    source, topic, checkpoint = (scratch_path(spark, f"log-{name}") for name in ("trades", "topic", "checkpoint"))
    for low, high in ((0, 90), (90, 91), (91, 200)):
        _trades(spark, low, high).repartition(2).write.mode("append").parquet(source)
        topiclog.start_trade_log(spark, source, topic, checkpoint, partitions=partitions, trigger=DRAIN).awaitTermination()
    log = topiclog.read_log(spark, topic).drop("log_time").collect()
    _check(log, 200, partitions)
    without_time = F.regexp_replace("value", '"ingestion_time":.*', "")
    topiclog._publish(_trades(spark, 91, 200), 2, topic, partitions)  # again, as after a failure before the commit
    again = topiclog.read_log(spark, topic).drop("log_time").withColumn("value", without_time).collect()
    assert sorted(again) == sorted(spark.createDataFrame(log).withColumn("value", without_time).collect())
    read = T.decode_trades(read_topic(spark, topic))
    assert read.count() == 200 and read.where("price is null").count() == 1
