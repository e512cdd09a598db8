"""Ranges of rows in the order of a number with gaps, on numbers made up for the test."""

from pyspark.sql import functions as F

from candlewick.operators import lateness as L
from candlewick.operators.ranges import with_ranges


def test_ranges_hold_equally_many_rows_whatever_the_gaps(spark):
    # Numbers made from the time, as exchanges give them, with one far from all others.
    rows = spark.range(5000).select((F.col("id") * 260_000_000 + (1 << 57)).alias("seq")).union(spark.range(1))
    ranged, count = with_ranges(rows, "seq", 500)
    found = ranged.groupBy("_range").agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high"))
    found = found.orderBy("low").collect()
    assert len(found) == count and 10 <= count <= 12 and max(r.n for r in found) <= 650
    assert [r._range for r in found] == sorted(r._range for r in found)
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_one_task_never_orders_a_history_with_gaps(spark):
    """The pass over all ranges has a row for each range, not for each trade."""
    trades = spark.range(4000).select((F.col("id") * 260_000_000).alias("seq"), F.lit("A").alias("symbol"),
                                      F.timestamp_seconds(F.col("id") - 60 * (F.col("id") % 100 == 99).cast("int")).alias("event_time"))
    late = L.late_trades(trades, range_size=1000)
    assert late.count() == 40  # every hundredth is a minute late
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_range" in plan and ", 4), REPARTITION_BY_NUM" in plan
