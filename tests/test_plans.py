"""Plan shapes: shuffles, pushdown and pruning that the queries rely on at scale."""

from candlewick.operators import candles as C
from candlewick.operators import trades as T
from candlewick.plans import batch as B


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_trades_to_signals_frames_in_ranges_without_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(B.trades_to_signals(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Candles are made for the frames and for the context carried between ranges; both shuffle by range,
    # and only one row per symbol and range is shuffled by symbol.
    assert plan.count("Exchange hashpartitioning(symbol") == 5
    assert plan.count("_range") > 0 and plan.count("SinglePartition") == 0
    assert "SortAggregate" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_candle_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(B.ohlcv_10s(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "exchange" not in read and "ingestion_time" not in read
    assert "seq" in read and "timestamp" in read


def test_preset_is_a_semi_join_on_the_universe(spark, sf001):
    plan = _plan(B.select_symbols(spark, sf001, "stock"))
    assert "LeftSemi" in plan and "PushedFilters: [IsNotNull(in_preset)" in plan


def test_event_order_candles_stay_hash_aggregates(spark, sf001):
    plan = _plan(B.ohlcv_event_order(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_json_parse_appears_once_per_message(spark, sf001):
    # A filter copied below the parse would show a second parse in the plan.
    for query in (B.decode_trade_feed, B.candle_aggregation, B.decode_candle_feed,
                  B.candle_feed_rejects, B.trade_feed_rejects):
        text = _optimized(query(spark, sf001))
        assert text.count("parseJson(concat([, value") == 1, query.__name__


def test_merge_builds_candles_once(spark, sf001):
    assert _plan(B.candle_backfill_merge(spark, sf001)).count("trade_ticks.parquet") == 1


def test_filters_on_streamed_messages_do_not_parse_them_again(spark):
    messages = spark.range(1).selectExpr("current_timestamp() log_time", "0 topic_partition", "id offset",
                                         "string(id) key", "string(id) value")
    trades = T.decode_trades(messages, dedupe=False).filter("symbol is not null and event_time is not null")
    candles = C.parse_candles(messages, barrier=True).filter("status = 'ok'")
    for df in (trades, candles, T.trade_rejects(messages)):
        filters = [line for line in _optimized(df).splitlines() if "Filter " in line]
        assert filters and not any("variant_get" in line or "regexp" in line for line in filters)
