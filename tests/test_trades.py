import datetime as dt
import json
import os

import pytest
from candlewick.plans import batch as B
from tests.helpers import read_rows, utc

UTC = dt.timezone.utc


def test_unknown_mode_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        B.select_symbols(spark, "/nonexistent", mode="forex")
    with pytest.raises(ValueError):
        B.trade_ingest(spark, "/nonexistent", mode="STOCK")


@pytest.mark.parametrize("mode", ["stock", "crypto"])
def test_select_symbols_preset(spark, sf001, mode):
    universe = read_rows(spark, f"{sf001}/universe.parquet")
    chosen = {u["symbol"] for u in universe if u["in_preset"] and u["asset_class"] == mode}
    want = sorted(r["seq"] for r in read_rows(spark, f"{sf001}/trade_ticks.parquet") if r["symbol"] in chosen)
    assert sorted(r.seq for r in B.select_symbols(spark, sf001, mode).collect()) == want


def test_trade_ingest_messages_round_trip(spark, sf001):
    now = dt.datetime(2024, 3, 11, 12, 0, 0, 123456)
    msgs = {r.seq: r for r in B.trade_ingest(spark, sf001, "stock", now=now).collect()}
    trades = {r["seq"]: r for r in read_rows(spark, f"{sf001}/trade_ticks.parquet")}
    assert set(msgs) == {r.seq for r in B.select_symbols(spark, sf001, "stock").collect()}
    for seq, m in msgs.items():
        body = json.loads(m.value)
        assert list(body) == ["symbol", "timestamp", "price", "size", "exchange", "ingestion_time"]
        t = trades[seq]
        assert m.key == t["symbol"]
        for f in ("symbol", "timestamp", "exchange"):
            assert body[f] == t[f]
        for f in ("price", "size"):
            assert (body[f] is None and t[f] is None) or body[f] == t[f] or (body[f] != body[f] and t[f] != t[f])
        assert body["ingestion_time"] == "2024-03-11T12:00:00.123456"
