"""Properties of candles and signals over generated input.

Candle series are generated for a few symbols with gaps in time, flat runs,
zero closes and repeated values, which are where summation order, the
no-loss RSI rule and the null momentum matter.  Trades are generated with
null and NaN prices, null sizes, shared timestamps and arrival orders that
disagree with event time.  Candle and trade messages are generated with
quoted, null, NaN, missing and wrongly typed fields, replays and copies,
and text around or after the object.  Results must equal plain Python models
and must not depend on how the input is partitioned.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from candlewick.operators import trades as T
from candlewick.plans import batch as B
from candlewick.schemas import SIGNAL_COLUMNS

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
SCHEMA = ("symbol string, window_start timestamp, window_end timestamp, open_price double, "
          "high_price double, low_price double, close_price double, volume double, trade_count long")

prices = st.one_of(st.sampled_from([0.0, 0.1, 100.0, 100.0, 100.5, 101.0]),
                   st.integers(0, 2000).map(lambda i: i / 8))
steps = st.tuples(prices, st.sampled_from([1.0, 1.0, 3.0, 250.0]), st.integers(1, 40))
series = st.lists(steps, min_size=1, max_size=24)
universes = st.dictionaries(st.sampled_from(["AAA", "BBB/USD", "c"]), series, min_size=1, max_size=3)

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def _candles(universe):
    rows = []
    for symbol, steps_ in universe.items():
        slot = 0
        for close, volume, gap in steps_:
            slot += gap
            start = BASE + dt.timedelta(seconds=10 * slot)
            rows.append({"symbol": symbol, "window_start": start,
                         "window_end": start + dt.timedelta(seconds=10), "open_price": close,
                         "high_price": close + 0.5, "low_price": max(close - 0.5, 0.0),
                         "close_price": close, "volume": volume, "trade_count": 1})
    return rows


def _frame(spark, rows):
    names = ["symbol", "window_start", "window_end", "open_price", "high_price", "low_price",
             "close_price", "volume", "trade_count"]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMA)


@SETTINGS
@given(universe=universes, parts=st.integers(1, 7))
def test_signals_do_not_depend_on_partitioning(spark, universe, parts):
    rows = _candles(universe)
    cols = [c for c in SIGNAL_COLUMNS if c != "timestamp"]
    one = B.signals_from_candles(_frame(spark, rows).coalesce(1)).select(*cols)
    many = B.signals_from_candles(_frame(spark, rows).repartition(parts)).select(*cols)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


trade_prices = st.one_of(st.none(), st.just(float("nan")), st.integers(1, 400).map(lambda i: i / 4))
trade_sizes = st.one_of(st.none(), st.integers(1, 50).map(float))
trade_rows = st.lists(st.tuples(st.sampled_from(["AAA", "BBB/USD"]), st.integers(0, 45_000),
                                trade_prices, trade_sizes), min_size=1, max_size=40)
TRADE_SCHEMA = "seq long, symbol string, price double, size double, timestamp string"


def _trade_frame(spark, trades):
    rows = []
    for seq, (symbol, ms, price, size) in enumerate(trades):
        text = (BASE + dt.timedelta(milliseconds=ms)).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        rows.append((seq, symbol, price, size, text))
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def _nan_max(xs):
    return float("nan") if any(x != x for x in xs) else max(xs)


def _nan_min(xs):
    numbers = [x for x in xs if x == x]
    return min(numbers) if numbers else float("nan")


def _same(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and
                                             (x == y or (x != x and y != y)))
               for x, y in zip(a, b))


# Candle message parts, made up for the test: valid values next to quoted,
# null, NaN, missing and wrongly typed ones, and texts around the object.
MISSING = object()
field_values = {
    "symbol": st.sampled_from(["AAA", "AAA", "b/USD", 5, None, MISSING]),
    "window_start": st.sampled_from(["2024-03-01T10:00:00", "2024-03-01T10:00:10",
                                     "2024-03-01T10:00:00.5", "2024-03-01 10:00:00",
                                     "2024-02-30T10:00:00", None, MISSING]),
    "window_end": st.sampled_from(["2024-03-01T10:00:10", "2024-03-01T10:00:20.250", 17, MISSING]),
    "price": st.sampled_from([1.5, 2, 0, "1.5", None, float("nan"), True, MISSING]),
    "trade_count": st.sampled_from([3, 3.0, "3", None, 2**70, MISSING]),
}
wrappers = st.sampled_from(["{}", " \n{} \t", "{} junk", "[{}]", "{}{}", "{}]", "trunc", "none"])


@st.composite
def candle_messages(draw):
    fields = {name: draw(strategy) for name, strategy in field_values.items()}
    body = {"symbol": fields["symbol"], "window_start": fields["window_start"],
            "window_end": fields["window_end"]}
    for name in ("open_price", "high_price", "low_price", "close_price", "volume"):
        body[name] = fields["price"] if draw(st.booleans()) else 2.5
    body["trade_count"] = fields["trade_count"]
    if draw(st.booleans()):
        body["extra"] = [1, {"x": None}]
    text = json.dumps({k: v for k, v in body.items() if v is not MISSING})
    wrapper = draw(wrappers)
    if wrapper == "none":
        return None
    if wrapper == "trunc":
        return text[: len(text) // 2]
    return wrapper.replace("{}", text)


# Trade message parts, made up for the test.
trade_field_values = {
    "symbol": st.sampled_from(["AAA", "b/USD", 7, None, MISSING]),
    "price": st.sampled_from([1.25, 3, " 2.5 ", "2.5x", "", None, float("nan"), False, MISSING]),
    "size": st.sampled_from([100, 0.5, "1e2", [1], None, MISSING]),
    "exchange": st.sampled_from(["Q", "", 1, MISSING]),
    "timestamp": st.sampled_from(["2024-03-01T10:00:01.123456+00:00", "2024-03-01T10:00:01",
                                  "2024-03-01 10:00:09.9999", "01/03/2024", None, MISSING]),
    "ingestion_time": st.sampled_from(["2024-03-01T10:00:02", None, MISSING]),
}


@st.composite
def trade_messages(draw):
    body = {name: draw(strategy) for name, strategy in trade_field_values.items()}
    text = json.dumps({k: v for k, v in body.items() if v is not MISSING})
    wrapper = draw(wrappers)
    if wrapper == "none":
        return None
    if wrapper == "trunc":
        return text[: len(text) // 2]
    return wrapper.replace("{}", text)
