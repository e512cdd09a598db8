"""Candles: tumbling-window OHLCV aggregation, the candle wire format, merges."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.config import CANDLE_WIDTH
from candlewick.functions import jsonread as J
from candlewick.functions.timeparse import iso_text
from candlewick.schemas import CANDLE_COLUMNS

KEY = ["symbol", "window_start"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]

# Zone-less ISO time of a candle message, with an optional fraction.
_WIRE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


_UNITS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
          "hour": 3_600_000_000, "day": 86_400_000_000}


def width_micros(width: str) -> int:
    """``'10 seconds'``, ``'1 hour'``... as microseconds."""
    amount, unit = width.split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNITS:
        raise ValueError(f"unsupported width {width!r}")
    return int(amount) * _UNITS[unit]


def _packed(cols: list[Column], types: list[str]) -> Column | None:
    """One decimal(38,0) that orders like the pair ``cols``, when the pair is
    (timestamp or int, bigint); None otherwise.

    A single primitive ordering key keeps ``min_by``/``max_by`` in a hash
    aggregate; a struct key would force a sort-based one.
    """
    if len(cols) != 2 or types[1] != "bigint" or types[0] not in ("timestamp", "int"):
        return None
    dec = "decimal(38,0)"
    first = F.unix_micros(cols[0]) if types[0] == "timestamp" else cols[0].cast("long")
    # Shifted to be non-negative: micros from year 0 (or any int), and any bigint.
    high = (first.cast(dec) + F.lit(Decimal(10**17)).cast(dec)) * F.lit(Decimal(10**20)).cast(dec)
    low = cols[1].cast(dec) + F.lit(Decimal(2**63)).cast(dec)
    return (high + low).cast(dec)


def _order_key(trades: DataFrame, order_by: str | Sequence[str] | Column) -> Column:
    if isinstance(order_by, Column):
        return order_by
    names = [order_by] if isinstance(order_by, str) else list(order_by)
    if len(names) == 1:
        return F.col(names[0])
    types = [dict(trades.dtypes).get(n) for n in names]
    packed = _packed([F.col(n) for n in names], types)
    return packed if packed is not None else F.struct(*[F.col(n) for n in names])


# A sum of doubles is kept as four whole numbers, of steps of 2^32, 1, 2^-32 and 2^-64, and a double for
# what is not finite or beyond 2^62.
SUM_PARTS = ["p32", "p0", "m32", "m64", "rest"]
_STEP = float(1 << 32)


def _exact_parts(value: Column) -> dict[str, Column]:
    """A double cut into whole numbers of each step; nothing is rounded down to 2^-64."""
    whole = F.abs(value) < float(1 << 62)
    v = F.when(whole, value)
    p32 = (v / _STEP).cast("long")
    ones = v - p32 * _STEP
    p0 = ones.cast("long")
    fine = (ones - p0) * _STEP
    m32 = fine.cast("long")
    return dict(zip(SUM_PARTS, (p32, p0, m32, ((fine - m32) * _STEP).cast("long"), F.when(~whole, value))))


def _total(parts: dict[str, Column]) -> Column:
    """The double that summed parts stand for, null without any value."""
    p32, p0, m32, m64, rest = (parts[name] for name in SUM_PARTS)
    finite = (m64 / _STEP / _STEP + m32 / _STEP) + p0 + p32 * _STEP
    return F.coalesce(finite + rest, finite, rest)


def exact_sum(value: Column | str) -> Column:
    """Sum of a double column that is the same for any order and grouping of its rows, whatever their size."""
    value = F.col(value) if isinstance(value, str) else value
    return _total({name: F.sum(part) for name, part in _exact_parts(value).items()})


def _measures(trades: DataFrame, order_by) -> list[Column]:
    key = _order_key(trades, order_by)
    price = F.col("price")
    priced_key = F.when(price.isNotNull(), key)
    return [
        F.min_by(price, priced_key).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, priced_key).alias("close_price"),
        exact_sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def _merge_measures(trades: DataFrame, order_by) -> list[Column]:
    """What wider candles need beside the measures: when the open and close were traded, and the volume's parts."""
    priced_key = F.when(F.col("price").isNotNull(), _order_key(trades, order_by))
    parts = [F.sum(part).alias(name) for name, part in _exact_parts(F.col("size")).items()]
    return [F.min(priced_key).alias("open_at"), F.max(priced_key).alias("close_at"), F.struct(*parts).alias("volume_parts")]


MERGE_COLUMNS = ["open_at", "close_at", "volume_parts"]


def ohlcv(trades: DataFrame, width: str = CANDLE_WIDTH, order_by: str | Sequence[str] | Column = "seq",
          time_col: str = "event_time", mergeable: bool = False) -> DataFrame:
    """Open/high/low/close/volume candles per symbol and tumbling window.

    Windows are ``[start, start + width)``, aligned to the epoch in UTC.
    Open and close are the prices of the first and last trade by
    ``order_by`` (arrival order: ``seq`` or the topic offset) among trades
    whose price is set; high and low ignore null prices, and NaN ranks above
    every number.  Volume sums the quantities; ``trade_count`` counts every
    trade, null prices included.  Trades without an event time are left out.
    ``mergeable`` adds ``MERGE_COLUMNS``, from which :func:`widen` builds wider
    candles.

    The aggregate is split into a partial step before the shuffle on
    ``(symbol, window)`` and a final step after it, so a symbol with a large
    share of the trades is spread over its windows and pre-reduced per task.
    The window is plain integer arithmetic on the event time; trades without
    one fall into a null window that is dropped after the aggregate (a filter
    before it would be copied below the time parsing and evaluate it twice).
    """
    w = width_micros(width)
    micros = F.unix_micros(F.col(time_col))
    start = micros - F.pmod(micros, F.lit(w))
    more = _merge_measures(trades, order_by) if mergeable else []
    return (
        trades.groupBy("symbol", start.alias("_start"))
        .agg(*_measures(trades, order_by), *more, F.max(time_col).alias("_last"))
        .filter(F.col("_last").isNotNull())
        .select(
            "symbol",
            F.timestamp_micros("_start").alias("window_start"),
            F.timestamp_micros(F.col("_start") + F.lit(w)).alias("window_end"),
            *PRICE_COLUMNS, "volume", "trade_count", *(MERGE_COLUMNS if mergeable else []),
        )
    )


def widen(candles: DataFrame, seconds: Sequence[int]) -> DataFrame:
    """Mergeable candles of several widths in seconds, built from narrower mergeable ones.

    Each row has its ``width``.  The rows are those of :func:`ohlcv` over the
    trades themselves: of the narrow candles in a window, the one whose open was
    traded first gives the open, which need not be the earliest one.  Every
    width must be a multiple of the narrow one, which is up to the caller.
    """
    start, wide = F.unix_micros("window_start"), F.col("width") * F.lit(1_000_000).cast("long")
    parts = {name: F.sum(F.col("volume_parts")[name]) for name in SUM_PARTS}
    rows = candles.withColumn("width", F.explode(F.array(*[F.lit(s) for s in dict.fromkeys(seconds)])))
    return (
        rows.groupBy("symbol", "width", (start - F.pmod(start, wide)).alias("_start"))
        .agg(F.min_by("open_price", "open_at").alias("open_price"), F.max("high_price").alias("high_price"),
             F.min("low_price").alias("low_price"), F.max_by("close_price", "close_at").alias("close_price"),
             _total(parts).alias("volume"), F.sum("trade_count").alias("trade_count"),
             F.min("open_at").alias("open_at"), F.max("close_at").alias("close_at"),
             F.struct(*[part.alias(name) for name, part in parts.items()]).alias("volume_parts"))
        .select("symbol", "width", F.timestamp_micros("_start").alias("window_start"),
                F.timestamp_micros(F.col("_start") + wide).alias("window_end"),
                *PRICE_COLUMNS, "volume", "trade_count", *MERGE_COLUMNS)
    )


def aggregate_windows(trades: DataFrame, window_col: str,
                      order_by: str | Sequence[str] | Column = "seq") -> DataFrame:
    """The OHLCV measures of :func:`ohlcv` over trades that already carry
    their window struct (from ``F.window``), grouped by symbol and window.
    Streaming jobs use this after attaching the watermark."""
    return (
        trades.groupBy("symbol", F.col(window_col).alias("_w"))
        .agg(*_measures(trades, order_by))
        .select(
            "symbol",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            *PRICE_COLUMNS, "volume", "trade_count",
        )
    )


def usable_candles(candles: DataFrame) -> DataFrame:
    """Candles a signal can be computed from: prices and volume set and not NaN."""
    cond = F.lit(True)
    for c in PRICE_COLUMNS + ["volume"]:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return candles.filter(cond)


def candle_value() -> Column:
    """The candle's JSON message: compact, fields in wire order, zone-less ISO
    times with a fraction only when present, nulls written as ``null``."""
    body = F.struct(
        F.col("symbol"),
        iso_text("window_start").alias("window_start"),
        iso_text("window_end").alias("window_end"),
        *[F.col(c) for c in PRICE_COLUMNS], F.col("volume"), F.col("trade_count"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_candles(candles: DataFrame, keep_candle: bool = False) -> DataFrame:
    """Candle messages keyed by symbol.  ``keep_candle`` keeps every candle
    column next to ``key`` and ``value``; otherwise only the candle's key."""
    head = CANDLE_COLUMNS if keep_candle else KEY
    return candles.select(*head, F.col("symbol").alias("key"), candle_value().alias("value"))


def _wire_time(name: str) -> Column:
    text = J.json_string(name)
    return F.when(text.rlike(_WIRE_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def _finite_number(name: str) -> Column:
    n = J.json_number(name, allow_nan=False)
    return F.when(~F.isnan(n), n)


def parse_candles(messages: DataFrame, barrier: bool = False) -> DataFrame:
    """Every message with its decoded candle fields and a validity verdict.

    ``status`` is ``ok``, ``malformed`` (not exactly one JSON object) or
    ``incomplete`` (a required field absent, null, quoted, NaN or of the
    wrong kind).  ``trade_count`` is read only when it is a JSON integer.
    Pass ``barrier`` when a filter on ``status`` follows directly.
    """
    parsed = J.with_json_fields(messages, "value", CANDLE_COLUMNS, barrier)
    fields = [
        J.json_string("symbol").alias("symbol"),
        _wire_time("window_start").alias("window_start"),
        _wire_time("window_end").alias("window_end"),
        *[_finite_number(c).alias(c) for c in PRICE_COLUMNS + ["volume"]],
        J.json_integer("trade_count").alias("trade_count"),
    ]
    typed = parsed.select(*messages.columns, F.col("_obj").isNotNull().alias("_is_object"), *fields)
    required = ["symbol", "window_start", "window_end", *PRICE_COLUMNS, "volume"]
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    status = (F.when(~F.col("_is_object"), F.lit("malformed"))
              .when(~complete, F.lit("incomplete")).otherwise(F.lit("ok")))
    judged = typed.withColumn("status", status).drop("_is_object")
    return J.computed_once(judged) if barrier else judged


def decode_candles(messages: DataFrame) -> DataFrame:
    """Typed candles from candle messages: corrupt or incomplete ones dropped,
    replays ignored.

    One row per ``(symbol, window_start)``.  When two valid messages for a
    key differ, the one logged first (``log_time``, then partition, then
    offset) wins.  The choice is an aggregate with a partial step, so even a
    key replayed very many times is reduced before the shuffle.  Invalid
    messages take part with a null ordering key, which the aggregate skips;
    filtering them only afterwards keeps the optimizer from copying the JSON
    parse into a filter below it, so every message is parsed once.
    """
    parsed = parse_candles(messages)
    ok = F.col("status") == "ok"
    body = F.struct(*[F.col(c) for c in CANDLE_COLUMNS if c not in KEY])
    order = F.when(ok, F.struct("log_time", "topic_partition", "offset"))
    keyed = parsed.select(*[F.when(ok, F.col(c)).alias(c) for c in KEY],
                          body.alias("_body"), order.alias("_order"))
    return (keyed.groupBy(*KEY).agg(F.min_by("_body", "_order").alias("_c"))
            .filter(F.col("_c").isNotNull())
            .select(*KEY, *[F.col(f"_c.{c}").alias(c) for c in CANDLE_COLUMNS if c not in KEY])
            .select(*CANDLE_COLUMNS))


def candle_rejects(messages: DataFrame) -> DataFrame:
    """Candle messages the signal job cannot use, one row per distinct message,
    with ``reason`` ``malformed`` or ``incomplete`` and the value unchanged."""
    return (parse_candles(messages, barrier=True).filter(F.col("status") != "ok")
            .select("topic_partition", "offset", "value", F.col("status").alias("reason"))
            .dropDuplicates(["topic_partition", "offset"]))


def merge_candles(target: DataFrame, source: DataFrame, start=None, end=None) -> DataFrame:
    """Upsert ``source`` candles into ``target`` by ``(symbol, window_start)``.

    ``source`` is first limited to windows in ``[start, end)`` when given.
    Keys held by the source take the source row in every column; other
    target rows are kept unchanged.  Applying the same source twice gives
    the same table.  One full outer join, so both sides are computed once.
    """
    if start is not None:
        source = source.filter(F.col("window_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        source = source.filter(F.col("window_start") < F.lit(end).cast("timestamp"))
    rest = [c for c in CANDLE_COLUMNS if c not in KEY]
    stored, fresh = (side.select(*KEY, F.struct(*rest).alias(name)) for side, name in ((target, "_old"), (source, "_new")))
    row = F.coalesce("_new", "_old")
    return stored.join(fresh, KEY, "full_outer").select(*KEY, *[row[c].alias(c) for c in rest])
