"""Reference SQL (DuckDB dialect) for the queries plain SQL can state.

Each public constant computes the rows of one query function in
:mod:`candlewick.plans.batch`, over tables registered as views under their
names: usually the function of the same name; ``SELECT_STOCK_PRESET`` and
``STOCK_PRESET_SIGNALS`` state ``select_symbols`` and ``preset_signals``
with the default stock preset.  Signal statements leave out ``timestamp``,
the evaluation wall clock.  Tests run both and compare; the SQL is an
independent statement of the result, not a second implementation to run in
production.
"""

# Event time of trade_ticks.timestamp: leading date, time and up to three
# fraction digits, read as UTC; anything after is ignored.
_EVENT_TIME = r"""
    CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(
        substr("timestamp", 1, 10) || ' ' || substr("timestamp", 12, 8) || '.' ||
        rpad(regexp_extract("timestamp", '^.{19}\.([0-9]{1,3})', 1), 3, '0'),
        '%Y-%m-%d %H:%M:%S.%g')
    END"""

TRADE_EVENT_TIME = f"""
SELECT seq, symbol, {_EVENT_TIME} AS event_time
FROM trade_ticks
"""


def _ohlcv(width_us: int, order: str, trades: str = "trade_ticks") -> str:
    return f"""
WITH t AS (
    SELECT *, {_EVENT_TIME} AS event_time FROM {trades}
), b AS (
    SELECT *, make_timestamp(epoch_us(event_time) // {width_us} * {width_us}) AS window_start
    FROM t WHERE event_time IS NOT NULL
)
SELECT symbol, window_start, window_start + to_microseconds({width_us}) AS window_end,
       arg_min(price, {order}) FILTER (WHERE price IS NOT NULL) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       arg_max(price, {order}) FILTER (WHERE price IS NOT NULL) AS close_price,
       sum(size) AS volume,
       count(*) AS trade_count
FROM b
GROUP BY symbol, window_start
"""


OHLCV_10S = _ohlcv(10_000_000, "seq")
OHLCV_1H = _ohlcv(3_600_000_000, "seq")
# Candles of a minute, an hour and a day side by side.
CANDLE_ROLLUP = " UNION ALL ".join(
    f"SELECT symbol, {seconds}::INT AS width, * EXCLUDE (symbol) FROM ({_ohlcv(seconds * 1_000_000, 'seq')})"
    for seconds in (60, 3600, 86400))
OHLCV_EVENT_ORDER = _ohlcv(10_000_000, "(event_time, seq)")

# Hourly candles of events read as trades; a repeated event_id orders by price.
EVENT_TRADE_CANDLES = """
WITH t AS (
    SELECT event_id AS seq, event_type AS symbol, value AS price,
           CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                     AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(trim(json_extract_string(props, '$.k')) AS DOUBLE) END AS size,
           epoch_ms(epoch_us(ts) // 1000) AS event_time
    FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL
), b AS (
    SELECT *, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS window_start FROM t
)
SELECT symbol, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       arg_min(price, (seq, price)) FILTER (WHERE price IS NOT NULL) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       arg_max(price, (seq, price)) FILTER (WHERE price IS NOT NULL) AS close_price,
       sum(size) AS volume,
       count(*) AS trade_count
FROM b
GROUP BY symbol, window_start
"""

# Trades a 1-second watermark drops when trade_ticks is replayed in seq order.
LATE_TRADE_AUDIT = f"""
WITH t AS (
    SELECT seq, symbol, {_EVENT_TIME} AS event_time FROM trade_ticks
), w AS (
    SELECT seq, symbol, event_time,
           make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS window_end,
           max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 SECOND AS watermark
    FROM t WHERE event_time IS NOT NULL
)
SELECT seq, symbol, event_time, window_end, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) // 1000 AS lateness_ms
FROM w
WHERE window_end <= watermark
"""

# Trades of the default stock preset.
SELECT_STOCK_PRESET = """
SELECT t.*
FROM trade_ticks t
WHERE t.symbol IN (SELECT symbol FROM universe WHERE in_preset AND asset_class = 'stock')
"""
_STOCK_PRESET_TRADES = f"({SELECT_STOCK_PRESET})"


def _scored(candles_sql: str, lookback: int = 10, short: int = 3) -> str:
    """CTEs over the candles of ``candles_sql``: ``f`` numbers usable candles
    per symbol (``k``) with their frames of ``lookback`` candles as lists;
    ``r`` holds the indicators of full frames, every sum folded oldest first
    with ``list_reduce``; ``p`` adds the eight rule flags and each side's
    points; ``d`` the decision and the fired reasons."""
    n, s = lookback, short
    usable = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in
                          ("open_price", "high_price", "low_price", "close_price", "volume"))
    return f"""
WITH candles AS ({candles_sql}
), u AS (
    SELECT * FROM candles WHERE {usable}
), f AS (
    SELECT symbol, window_start, close_price,
           row_number() OVER w AS k,
           list(close_price) OVER wf AS closes,
           list(high_price) OVER wf AS highs,
           list(low_price) OVER wf AS lows,
           list(volume) OVER wf AS volumes
    FROM u
    WINDOW w AS (PARTITION BY symbol ORDER BY window_start),
           wf AS (PARTITION BY symbol ORDER BY window_start
                  ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
), g AS (
    SELECT *,
           list_transform(range(1, {n}), lambda j: closes[j + 1] - closes[j]) AS changes
    FROM f WHERE k >= {n}
), i AS (
    SELECT symbol, window_start, k, close_price,
           list_reduce(closes[{n - s + 1}:{n}], lambda a, b: a + b) / {s} AS sma_short,
           list_reduce(closes, lambda a, b: a + b) / {n} AS sma_long,
           CASE WHEN closes[1] = 0 THEN NULL
                ELSE (closes[{n}] - closes[1]) / closes[1] * 100.0 END AS momentum,
           list_reduce(volumes[{n - s + 1}:{n}], lambda a, b: a + b) / {s} AS vol_recent,
           list_reduce(volumes, lambda a, b: a + b) / {n} AS vol_avg,
           list_reduce(list_transform(changes, lambda d: CASE WHEN d > 0 THEN d ELSE 0.0 END),
                       lambda a, b: a + b) / {n - 1} AS avg_gain,
           list_reduce(list_transform(changes, lambda d: CASE WHEN d > 0 THEN 0.0 ELSE abs(d) END),
                       lambda a, b: a + b) / {n - 1} AS avg_loss,
           list_max(highs) - list_min(lows) AS span,
           closes[{n}] - list_min(lows) AS above_low
    FROM g
), r AS (
    SELECT *,
           100.0 - 100.0 / (1.0 + CASE WHEN avg_loss <> 0 THEN avg_gain / avg_loss ELSE 0.0 END) AS rsi,
           CASE WHEN span > 0 THEN above_low / span ELSE 0.5 END AS price_position,
           vol_recent > vol_avg * 1.2 AS volume_increase
    FROM i
), v AS (
    SELECT *,
           coalesce(sma_short > sma_long, false) AS r1,
           coalesce(momentum > 0.5, false) AS r2,
           coalesce(rsi < 30, false) AS r3,
           coalesce(volume_increase AND momentum > 0, false) AS r4,
           coalesce(sma_short < sma_long, false) AS r5,
           coalesce(momentum < -0.5, false) AS r6,
           coalesce(rsi > 70, false) AS r7,
           coalesce(volume_increase AND momentum < 0, false) AS r8
    FROM r
), p AS (
    SELECT *,
           r1::INT + r2::INT + r3::INT + r4::INT AS bull,
           r5::INT + r6::INT + r7::INT + r8::INT AS bear
    FROM v
), d AS (
    SELECT *,
           CASE WHEN bull >= 2 AND bull > bear THEN 'BUY'
                WHEN bear >= 2 AND bear > bull THEN 'SELL' ELSE 'HOLD' END AS signal,
           list_filter([
               CASE WHEN r1 THEN 'SMA crossover bullish' END,
               CASE WHEN r2 THEN 'Positive momentum (' || printf('%.2f', momentum) || '%)' END,
               CASE WHEN r3 THEN 'RSI oversold (' || printf('%.1f', rsi) || ')' END,
               CASE WHEN r4 THEN 'Volume confirming uptrend' END,
               CASE WHEN r5 THEN 'SMA crossover bearish' END,
               CASE WHEN r6 THEN 'Negative momentum (' || printf('%.2f', momentum) || '%)' END,
               CASE WHEN r7 THEN 'RSI overbought (' || printf('%.1f', rsi) || ')' END,
               CASE WHEN r8 THEN 'Volume confirming downtrend' END], lambda x: x IS NOT NULL) AS fired
    FROM p
)"""


_CONFIDENCE = """CASE signal WHEN 'BUY' THEN printf('%.2f', least(0.5 + 0.15 * bull, 0.95))::DOUBLE
                   WHEN 'SELL' THEN printf('%.2f', least(0.5 + 0.15 * bear, 0.95))::DOUBLE
                   ELSE 0.5 END"""
_REASONS = "CASE WHEN len(fired) > 0 THEN fired ELSE ['No clear trend detected'] END"


def _signals(candles_sql: str, lookback: int = 10, short: int = 3) -> str:
    """Signals over the candles of ``candles_sql``: warm-up rows, then the
    decision, reasons and rounded indicator record of every full frame.
    ``timestamp`` (the evaluation wall clock) is not stated."""
    return _scored(candles_sql, lookback, short) + f"""
SELECT symbol, window_start, 'WAIT' AS signal, 0.0::DOUBLE AS confidence,
       'Collecting data (' || k || '/{lookback})' AS reason, NULL::VARCHAR[] AS reasons,
       NULL::STRUCT(sma_short DOUBLE, sma_long DOUBLE, momentum DOUBLE, rsi DOUBLE,
                    price_position DOUBLE) AS indicators,
       NULL::DOUBLE AS current_price
FROM f WHERE k < {lookback}
UNION ALL
SELECT symbol, window_start, signal, {_CONFIDENCE} AS confidence,
       NULL AS reason, {_REASONS} AS reasons,
       struct_pack(sma_short := printf('%.4f', sma_short)::DOUBLE,
                   sma_long := printf('%.4f', sma_long)::DOUBLE,
                   momentum := printf('%.2f', momentum)::DOUBLE,
                   rsi := printf('%.1f', rsi)::DOUBLE,
                   price_position := printf('%.2f', price_position)::DOUBLE) AS indicators,
       close_price AS current_price
FROM d
"""


def _per_candle(candles_sql: str, columns: str) -> str:
    """Indicator ``columns`` for every candle, null before a full frame."""
    return _scored(candles_sql) + f"""
SELECT f.symbol, f.window_start, {columns}
FROM f LEFT JOIN r ON f.symbol = r.symbol AND f.window_start = r.window_start
"""


TRADES_TO_SIGNALS = _signals(OHLCV_10S)
SIGNALS_BY_DAY = f"SELECT *, window_start::DATE AS day FROM ({TRADES_TO_SIGNALS})"
SIGNALS_HOURLY = _signals(OHLCV_1H)
EVENT_TRADE_SIGNALS = _signals(EVENT_TRADE_CANDLES)
STOCK_PRESET_SIGNALS = _signals(_ohlcv(10_000_000, "seq", _STOCK_PRESET_TRADES))


# The message text when it is exactly one JSON object, else null, so field
# extraction never meets malformed text whatever order DuckDB evaluates in.
_GUARDED = "CASE WHEN coalesce(try(json_type(value)), '') = 'OBJECT' THEN value END"


def _wire_time(field: str) -> str:
    return f"""CASE WHEN json_type(value, '$.{field}') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(value, '$.{field}'),
                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
            THEN try_cast(replace(json_extract_string(value, '$.{field}'), 'T', ' ') AS TIMESTAMP) END"""


def _finite(field: str) -> str:
    return f"""CASE WHEN json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND NOT isnan(json_extract(value, '$.{field}')::DOUBLE)
            THEN json_extract(value, '$.{field}')::DOUBLE END"""


# Valid candle messages (one JSON object; string symbol; wire times; finite
# JSON numbers), one per symbol and window, the first logged winning.
DECODE_CANDLE_FEED = f"""
WITH m AS (
    SELECT log_time, topic_partition, "offset", {_GUARDED} AS value FROM candle_feed
), f AS (
    SELECT log_time, topic_partition, "offset",
           CASE WHEN json_type(value, '$.symbol') = 'VARCHAR'
                THEN json_extract_string(value, '$.symbol') END AS symbol,
           {_wire_time("window_start")} AS window_start,
           {_wire_time("window_end")} AS window_end,
           {_finite("open_price")} AS open_price,
           {_finite("high_price")} AS high_price,
           {_finite("low_price")} AS low_price,
           {_finite("close_price")} AS close_price,
           {_finite("volume")} AS volume,
           CASE WHEN json_type(value, '$.trade_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract(value, '$.trade_count') AS BIGINT) END AS trade_count
    FROM m
), v AS (
    SELECT * FROM f
    WHERE symbol IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
      AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
      AND close_price IS NOT NULL AND volume IS NOT NULL
)
SELECT symbol, window_start,
       arg_min(window_end, (log_time, topic_partition, "offset")) AS window_end,
       arg_min(open_price, (log_time, topic_partition, "offset")) AS open_price,
       arg_min(high_price, (log_time, topic_partition, "offset")) AS high_price,
       arg_min(low_price, (log_time, topic_partition, "offset")) AS low_price,
       arg_min(close_price, (log_time, topic_partition, "offset")) AS close_price,
       arg_min(volume, (log_time, topic_partition, "offset")) AS volume,
       arg_min(trade_count, (log_time, topic_partition, "offset")) AS trade_count
FROM v
GROUP BY symbol, window_start
"""

# Candle-topic queries: frames, indicators, votes and signals over the
# decoded candle topic.
TRAILING_CANDLES = _scored(DECODE_CANDLE_FEED) + """
SELECT symbol, window_start, closes, highs, lows, volumes FROM f
"""
SIGNAL_WARMUP = _scored(DECODE_CANDLE_FEED) + """
SELECT symbol, window_start, 'WAIT' AS signal, 0.0::DOUBLE AS confidence,
       'Collecting data (' || k || '/10)' AS reason
FROM f WHERE k < 10
"""
SMA = _per_candle(DECODE_CANDLE_FEED, "r.sma_short, r.sma_long")
MOMENTUM = _per_candle(DECODE_CANDLE_FEED, "r.momentum")
VOLUME_SURGE = _per_candle(DECODE_CANDLE_FEED, "r.vol_recent, r.vol_avg, r.volume_increase")
RSI = _per_candle(DECODE_CANDLE_FEED, "r.avg_gain, r.avg_loss, r.rsi")
PRICE_POSITION = _per_candle(DECODE_CANDLE_FEED, "r.price_position")
CANDLE_INDICATORS = _per_candle(
    DECODE_CANDLE_FEED, "r.sma_short, r.sma_long, r.momentum, r.volume_increase, r.rsi, r.price_position")
SIGNAL_VOTES = _scored(DECODE_CANDLE_FEED) + """
SELECT symbol, window_start,
       list_filter([CASE WHEN r1 THEN 1 END, CASE WHEN r2 THEN 2 END, CASE WHEN r3 THEN 3 END,
                    CASE WHEN r4 THEN 4 END, CASE WHEN r5 THEN 5 END, CASE WHEN r6 THEN 6 END,
                    CASE WHEN r7 THEN 7 END, CASE WHEN r8 THEN 8 END],
                   lambda x: x IS NOT NULL) AS rules,
       bull AS bullish_points, bear AS bearish_points
FROM p
"""
SIGNAL_DECISION = _scored(DECODE_CANDLE_FEED) + f"""
SELECT symbol, window_start, signal, {_CONFIDENCE} AS confidence FROM d
"""
SIGNAL_REASONS = _scored(DECODE_CANDLE_FEED) + f"""
SELECT symbol, window_start, {_REASONS} AS reasons FROM d
"""
SIGNAL_GENERATION = _signals(DECODE_CANDLE_FEED)
LATEST_SIGNALS = f"""
SELECT * FROM ({SIGNAL_GENERATION})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1
"""

# Decoded topic candles with the trade-history candles upserted by key.
CANDLE_BACKFILL_MERGE = f"""
WITH target AS ({DECODE_CANDLE_FEED}
), source AS ({OHLCV_10S}
)
SELECT symbol, window_start, window_end, open_price, high_price, low_price, close_price,
       volume, trade_count
FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.symbol = t.symbol AND s.window_start = t.window_start)
UNION ALL
SELECT symbol, window_start, window_end, open_price, high_price, low_price, close_price,
       volume, trade_count
FROM source
"""


def _text(field: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(value, '$.{field}') END")


def _number_or_text(field: str) -> str:
    text = f"regexp_replace(json_extract_string(value, '$.{field}'), '^\\s+|\\s+$', '', 'g')"
    return f"""CASE WHEN json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN json_extract(value, '$.{field}')::DOUBLE
                 WHEN json_type(value, '$.{field}') = 'VARCHAR'
                      AND regexp_full_match({text}, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN {text}::DOUBLE END"""


# Well-formed trade messages, one row per partition and offset.
DECODE_TRADE_FEED = f"""
WITH m AS (
    SELECT topic_partition, "offset", any_value(value) AS value FROM trade_feed
    GROUP BY topic_partition, "offset"
), o AS (
    SELECT topic_partition, "offset", {_GUARDED} AS value FROM m
), d AS (
    SELECT topic_partition, "offset", {_text("symbol")} AS symbol,
           {_number_or_text("price")} AS price, {_number_or_text("size")} AS size,
           {_text("exchange")} AS exchange, {_text("timestamp")} AS "timestamp",
           {_text("ingestion_time")} AS ingestion_time
    FROM o WHERE value IS NOT NULL
)
SELECT *, {_EVENT_TIME} AS event_time FROM d
"""

# The candle job over the trade topic: arrival order is (partition, offset).
CANDLE_AGGREGATION = _ohlcv(
    10_000_000, '(topic_partition, "offset")',
    f"""(SELECT topic_partition, "offset", symbol, price, size, "timestamp"
         FROM ({DECODE_TRADE_FEED}) WHERE symbol IS NOT NULL)""")
FEED_TO_SIGNALS = _signals(CANDLE_AGGREGATION)

_NOT_ONE_OBJECT = "coalesce(try(json_type(value)), '') <> 'OBJECT'"

# Trade messages that yield no trade: malformed, else no symbol, else no event time.
TRADE_FEED_REJECTS = f"""
WITH m AS (
    SELECT topic_partition, "offset", any_value(key) AS key, any_value(value) AS value
    FROM trade_feed GROUP BY topic_partition, "offset"
), g AS (
    SELECT topic_partition, "offset", key, value AS raw, {_GUARDED} AS value FROM m
), d AS (
    SELECT topic_partition, "offset", key, raw AS value,
           {_text("symbol")} AS symbol, {_text("timestamp")} AS "timestamp"
    FROM g WHERE value IS NOT NULL
), t AS (
    SELECT *, {_EVENT_TIME} AS event_time FROM d
)
SELECT topic_partition, "offset", key, value, 'malformed' AS reason FROM m WHERE {_NOT_ONE_OBJECT}
UNION ALL
SELECT topic_partition, "offset", key, value,
       CASE WHEN symbol IS NULL THEN 'no_symbol' ELSE 'no_time' END AS reason
FROM t WHERE symbol IS NULL OR event_time IS NULL
"""

# Candle messages the signal job cannot use: malformed, else incomplete.
CANDLE_FEED_REJECTS = f"""
WITH m AS (
    SELECT topic_partition, "offset", any_value(value) AS value
    FROM candle_feed GROUP BY topic_partition, "offset"
), g AS (
    SELECT topic_partition, "offset", value AS raw, {_GUARDED} AS value FROM m
), f AS (
    SELECT topic_partition, "offset", raw AS value,
           CASE WHEN json_type(value, '$.symbol') = 'VARCHAR'
                THEN json_extract_string(value, '$.symbol') END AS symbol,
           {_wire_time("window_start")} AS window_start,
           {_wire_time("window_end")} AS window_end,
           {_finite("open_price")} AS open_price,
           {_finite("high_price")} AS high_price,
           {_finite("low_price")} AS low_price,
           {_finite("close_price")} AS close_price,
           {_finite("volume")} AS volume
    FROM g WHERE value IS NOT NULL
)
SELECT topic_partition, "offset", value, 'malformed' AS reason FROM m WHERE {_NOT_ONE_OBJECT}
UNION ALL
SELECT topic_partition, "offset", value, 'incomplete' AS reason
FROM f
WHERE symbol IS NULL OR window_start IS NULL OR window_end IS NULL OR open_price IS NULL
   OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL OR volume IS NULL
"""

# Positions opened at a BUY when none is open and closed at the next SELL.
def _backtest(signals_sql: str) -> str:
    return f"""
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS k FROM ({signals_sql})
), t AS (
    SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY k) AS before,
           min(CASE WHEN signal = 'SELL' THEN k END) OVER (
               PARTITION BY symbol ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS exit_k
    FROM s WHERE signal IN ('BUY', 'SELL')
)
SELECT t.symbol, t.window_start AS entry_window, t.current_price AS entry_price,
       x.window_start AS exit_window, x.current_price AS exit_price, x.k - t.k AS candles_held,
       CASE WHEN t.current_price <> 0
            THEN (x.current_price - t.current_price) / t.current_price * 100 END AS return_pct
FROM t LEFT JOIN s x ON x.symbol = t.symbol AND x.k = t.exit_k
WHERE t.signal = 'BUY' AND t.before IS DISTINCT FROM 'BUY'
"""


SIGNAL_BACKTEST = _backtest(TRADES_TO_SIGNALS)
# The same for several lookbacks, one row each.
LOOKBACK_SWEEP = " UNION ALL ".join(f"""
SELECT {lookback}::INT AS lookback, count(*) AS positions, count(exit_window) AS closed,
       count(*) FILTER (WHERE return_pct > 0) AS wins, avg(return_pct) FILTER (WHERE exit_window IS NOT NULL) AS mean_return
FROM ({_backtest(_signals(OHLCV_10S, lookback))})""" for lookback in (5, 10, 20, 30, 60))

# Each rule's firings against the close ten candles later.
RULE_OUTCOMES = _scored(DECODE_CANDLE_FEED) + """, o AS (
    SELECT p.*, CASE WHEN p.close_price <> 0
                     THEN (n.close_price - p.close_price) / p.close_price * 100 END AS change
    FROM p LEFT JOIN f n ON n.symbol = p.symbol AND n.k = p.k + 10
), q AS (
    SELECT unnest(range(1, 9)) AS rule, unnest([r1, r2, r3, r4, r5, r6, r7, r8]) AS hit, change FROM o
)
SELECT rule::INT AS rule, count(*) FILTER (WHERE hit) AS fired,
       count(change) FILTER (WHERE hit) AS judged,
       count(*) FILTER (WHERE hit AND CASE WHEN rule <= 4 THEN change > 0 ELSE change < 0 END) AS hits,
       avg(change) FILTER (WHERE hit) AS mean_change
FROM q GROUP BY rule
"""
