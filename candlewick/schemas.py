"""Fixed record schemas.  Nothing is inferred: every reader declares these."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six fields of a trade message, in wire order.
TRADE_FIELDS = ["symbol", "timestamp", "price", "size", "exchange", "ingestion_time"]

TRADE = StructType(
    [
        StructField("seq", LongType()),
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("size", DoubleType()),
        StructField("exchange", StringType()),
        StructField("timestamp", StringType()),
        StructField("ingestion_time", StringType()),
    ]
)

UNIVERSE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("asset_class", StringType()),
        StructField("in_preset", BooleanType()),
    ]
)

# A captured topic: one row per message read from a partition.
MESSAGE = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("log_time", TimestampType()),
    ]
)

CANDLE_COLUMNS = [
    "symbol",
    "window_start",
    "window_end",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "trade_count",
]

CANDLE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("open_price", DoubleType()),
        StructField("high_price", DoubleType()),
        StructField("low_price", DoubleType()),
        StructField("close_price", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("trade_count", LongType()),
    ]
)

INDICATORS = StructType(
    [
        StructField("sma_short", DoubleType()),
        StructField("sma_long", DoubleType()),
        StructField("momentum", DoubleType()),
        StructField("rsi", DoubleType()),
        StructField("price_position", DoubleType()),
    ]
)

SIGNAL_COLUMNS = [
    "symbol",
    "window_start",
    "signal",
    "confidence",
    "reason",
    "reasons",
    "indicators",
    "current_price",
    "timestamp",
]

SIGNAL = StructType(
    [
        StructField("symbol", StringType()),
        StructField("window_start", TimestampType()),
        StructField("signal", StringType()),
        StructField("confidence", DoubleType()),
        StructField("reason", StringType()),
        StructField("reasons", ArrayType(StringType())),
        StructField("indicators", INDICATORS),
        StructField("current_price", DoubleType()),
        StructField("timestamp", StringType()),
    ]
)

# The trailing frame a signal is computed from: the last N candles of a
# symbol, oldest first, and how many candles the symbol has had so far.  The
# latest candle's open price, which no indicator needs, is kept for reports.
FRAME = StructType(
    [
        StructField("symbol", StringType()),
        StructField("window_start", TimestampType()),
        StructField("candle_number", LongType()),
        StructField("closes", ArrayType(DoubleType())),
        StructField("highs", ArrayType(DoubleType())),
        StructField("lows", ArrayType(DoubleType())),
        StructField("volumes", ArrayType(DoubleType())),
        StructField("open_price", DoubleType()),
    ]
)
