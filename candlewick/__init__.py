"""candlewick: market-trade analytics on Spark.

Raw trades become event-time OHLCV candles, candles become rolling per-symbol
indicators, and indicators become rule-based BUY / SELL / HOLD signals with a
confidence and their reasons.  Every step is a ``DataFrame -> DataFrame``
function, so the same code serves historical tables and Structured Streaming
input.  The signals illustrate data processing; they are not trading advice.
"""

__version__ = "0.1.0"
