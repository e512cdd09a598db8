"""DataFrame operators: trades, candles, frames, indicators, rules and audits."""
