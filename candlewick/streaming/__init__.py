"""Structured Streaming jobs: ingestion, candles, signals and the whole chain.

Every job reads a topic (Kafka, or a folder of message files), keeps its
progress and state in a checkpoint folder, and appends to a sink exactly
once.  Candle windows close on an event-time watermark; per-symbol signal
state is kept by a stateful processor.
"""
