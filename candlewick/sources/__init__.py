"""Readers and writers: Parquet tables, and message topics stored as files or in Kafka."""

from candlewick.sources.tables import read_table
from candlewick.sources.topics import read_topic, write_topic

__all__ = ["read_table", "read_topic", "write_topic"]
