"""Parquet tables laid out as ``<root>/<name>.parquet``.

Readers declare each table's schema instead of inferring it, so a scan reads
only the columns a plan uses and a changed file fails loudly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick import schemas

_SCHEMAS = {
    "trade_ticks": schemas.TRADE,
    "trade_feed": schemas.MESSAGE,
    "candle_feed": schemas.MESSAGE,
    "universe": schemas.UNIVERSE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema when it has one."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream.

    The file source watches a folder, so the folder is ``root`` and a glob
    keeps only the table's own file.  New files arriving later are read in
    later micro-batches.
    """
    reader = spark.readStream.schema(_SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stored table, or an empty one before its first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_days(spark: SparkSession, path: str) -> list[dt.date]:
    """The days a table partitioned by ``day`` has rows for: one value per calendar day."""
    return [r.day for r in stored_table(spark, path, "day date").distinct().collect()]
