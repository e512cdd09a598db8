"""Run one batch query over a folder of tables and write its result.

    python -m candlewick QUERY TABLES_ROOT OUTPUT_FOLDER

QUERY is a function name of :mod:`candlewick.plans.batch`, for example
``trades_to_signals`` or ``ohlcv_10s``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from candlewick.plans import batch


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__)
        return 2
    name, root, out = argv
    fn = getattr(batch, name, None)
    if fn is None or name.startswith("_"):
        print(f"unknown query {name!r}")
        return 2
    spark = SparkSession.builder.appName(f"candlewick-{name}").getOrCreate()
    fn(spark, root).write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
