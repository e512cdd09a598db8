"""Tables cut into ranges of about equally many rows, in the order of a number.

A sequence number may have gaps of any width: ids made from the time leave
millions of numbers unused between two rows.  So the cuts come from the rows,
not from the numbers.
"""

from __future__ import annotations

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_ranges(rows: DataFrame, order_col: str, size: int) -> tuple[DataFrame, int]:
    """Add ``_range``: numbers that rise with ``order_col``, each for about ``size`` rows; null where it is null.

    Returns the rows and how many ranges there are.  Reads ``order_col`` once to find the cuts.
    """
    at = F.col(order_col).cast("double")
    parts = -(-rows.count() // size)
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(rows.select(at.alias("at")).approxQuantile("at", shares, 0.1 / parts))) if shares else []
    if not cuts:
        return rows.withColumn("_range", F.when(F.col(order_col).isNotNull(), F.lit(0.0))), 1
    ranged = Bucketizer(splits=[-inf, *cuts, inf], inputCol="_at", outputCol="_range").transform(rows.withColumn("_at", at))
    return ranged.drop("_at"), len(cuts) + 1
