"""Seeded, bounded samples of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1000


def unit_hash(*keys: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the keys and the seed only."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 40)) / float(1 << 40)


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all rows of a rarer one, chosen by a hash of ``key``.

    Only the number of rows of each label reaches the driver.  More than
    ``MAX_LABELS`` labels are an error, so that number stays small.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} values")
    if not counts:
        return rows.where(F.lit(False))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[label], per_label / r["count"])])
    return rows.where(unit_hash(key) < share[F.col(label)])
