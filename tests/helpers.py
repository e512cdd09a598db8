import datetime as dt
import math

UTC = dt.timezone.utc


def utc(t):
    return None if t is None else t.replace(tzinfo=UTC)


def same_float(a, b, rel=0.0):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if rel:
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def read_rows(spark, path, columns=None):
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    return [r.asDict() for r in df.collect()]
