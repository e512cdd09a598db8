"""Exact nearest vectors by inner product, in tiles.

Queries and candidates are packed into tiles of a few thousand vectors.  Every
query tile meets every candidate tile once, as one matrix product, which keeps
each query's best candidates only.  These short lists are merged in two rounds.
Components are whole numbers, and every score is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.sources.tables import read_table

TILE_ROWS = 4096
SCALE = 1024
_TILE = "dimensions int, ids binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of whole-number vectors, each in rising order of id and of one length."""
    for batch in batches:
        column = batch.column("vector").cast(pa.list_(pa.float64()))
        sizes = column.value_lengths().to_numpy()
        ids = batch.column("id").to_numpy()
        values = column.flatten().to_numpy()
        starts = np.append(0, np.cumsum(sizes))[:-1]
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            rows = rows[np.argsort(ids[rows], kind="stable")]
            for part in np.array_split(rows, -(-len(rows) // TILE_ROWS)):
                vectors = np.floor(values[starts[part][:, None] + np.arange(size)] * SCALE)
                yield pa.RecordBatch.from_pydict({
                    "dimensions": pa.array([size], pa.int32()), "ids": [ids[part].tobytes()],
                    "vectors": [vectors.tobytes()]})


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two matrices of whole numbers, in the fastest type that holds them."""
    bound = np.sqrt((a * a).sum(1).max()) * np.sqrt((b * b).sum(1).max())
    if bound < 2 ** 23:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if bound < 2 ** 52:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    limits = np.iinfo(np.int64)
    return np.clip(whole(a) @ whole(b).T, limits.min, limits.max).astype(np.int64)


def best_of_tile(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest allowed scores of each row, ties to the lower column, as (rows, columns)."""
    n = scores.shape[1]
    if n > k:
        if np.abs(scores).max() < 2 ** 62 // n:
            order = np.argpartition(np.where(allowed, np.arange(n) - scores * n, np.iinfo(np.int64).max), k, 1)
        else:
            order = np.argsort(np.where(allowed, ~scores, np.iinfo(np.int64).max), axis=1, kind="stable")
        columns = order[:, :k]
    else:
        columns = np.repeat(np.arange(n)[None], len(scores), 0)
    rows = np.repeat(np.arange(len(scores)), columns.shape[1])
    columns = columns.ravel()
    keep = allowed[rows, columns]
    return rows[keep], columns[keep]


def _match(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            size, shard, query_ids, queries, ids, vectors = (
                batch.column(c)[row].as_py()
                for c in ("dimensions", "shard", "query_ids", "queries", "ids", "vectors"))
            query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
            scores = inner_products(np.frombuffer(queries).reshape(-1, size), np.frombuffer(vectors).reshape(-1, size))
            rows, columns = best_of_tile(scores, query_ids[:, None] != ids, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[rows]), pa.array(ids[columns]), pa.array(scores[rows, columns]),
                 pa.array(np.full(len(rows), shard, np.int32))], names=["query_id", "vec_id", "score", "shard"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, *, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product to each query vector.

    ``is_query`` marks the queries among the rows; every other id is a
    candidate.  Components x count as floor(1024 x).  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller id, and a query with
    fewer candidates has fewer rows.  Rows that are null, empty, or hold a null
    or non-finite component take no part, and vectors of different lengths are
    not compared.  A repeated row is asked about once; it is a candidate each
    time, but never for its own id.  Scores beyond 64 bits are stored as the nearest 64-bit number.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")]
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = usable.select(columns).mapInArrow(_pack, _TILE).withColumn(
        "shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    queries = (usable.where(is_query).select(columns).distinct().mapInArrow(_pack, _TILE)
               .select("dimensions", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                       F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    # Spark guesses the size of the queries before they are copied to every shard, and would broadcast all copies.
    found = candidates.join(queries.hint("merge"), ["shard", "dimensions"]).mapInArrow(
        partial(_match, k=k), "query_id long, vec_id long, score long, shard int")
    for keys in (["query_id", "shard"], ["query_id"]):
        order = Window.partitionBy(keys).orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of the ``embeddings`` table."""
    return nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
