"""K-means over whole-number vectors that measures only vectors whose nearest centroid may have changed.

A vector's gap is the distance to its second nearest centroid less that to its
nearest.  As long as the centroids have moved by less than the gap, its nearest
one stays the same.  Each cluster keeps its vectors in a heap ordered by gap, and
adds up how far centroids have moved; a round pops the vectors whose gap is used
up and measures those again, exactly.  An entry is the gap plus the movement at
the time it was made, so the heap needs no change as centroids move.

Vectors lie in blocks of a few thousand.  A block carries its part of every heap
and its sums by cluster from round to round in a table; only the totals of the
sums reach the driver.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import scratch_path
from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table

SCALE = 1024
LIMIT = 1 << 25  # of a scaled component, so that squared distances fit into 64 bits
MOST = (1 << 63) - 1
BLOCK_BYTES = 1 << 19
_BLOCK = ("ids binary, narrow boolean, vectors binary, clusters binary, entries binary, members binary, "
          "heap_sizes array<int>, sums array<long>")


def _pack(batches: Iterator[pa.RecordBatch], dimensions: int, k: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors that belong to no cluster yet."""
    rows = max(1, BLOCK_BYTES // (2 * dimensions))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            values = part.column("vector").cast(pa.list_(pa.float64())).flatten().to_numpy()
            vectors = np.clip(np.floor(values * SCALE), -LIMIT, LIMIT)
            narrow = bool(np.abs(vectors).max() < 1 << 15)
            yield pa.RecordBatch.from_pydict({
                "ids": [part.column("id").to_numpy().tobytes()], "narrow": [narrow],
                "vectors": [vectors.astype(np.int16 if narrow else np.int32).tobytes()],
                "clusters": [np.full(part.num_rows, -1, np.int32).tobytes()], "entries": [b""], "members": [b""],
                "heap_sizes": pa.array([[0] * k], pa.list_(pa.int32())),
                "sums": pa.array([[0] * (k * (dimensions + 1))], pa.list_(pa.int64()))})


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to all centroids."""
    a, b = vectors.astype(np.int64), centroids
    largest = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    exact_in_floats = largest ** 2 * a.shape[1] < 1 << 52
    products = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact_in_floats else a @ b.T
    return (a * a).sum(1)[:, None] - 2 * products + (b * b).sum(1)


def _vectors(block: dict, dimensions: int) -> np.ndarray:
    return np.frombuffer(block["vectors"], np.int16 if block["narrow"] else np.int32).reshape(-1, dimensions)


def _assign_block(block: dict, centroids: np.ndarray, moved: np.ndarray) -> int:
    """Bring a block's clusters, heaps and sums up to date; returns how many vectors were measured."""
    k, dimensions = centroids.shape
    vectors, clusters = _vectors(block, dimensions), np.frombuffer(block["clusters"], np.int32).copy()
    ends = np.cumsum([0, *block["heap_sizes"]])
    entries, members = np.frombuffer(block["entries"]).tolist(), np.frombuffer(block["members"], np.int32).tolist()
    heaps = [list(zip(entries[a:b], members[a:b])) for a, b in zip(ends[:-1], ends[1:])]
    expired = np.flatnonzero(clusters < 0).tolist()
    for heap, used in zip(heaps, moved.tolist(), strict=True):
        while heap and heap[0][0] <= used:
            expired.append(heapq.heappop(heap)[1])
    if expired:
        expired = np.array(expired)
        distances = squared_distances(vectors[expired], centroids)
        nearest = distances.argmin(1)  # the first, and so the smaller number, of equal ones
        sums = np.array(block["sums"], np.int64).reshape(k, dimensions + 1)
        changed = nearest != clusters[expired]
        for c in range(k):
            for sign, taken in ((1, changed & (nearest == c)), (-1, changed & (clusters[expired] == c))):
                sums[c, 0] += sign * taken.sum()
                sums[c, 1:] += sign * vectors[expired[taken]].sum(0, dtype=np.int64)
        clusters[expired] = nearest
        roots = np.sort(np.sqrt(distances.astype(float)), 1)
        nearer, second = roots[:, 0], roots[:, 1] if k > 1 else np.full(len(roots), np.inf)
        # A little less than the gap, by more than its rounding.
        fresh = (second - nearer) - 1e-9 * (1 + nearer + np.where(np.isinf(second), 0, second)) + moved[nearest]
        for c, heap in enumerate(heaps):
            own = np.flatnonzero(nearest == c)
            heap += zip(fresh[own].tolist(), expired[own].tolist())
            heapq.heapify(heap)
        block["sums"] = sums.ravel()
    block |= {"clusters": clusters.tobytes(), "heap_sizes": [len(heap) for heap in heaps],
              "entries": np.array([e for heap in heaps for e, _ in heap], float).tobytes(),
              "members": np.array([m for heap in heaps for _, m in heap], np.int32).tobytes()}
    return len(expired)


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, moved: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            _assign_block(block, centroids, moved)
            yield pa.RecordBatch.from_pylist([block], schema=batch.schema)


def _members(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            clusters = np.frombuffer(block["clusters"], np.int32)
            apart = _vectors(block, centroids.shape[1]).astype(np.int64) - centroids[clusters]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(block["ids"], np.int64)), pa.array(clusters), pa.array((apart * apart).sum(1))],
                names=["vec_id", "cluster", "distance"])


def _means(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; a cluster without vectors keeps its centroid."""
    k, dimensions = centroids.shape
    totals = (blocks.select(F.posexplode("sums").alias("at", "part"))
              .groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
    sums = np.zeros(k * (dimensions + 1), object)
    for r in totals:
        sums[r["at"]] = int(r["total"])
    sums = sums.reshape(k, -1)
    return np.array([[total // row[0] for total in row[1:]] if row[0] else old
                     for row, old in zip(sums, centroids.tolist(), strict=True)], np.int64)


def _movement(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much a round uses up the gaps of each cluster: the way of its own centroid and the longest of the others."""
    ways = np.sqrt(((after - before).astype(float) ** 2).sum(1))
    others = [np.delete(ways, c).max(initial=0) for c in range(len(ways))]
    return (ways + others) * (1 + 1e-9)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3, *,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids, after ``rounds`` rounds of moving them.

    Components x count as floor(1024 x), held within ``LIMIT``.  The first
    centroids are the vectors whose ``seed:id`` has the smallest SHA-256.  Each
    round assigns all vectors (squared Euclidean distance, ties to the smaller
    number) and moves every centroid to the mean of its vectors, rounded down.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all, at most ``MOST``), and centroid_sha256 of the
    centroid's components as text.  Rows without an id, with another number of
    components, or with a null or non-finite one take no part.  A repeated row
    counts each time.  With fewer vectors than ``clusters`` each is a centroid;
    without any there are no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) == dimensions) & finite)
              .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(key, "vector").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.clip(np.floor(np.array([r["vector"] for r in first]) * SCALE), -LIMIT, LIMIT).astype(np.int64)
    moved = np.zeros(len(centroids))

    blocks = usable.mapInArrow(partial(_pack, dimensions=dimensions, k=len(centroids)), _BLOCK)
    held = None
    for step in range(rounds + 1):
        path = scratch_path(spark, "vector-blocks")
        blocks.mapInArrow(partial(_assign, centroids=centroids, moved=moved), _BLOCK).write.parquet(path)
        blocks = spark.read.schema(_BLOCK).parquet(path)
        if held:  # the blocks of the round before, written above
            _remove(spark, held)
        held = path
        if step < rounds:
            before, centroids = centroids, _means(blocks, centroids)
            moved = moved + _movement(before, centroids)

    members = stage(blocks.mapInArrow(partial(_members, centroids=centroids), result), "cluster-members")
    totals = members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = {r["cluster"]: min(int(r["total"]), MOST) for r in totals}
    about = F.create_map(*[x for c, total in inertia.items() for x in (F.lit(c), F.struct(
        F.lit(total).cast("long").alias("inertia"),
        F.lit(hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()).alias("sha256")))])
    own = about[F.col("cluster")]
    return members.select("*", own["inertia"].alias("cluster_inertia"), F.lit(min(sum(inertia.values()), MOST)).cast("long").alias("inertia"),
                          own["sha256"].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of the ``embeddings`` table."""
    return cluster_vectors(read_table(spark, tables, "embeddings"))
