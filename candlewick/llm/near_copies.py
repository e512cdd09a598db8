"""Near-copy detection: min-max hashing, banding, and links confirmed on full shingle sets.

Every document is reduced to the minimum *and* maximum of its shingle hashes
under each of ``PERMUTATIONS`` permutations, which gives two signature values
for one evaluation.  Documents that agree in all values of a band share a
bucket.  Links are confirmed on the complete shingle sets.

A large bucket is never expanded into all its pairs.  Equal sets are one vertex.
Each bucket first compares its members with one leader.  Jaccard distance obeys
the triangle inequality, so the two distances to the leader rule out most other
pairs.  What is then still in different components is compared block by block,
as matrix products that return links only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import text as tx
from candlewick.llm.components import components
from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BAND_VALUES = 5  # 25 bands: a pair of similarity 0.85 shares one with probability 1 - 4e-7, one of 0.80 with 1 - 5e-5
SIMILARITY_PERCENT = 85  # of a link, unless the caller asks for another
BLOCK_ROWS = 128  # documents of one leader in a block

_random = np.random.default_rng(5)
_FLIP = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_FACTOR = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted hashes, and the rows' offsets into them."""
    return tx.distinct(*tx.runs(*tx.word_hashes(*tx.utf8(column)), SHINGLE_WORDS))


def min_max_bands(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of band keys for each non-empty set."""
    starts = offsets[:-1]
    values = np.empty((2 * PERMUTATIONS, len(starts)), np.uint64)
    for k in range(PERMUTATIONS):
        permuted = (hashes ^ _FLIP[k]) * _FACTOR[k]
        values[2 * k] = np.minimum.reduceat(permuted, starts)
        values[2 * k + 1] = np.maximum.reduceat(permuted, starts)
    bands = 2 * PERMUTATIONS // BAND_VALUES
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], len(starts), 1)
    for k in range(BAND_VALUES):
        keys = tx.mix(keys ^ values[k:bands * BAND_VALUES:BAND_VALUES])
    return keys.T


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        hashes, offsets = shingle_sets(batch.column("text"))
        sizes = np.diff(offsets)
        full = sizes > 0
        n_bands = 2 * PERMUTATIONS // BAND_VALUES
        bands = np.zeros((0, n_bands), np.uint64)
        marks = np.zeros((2, len(sizes)), np.uint64)
        if full.any():
            starts = np.append(offsets[:-1][full], offsets[-1])
            bands = min_max_bands(hashes, starts)
            marks[0, full] = np.add.reduceat(tx.mix(hashes), starts[:-1])
            marks[1, full] = np.add.reduceat(tx.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts[:-1])
        ends = np.concatenate([[0], np.cumsum(full * n_bands)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes.astype(np.int64)), pa.array(tx.signed(marks[0])),
            pa.array(tx.signed(marks[1])),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(tx.signed(np.ascontiguousarray(bands).ravel()))),
        ], names=["id", "n_shingles", "set_a", "set_b", "bands"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(tx.slices(batches, "text_a", tx.SLICE_BYTES // 2), "text_b", tx.SLICE_BYTES // 2):
        a, a_at = shingle_sets(batch.column("text_a"))
        b, b_at = shingle_sets(batch.column("text_b"))
        both = [len(np.intersect1d(a[a_at[k]:a_at[k + 1]], b[b_at[k]:b_at[k + 1]], assume_unique=True))
                for k in range(batch.num_rows)]
        both = np.array(both, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(both),
             pa.array(np.diff(a_at) + np.diff(b_at) - both)], names=["a", "b", "common", "total"])


def _compare(pairs: DataFrame, texts: DataFrame, similarity_percent: int) -> DataFrame:
    """Similarity of each pair from full texts: columns a, b, similarity and linked."""
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    counts = (pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
              .mapInArrow(_shared, "a long, b long, common long, total long"))
    return counts.select("a", "b", (F.col("common") / F.col("total")).alias("similarity"),
                         (F.col("common") * 100 >= F.col("total") * similarity_percent).alias("linked"))


def near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, as near copies.

    Two documents are linked if they share at least ``similarity_percent`` of
    their shingles.  The bands are made for 80 and more; below that, links are
    missed more and more often.

    Returns one row per input row: ``id_column``, ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``kept`` (whether the
    row is that one).  A document without words, or with a null text, has no
    shingles and is linked with nothing.  Rows that repeat an id are one
    document, in the same group.  A row with a null id is compared with
    nothing, is kept, and has a null ``component_id``.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signatures = stage(source.mapInArrow(
        _signatures, "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")

    # Documents with equal sets are one vertex, named by the smallest id.
    sets = stage(signatures.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b", "n_shingles")
                 .agg(F.min(F.struct("id", "bands")).alias("least"))
                 .select("set_a", "set_b", "n_shingles", F.col("least.id").alias("vertex"),
                         F.col("least.bands").alias("bands")), "sets")
    members = sets.select(F.explode("bands").alias("bucket"), "vertex")
    leaders = (members.groupBy("bucket").agg(F.min("vertex").alias("leader"), F.max("vertex").alias("other"))
               .where("leader <> other").select("bucket", "leader"))
    stars = stage(members.join(leaders, "bucket").where("vertex <> leader")
                  .select(F.col("leader").alias("a"), F.col("vertex").alias("b")).distinct(), "stars")
    wanted = stars.select(F.col("a").alias("id")).unionByName(stars.select(F.col("b").alias("id"))).distinct()
    texts = stage(source.join(wanted.hint("shuffle_hash"), "id", "left_semi"), "texts")
    compared = stage(_compare(stars, texts, similarity_percent), "compared")
    links = compared.where("linked").select("a", "b")

    groups = components(links)
    more = stage(_cross_links(compared, groups, texts, similarity_percent), "cross-links")
    groups = components(links.unionByName(more))

    named = (sets.select("set_a", "set_b", "n_shingles", "vertex")
             .join(groups, F.col("vertex") == F.col("id"), "left")
             .select("set_a", "set_b", "n_shingles", F.coalesce("component", "vertex").alias("component_id")))
    found = signatures.drop("bands").join(named, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _cross_links(compared: DataFrame, groups: DataFrame, texts: DataFrame, similarity_percent: int) -> DataFrame:
    """Links between members of a bucket that the comparison with its leader left open."""
    def links(cell: pa.Table) -> pa.Table:
        return _links_in_cell(cell, similarity_percent)

    placed = stage(compared.select(F.col("a").alias("leader"), F.col("b").alias("vertex"), "similarity")
                   .join(groups.withColumnRenamed("id", "vertex"), "vertex", "left")
                   .withColumn("component", F.coalesce("component", "vertex")), "placed")
    return (_cells(placed).join(texts.withColumnRenamed("id", "vertex"), "vertex").groupBy("leader", "kind", "i", "j")
            .applyInArrow(links, "a long, b long").distinct())


def _cells(placed: DataFrame) -> DataFrame:
    """Deal members that share a leader into cells, so that any two of different components meet in one.

    Each cell is compared in one task as a matrix product; no table of pairs
    arises.  Members outside the leader's largest component meet each other and,
    in cells of another ``kind``, those inside it, which never meet each other: a
    large group with a few outsiders is copied once for each block of these.
    """
    sizes = placed.groupBy("leader", "component").agg(F.count("*").alias("n"))
    largest = F.max_by("component", F.struct("n", "component"))
    # Written first, so that Spark can split a leader with very many members in the join below.
    mixed = stage(sizes.groupBy("leader").agg(largest.alias("main"), F.max("n").alias("inside"), F.sum("n").alias("n"))
                  .where("n > inside")
                  .select("leader", "main", F.ceil(F.col("inside") / BLOCK_ROWS).cast("int").alias("inside"),
                          F.ceil((F.col("n") - F.col("inside")) / BLOCK_ROWS).cast("int").alias("outside")), "mixed-leaders")
    is_inside = F.col("component") == F.col("main")
    block = F.pmod(F.xxhash64("vertex"), F.when(is_inside, F.col("inside")).otherwise(F.col("outside"))).cast("int")
    dealt = placed.join(mixed, "leader").withColumn("block", block)

    def cells(rows: DataFrame, kind: int, others: str, i, j) -> DataFrame:
        met = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
        return met.select("leader", F.lit(kind).alias("kind"), i.alias("i"), j.alias("j"), "vertex", "component", "similarity")

    own, other = F.col("block"), F.col("other")
    outsiders = dealt.where(~is_inside)
    return (cells(outsiders, 0, "outside", F.least(own, other), F.greatest(own, other))
            .unionByName(cells(outsiders, 1, "inside", own, other))
            .unionByName(cells(dealt.where(is_inside), 1, "outside", other, own)))


def _links_in_cell(cell: pa.Table, similarity_percent: int) -> pa.Table:
    """Links between different components among a few hundred documents with the same leader.

    Pairs whose distances to the leader differ by more than the distance of a
    link are passed over: by the triangle inequality they are none.
    """
    component = cell.column("component").to_numpy()
    similarity = cell.column("similarity").to_numpy()
    open_pairs = ((component[:, None] != component)
                  & (np.abs(similarity[:, None] - similarity) <= 1 - similarity_percent / 100 + 1e-9))
    rows = np.flatnonzero(open_pairs.any(1))
    vertices = cell.column("vertex").to_numpy()[rows]
    found = np.zeros((0, 2), np.int64)
    if len(rows):
        hashes, offsets = shingle_sets(cell.column("text").combine_chunks().take(pa.array(rows)))
        sizes = np.diff(offsets)
        common = common_counts(hashes, offsets)
        linked = common * 100 >= (sizes[:, None] + sizes - common) * similarity_percent
        a, b = np.nonzero(np.triu(linked & open_pairs[np.ix_(rows, rows)], 1))
        found = np.sort(np.stack([vertices[a], vertices[b]], 1), 1)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def common_counts(hashes: np.ndarray, offsets: np.ndarray, width: int = 8192) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    n = len(offsets) - 1
    _, column, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = counts > 1
    row = np.repeat(np.arange(n), np.diff(offsets))[shared[column]]
    column = (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.int64)
    for low in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        holds = np.zeros((n, width), np.float32)
        holds[row[part], column[part] - low] = 1
        common += (holds @ holds.T).astype(np.int64)
    return common


def without_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents with one of each near-copy group, the one with the smallest id."""
    copies = near_copies(documents, id_column, text_column, similarity_percent).where("not kept").select(id_column)
    return documents.join(copies.hint("shuffle_hash"), id_column, "left_anti").select(documents.columns)


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy group of every document of the ``documents`` table."""
    return near_copies(read_table(spark, tables, "documents"))
