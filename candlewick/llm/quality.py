"""Document quality from supervised subword embeddings.

Words, word pairs and runs of three and four bytes are hashed to learned
vectors.  A document is the average of its vectors, and a softmax layer turns
that into a label.  Vectors and layer are trained together in numpy by
stochastic gradient descent.

Both layers are linear, so for scoring each vector is folded with the output
layer into one number; a document then costs one table lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import text as tx
from candlewick.llm.language_id import is_fold
from candlewick.llm.sampling import balanced_sample
from candlewick.sources.tables import read_table

BUCKET_BITS = 18
DIMENSIONS = 8
BYTE_RUNS = (3, 4)
DOCUMENTS_PER_LABEL = 2000  # bounds of the training sample
BUCKETS_PER_DOCUMENT = 8192
EPOCHS = 4
LEARNING_RATE = 0.5
VECTOR_GAIN = 100  # a vector sees only its small share of a document's gradient, so it learns faster

_SHIFT = np.uint64(64 - BUCKET_BITS)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature, with the start and end of every row's features among them."""
    words, at = tx.word_hashes(data, offsets, fold_case=False)
    yield (words >> _SHIFT).astype(np.int32), at[:-1], at[1:]
    # A word that repeats the one before it is one feature, whatever the word: stuttering marks
    # generated or broken text, and single word pairs are too rare to show it.
    pairs = np.where(words[:-1] == words[1:], np.uint64(0), tx.mix(words[:-1] * np.uint64(3) + words[1:]))
    yield (pairs >> _SHIFT).astype(np.int32), at[:-1], np.maximum(at[1:] - 1, at[:-1])
    wide = data.astype(np.uint32)
    for n in BYTE_RUNS:
        if len(data) >= n:
            run = np.full(len(data) - n + 1, n, np.uint32)
            for k in range(n):
                run = (run << np.uint32(8)) ^ wide[k:len(data) - n + 1 + k] ^ (run >> np.uint32(24))
            run *= np.uint32(0x9E3779B1)
            run ^= run >> np.uint32(15)
            run *= np.uint32(0x85EBCA77)
            yield ((run >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), offsets[:-1],
                   np.maximum(offsets[1:] - n + 1, offsets[:-1]))


@dataclass
class QualityModel:
    """Folded weights: the log-odds of label 1 that each bucket adds, and the constant part."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for buckets, start, end in features(data, offsets):
            summed = np.zeros(len(buckets) + 1)
            np.cumsum(self.weights[buckets], out=summed[1:])
            start, end = np.minimum(start, len(buckets)), np.minimum(end, len(buckets))
            total += summed[end] - summed[start]
            count += end - start
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's distinct buckets, or an even sample of them if there are very many, and their share of its features."""
    for batch in tx.slices(batches, "text"):
        data, offsets = tx.utf8(batch.column("text"))
        kinds = list(features(data, offsets))
        buckets, shares = [], []
        for k in range(batch.num_rows):
            own, counts = np.unique(np.concatenate([b[s[k]:e[k]] for b, s, e in kinds]), return_counts=True)
            if len(own) > BUCKETS_PER_DOCUMENT:
                chosen = np.sort(np.random.default_rng(len(own)).permutation(len(own))[:BUCKETS_PER_DOCUMENT])
                own, counts = own[chosen], counts[chosen]
            buckets.append(own.astype(np.int32).tobytes())
            shares.append((counts / max(counts.sum(), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("label"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
            names=["key", "label", "buckets", "shares"])


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 0) -> QualityModel:
    """Train on (buckets, shares, label) rows, one step for each document."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            buckets, shares, label = rows[k]
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            hidden = shares @ vectors[buckets]
            odds = np.exp((x := hidden @ output + bias) - x.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= rate * error
            vectors[buckets] -= rate * VECTOR_GAIN * np.outer(shares, back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel | None:
    """Fit a model on a bounded sample of rows labelled 0 or 1; None if there are none.

    The sample holds about ``DOCUMENTS_PER_LABEL`` documents of each label, and
    at most ``BUCKETS_PER_DOCUMENT`` buckets from all over each of them, so very
    long texts don't make it larger.
    """
    rows = labelled.select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"),
                           F.col(text).alias("text")).where("label in (0, 1)")
    sample = balanced_sample(rows, "label", "key", DOCUMENTS_PER_LABEL)
    counted = sample.mapInArrow(_counted, "key long, label int, buckets binary, shares binary").collect()
    if not counted:
        return None
    return fit([(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32), r.label)
                for r in sorted(counted)])


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(model.scores(*tx.utf8(batch.column("text"))))], names=["id", "score"])


def score(documents: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Score every row's whole text: ``id_column``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    A null or empty text has no features and gets the model's constant part.
    Without a model every score is 0.5.  Repeated rows are scored one by one.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model is None:
        found = rows.select("id", F.lit(0.5).alias("score"))
    else:
        id_type = rows.schema["id"].dataType.simpleString()
        found = rows.mapInArrow(partial(_score, model=model), f"id {id_type}, score double")
    return found.select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents that training never sees.
    """
    documents = read_table(spark, tables, "documents")
    held_out = is_fold("doc_id", 3, 1)
    labels = read_table(spark, tables, "labels").where("quality is not null").where(~held_out)
    # Only the ids of a bounded sample meet the texts, so the texts are not shuffled.
    sample = balanced_sample(labels.select("doc_id", "quality"), "quality", "doc_id", DOCUMENTS_PER_LABEL)
    model = train(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
