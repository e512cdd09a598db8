"""Language identification with a small convolutional network over bytes.

Byte embeddings pass through filters of several widths, each filter keeps its
largest response in a window, and a softmax layer turns these into languages.
The network is trained in numpy on labelled text.  A document is read in
windows of fixed length that together cover all of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import text as tx
from candlewick.llm.sampling import balanced_sample
from candlewick.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
EMBEDDING = 8
DOCUMENTS_PER_LANGUAGE = 1500  # bound of the training sample
WINDOWS_PER_DOCUMENT = 4
EPOCHS = 4
UNDETERMINED = "und"

_WIDEST = max(WIDTHS)
_CHUNK = 256  # windows in one matrix product


@dataclass
class LanguageModel:
    """Languages and the weights of the network."""

    languages: list[str]
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # _WIDEST * EMBEDDING x all filters; narrower filters end in zeros
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and where it was."""
        n = windows.shape[1] - _WIDEST + 1
        patches = _patches(self.embedding[windows], n)
        responses = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(len(windows), n, -1)
        at = responses.argmax(1)
        return np.take_along_axis(responses, at[:, None], 1)[:, 0] + self.filter_bias, at

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for k in range(0, len(windows), _CHUNK):
            part = windows[k:k + _CHUNK]
            n = part.shape[1] - _WIDEST + 1
            patches = _patches(self.embedding[part], n)
            responses = patches.reshape(-1, patches.shape[2]) @ self.filters
            best = responses.reshape(len(part), n, -1).max(1) + self.filter_bias
            out[k:k + _CHUNK] = np.maximum(best, 0) @ self.output + self.output_bias
        return _log_softmax(out)


def _patches(embedded: np.ndarray, n: int) -> np.ndarray:
    """The embeddings of each run of ``_WIDEST`` bytes side by side."""
    return np.concatenate([embedded[:, k:k + n] for k in range(_WIDEST)], axis=2)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover each row's bytes: their bytes, lengths in use, and each row's offsets into them."""
    sizes = np.diff(offsets)
    ends = np.concatenate([[0], np.cumsum(-(-sizes // WINDOW))])
    rows = np.repeat(np.arange(len(sizes)), np.diff(ends))
    starts = offsets[rows] + (np.arange(ends[-1]) - ends[rows]) * WINDOW
    used = np.minimum(offsets[rows + 1] - starts, WINDOW)
    at = starts[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    windows = tx.LOWER[padded[at]]
    windows[np.arange(WINDOW) >= used[:, None]] = 0
    return windows, used, ends


def fit(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Train the network on pieces of text and their languages (Adam, cross-entropy)."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for k, piece in enumerate(texts):
        raw = np.frombuffer(piece.encode()[:WINDOW], np.uint8)
        windows[k, :len(raw)] = tx.LOWER[raw]
    wanted = np.searchsorted(languages, labels)
    masks = np.concatenate([np.repeat((np.arange(_WIDEST) < w)[:, None], FILTERS, 1) for w in WIDTHS], axis=1)
    mask = np.repeat(masks, EMBEDDING, 0).astype(np.float32)
    n_filters = mask.shape[1]
    normal = lambda *shape: rng.normal(size=shape).astype(np.float32)
    model = LanguageModel(languages, normal(256, EMBEDDING), normal(*mask.shape) * mask * 0.2,
                          np.zeros(n_filters, np.float32), normal(n_filters, len(languages)) * 0.1,
                          np.zeros(len(languages), np.float32))
    weights = [model.embedding, model.filters, model.filter_bias, model.output, model.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), 64):
            batch = order[k:k + 64]
            x, rows = windows[batch], np.arange(len(batch))
            pooled, at = model.pooled(x)
            active = np.maximum(pooled, 0)
            error = np.exp(_log_softmax(active @ model.output + model.output_bias))
            error[rows, wanted[batch]] -= 1
            error /= len(batch)
            back = (error @ model.output.T) * (pooled > 0)
            # Only the run of bytes with a filter's largest response receives its gradient.
            symbols = x[rows[:, None, None], at[:, :, None] + np.arange(_WIDEST)]
            patches = model.embedding[symbols].reshape(len(batch), n_filters, -1)
            to_symbols = (back[:, :, None] * model.filters.T).reshape(-1, EMBEDDING)
            to_embedding = np.stack([np.bincount(symbols.ravel(), to_symbols[:, d], 256)
                                     for d in range(EMBEDDING)], 1)
            gradients = [to_embedding, np.einsum("bf,bfp->pf", back, patches) * mask, back.sum(0),
                         active.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Fit a model on a bounded sample of the labelled rows; None if no row has a label and text.

    The sample holds about ``DOCUMENTS_PER_LANGUAGE`` documents of each
    language and ``WINDOWS_PER_DOCUMENT`` pieces from anywhere in each.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("label"))
    rows = rows.where("label is not null and text rlike '\\\\p{L}'")
    places = [F.substring("text", (F.pmod(F.xxhash64("key", F.lit(k)), F.greatest(
        F.length("text") - WINDOW, F.lit(0)) + 1) + 1).cast("int"), F.lit(WINDOW))
        for k in range(WINDOWS_PER_DOCUMENT)]
    sample = balanced_sample(rows, "label", "key", DOCUMENTS_PER_LANGUAGE)
    pieces = sorted(sample.select("key", "label", F.array_distinct(F.array(*places)).alias("pieces")).collect())
    if not pieces:
        return None
    return fit([p for r in pieces for p in r.pieces], [r.label for r in pieces for _ in r.pieces])


def _answers(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    windows, used, ends = cut_windows(*tx.utf8(column))
    total = np.zeros((len(windows) + 1, len(model.languages)))
    np.cumsum(model.log_probabilities(windows) * used[:, None], axis=0, out=total[1:])
    weight = np.maximum(np.diff(np.append(0, np.cumsum(used))[ends]), 1)
    scores = np.exp(_log_softmax((total[ends[1:]] - total[ends[:-1]]) / weight[:, None]))
    has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best = scores.argmax(1)
    return (np.where(has_letter, np.array(model.languages, object)[best], UNDETERMINED),
            np.where(has_letter, scores[np.arange(len(best)), best], 0.0))


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text", tx.SLICE_BYTES // 2):
        languages, scores = _answers(batch.column("text"), model)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(languages, pa.string()), pa.array(scores)],
                                         names=["id", "lang_pred", "score"])


def _keep_known(batches: Iterator[pa.RecordBatch], model: LanguageModel, text_at: int,
                min_score: float) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, text_at, tx.SLICE_BYTES // 2):
        languages, scores = _answers(batch.column(text_at), model)
        yield batch.filter(pa.array((languages != UNDETERMINED) & (scores >= min_score)))


def identify(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Predict the language of every row: ``id_column``, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every row if there is no model.  Repeated rows are answered one by one.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model is None:
        found = rows.select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        id_type = rows.schema["id"].dataType.simpleString()
        found = rows.mapInArrow(partial(_identify, model=model), f"id {id_type}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_column)


def in_known_language(documents: DataFrame, model: LanguageModel | None, text_column: str = "text",
                      min_score: float = 0.35) -> DataFrame:
    """The documents whose language is clear, with all their columns, in one pass and without a shuffle.

    Rejected are texts that ``identify`` calls ``und``, and those whose best
    language scores below ``min_score``.  Without a model nothing is rejected.
    """
    if model is None:
        return documents
    keep = partial(_keep_known, model=model, text_at=documents.columns.index(text_column), min_score=min_score)
    return documents.mapInArrow(keep, documents.schema)


def is_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that training never sees.
    """
    documents = read_table(spark, tables, "documents")
    held_out = is_fold("doc_id", 4, 2)
    found = identify(documents, train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
