"""Removal of long passages that occur more than once, through a graph of word runs.

Every window of ``window`` words is represented by one of the shorter word runs
in it, the one with the smallest hash.  These runs are the nodes of a sparse
De Bruijn graph; a text is a path through them, and the words from one node
through the next are an edge.  Equal windows hold the same node, so a window
whose node occurs once is unique.

A repeated node does not branch if it always stands between the same two edges.
A path of such nodes therefore repeats as a whole, and all windows in it are
decided without looking at them one by one.  What is left are windows next to a
branch or an end of a repeated passage.  They are looked up at their place in the
texts: a window repeats if its words, as a 128-bit hash, start anywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import text as tx
from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table

WINDOW_WORDS = 35
_OUTER = np.uint64(0xD6E8FEB86659FD93)  # marks an edge that begins or ends with its text
_ROW = np.uint64(0x9FB21C651E98DF25)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring values is, the first of equal ones."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = best[:-step], best[step:]
        best, reach = np.where(values[b] < values[a], b, a), reach + step
    return best


class Paths:
    """The windows of some texts, and the texts' paths through the graph."""

    def __init__(self, column: pa.Array, window: int):
        self.window, self.run = window, max(1, window // 3)
        self.words, self.offsets = tx.word_hashes(*tx.utf8(column), fold_case=False)
        self.hashed = tx.span_hasher(self.words)
        counts = np.maximum(np.diff(self.offsets) - window + 1, 0)
        self.rows = np.repeat(np.arange(len(counts)), counts)
        self.starts = np.arange(counts.sum()) + (self.offsets[:-1] - np.cumsum(counts) + counts)[self.rows]
        first = np.arange(max(len(self.words) - self.run + 1, 0))
        runs = self.hashed(first, first + self.run)
        own = _lowest(runs, window - self.run + 1)[self.starts] if len(self.starts) else self.starts
        self.places, self.node_of_window = np.unique(own, return_inverse=True)
        self.nodes = runs[self.places]
        self.node_rows = np.searchsorted(self.offsets, self.places, "right") - 1
        # Each node's edges: from the node before (or the text's start) through the node after (or its end).
        same = self.node_rows[1:] == self.node_rows[:-1]
        self.begins, self.finishes = self.offsets[self.node_rows], self.offsets[self.node_rows + 1]
        self.follows = np.zeros(len(self.places), bool)
        self.follows[1:] = same
        self.begins[1:][same] = self.places[:-1][same]
        self.finishes[:-1][same] = self.places[1:][same] + self.run

    def contexts(self) -> np.ndarray:
        """A hash of each node's two edges."""
        before, after = self.hashed(self.begins, self.places + self.run), self.hashed(self.places, self.finishes)
        before[~self.follows] ^= _OUTER
        after[~np.append(self.follows[1:], False)[:len(after)]] ^= _OUTER
        return tx.mix(before + tx.mix(after))

    def on_repeated_path(self, plain: np.ndarray) -> np.ndarray:
        """Windows within the path of their own node, where ``plain`` nodes repeat and do not branch.

        Equal windows have equal nodes and so equal paths: all of them are on it, or none.
        """
        joined = np.zeros(len(plain), bool)  # to the node before
        joined[1:] = plain[1:] & plain[:-1] & self.follows[1:]
        path = np.cumsum(~joined) - 1
        low = self.begins[np.flatnonzero(~joined)][path]
        high = self.finishes[np.flatnonzero(~np.append(joined[1:], False)[:len(plain)])][path]
        own = self.node_of_window
        return plain[own] & (low[own] <= self.starts) & (self.starts + self.window <= high[own])

    def window_hashes(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the words of some windows."""
        starts = self.starts[windows]
        again = tx.span_hasher(tx.mix(self.words ^ _OUTER))
        return self.hashed(starts, starts + self.window), again(starts, starts + self.window)


def _in_row(rows: np.ndarray, hashes: np.ndarray, column: pa.Array) -> np.ndarray:
    """Whether each hash is in its own row's list."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    listed = column.flatten().to_numpy().view(np.uint64)
    salt = tx.mix(np.arange(len(sizes)).astype(np.uint64) * _ROW)
    return np.isin(hashes ^ salt[rows], listed ^ np.repeat(salt, sizes))


def _nodes(batches: Iterator[pa.RecordBatch], window: int, contexts: bool) -> Iterator[pa.RecordBatch]:
    """Each text's distinct nodes, once for each context if these are asked for, and how often they occur in it."""
    for batch in tx.slices(batches, "text"):
        paths = Paths(batch.column("text"), window)
        context = paths.contexts() if contexts else np.zeros(len(paths.nodes), np.uint64)
        order = np.lexsort((context, paths.nodes, paths.node_rows))
        rows, nodes, context = paths.node_rows[order], paths.nodes[order], context[order]
        new = np.ones(len(order), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (nodes[1:] != nodes[:-1]) | (context[1:] != context[:-1])
        at = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(rows[at])), pa.array(tx.signed(nodes[at])),
             pa.array(tx.signed(context[at])), pa.array(np.diff(np.append(at, len(order))))],
            names=["key", "node", "context", "n"])


def _open_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each text whose node repeats, but which lie on no repeated path."""
    for batch in tx.slices(batches, "text"):
        paths = Paths(batch.column("text"), window)
        plain = _in_row(paths.node_rows, paths.nodes, batch.column("plain"))
        repeated = plain | _in_row(paths.node_rows, paths.nodes, batch.column("branching"))
        left = np.flatnonzero(repeated[paths.node_of_window] & ~paths.on_repeated_path(plain))
        a, b = paths.window_hashes(left)
        rows = paths.rows[left]
        order = np.lexsort((b, a, rows))
        rows, a, b = rows[order], a[order], b[order]
        new = np.ones(len(order), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        at = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(rows[at])), pa.array(tx.signed(a[at])), pa.array(tx.signed(b[at])),
             pa.array(np.diff(np.append(at, len(order))))], names=["key", "a", "b", "n"])


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        paths = Paths(batch.column("text"), window)
        gone = paths.on_repeated_path(_in_row(paths.node_rows, paths.nodes, batch.column("plain")))
        left = np.flatnonzero(~gone)
        gone[left] = _in_row(paths.rows[left], paths.window_hashes(left)[0], batch.column("windows"))
        covered = np.zeros(len(paths.words) + 1, np.int64)
        covered[paths.starts[gone]] += 1
        covered[paths.starts[gone] + window] -= 1
        kept = np.cumsum(covered)[:-1] == 0
        sizes = np.diff(paths.offsets)
        before = np.append(0, np.cumsum(~kept))
        removed = before[paths.offsets[1:]] - before[paths.offsets[:-1]]
        data, places = tx.utf8(batch.column("text"))
        texts = []
        for row, (start, end) in enumerate(zip(places[:-1], places[1:], strict=True)):
            words = data[start:end].tobytes().split()  # at the same white space
            if removed[row]:
                words = compress(words, kept[paths.offsets[row]:paths.offsets[row + 1]])
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Remove from every text the words of all windows that start more than once in the corpus.

    A window is ``window`` consecutive words of one document, a word a longest
    run without white space, taken as it is.  All occurrences go, the first one
    too, also those within one document.  Returns doc_id, n_words, n_removed and
    ``kept``, the other words joined by single spaces.

    A null text has no words.  Documents shorter than a window stay whole.  Each
    row is a document of its own: repeated rows repeat each other.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                             F.xxhash64(id_column, text_column).alias("key"))  # spreads equal texts
    # Two texts may share a key: what is known of their nodes and windows holds wherever these occur.
    nodes = "key long, node long, context long, n long"
    found = texts.select("key", "text").mapInArrow(partial(_nodes, window=window, contexts=True), nodes)
    repeated = stage(found.groupBy("node").agg(F.sum("n").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
                     .where("n > 1").select("node", (F.col("low") == F.col("high")).alias("plain")), "repeated-nodes")
    places = texts.select("key", "text").mapInArrow(partial(_nodes, window=window, contexts=False), nodes)
    listed = lambda condition, name: F.collect_list(F.when(condition, F.col("node"))).alias(name)
    known = stage(places.select("key", "node").join(repeated, "node").groupBy("key")
                  .agg(listed(F.col("plain"), "plain"), listed(~F.col("plain"), "branching")), "nodes-of-texts")

    windows = stage(texts.select("key", "text").join(known, "key").mapInArrow(
        partial(_open_windows, window=window), "key long, a long, b long, n long"), "open-windows")
    again = stage(windows.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 1").select("a", "b"), "repeated-windows")
    at = windows.select("key", "a", "b").join(again, ["a", "b"]).groupBy("key").agg(F.collect_list("a").alias("windows"))
    facts = known.select("key", "plain").join(at, "key", "left")
    return texts.join(facts, "key", "left").select("id", "text", "plain", "windows").mapInArrow(
        partial(_keep, window=window), "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each row of the ``documents`` table, with a digest in place of the text."""
    left = remove_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
