"""What each of five document filters removes from a corpus, in every order of applying them.

A filter's worth depends on what runs before it: a document that fails two
filters is removed by the first and redundant for the second.  The audit
measures each document once and then counts all orders from the few
combinations of failed filters that occur.

The measuring pass is a transducer with two states, between words and inside
one.  A table gives the events of every state and byte of UTF-8 text: a word
starts or ends, a code point begins, a capital or a symbol is read.  The state
after a byte depends on that byte alone, so the pass can be cut anywhere and
runs over whole columns at once.  The word spans it reports go into a hash
table that compares the words themselves, so distinct words are counted
exactly.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import text as tx
from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table

# A: too few words.  B: too few distinct words.  C: too many capitals.  D: holds a symbol of markup or code.
# E: repeats the text of a document with a smaller id.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"

_GAP, _WORD = 0, 1
_STARTS, _ENDS, _POINT, _CAPITAL, _SYMBOL = 1, 2, 4, 8, 16
_PIECE_BYTES = 1 << 20
_CHUNKS = 8  # of eight bytes, compared column-wise; what a word has beyond them is compared on its own


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and the events of each state and byte."""
    after = np.where(tx.IS_SPACE, _GAP, _WORD).astype(np.uint16)
    byte = np.arange(256)
    common = np.where(byte & 0xC0 != 0x80, _POINT, 0)
    common[ord("A"):ord("Z") + 1] |= _CAPITAL
    common[list(SYMBOLS)] |= _SYMBOL
    events = np.stack([common | np.where(after == _WORD, _STARTS, 0), common | np.where(after == _GAP, _ENDS, 0)])
    return after, events.astype(np.uint8).ravel()


_AFTER, _EVENTS = _tables()


def read_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """One pass over texts that lie end to end: each text's number of points, capitals and symbols, and where
    all words start and end."""
    counts = {event: np.zeros(len(offsets) - 1, np.int64) for event in (_POINT, _CAPITAL, _SYMBOL)}
    starts, ends = [], []
    first_bytes = offsets[:-1][np.diff(offsets) > 0]
    for low in range(0, len(data), _PIECE_BYTES):
        piece = data[low:low + _PIECE_BYTES]
        state = np.empty(len(piece), np.uint16)
        state[0] = _AFTER[data[low - 1]] if low else _GAP
        state[1:] = _AFTER[piece[:-1]]
        begun = first_bytes[np.searchsorted(first_bytes, low):np.searchsorted(first_bytes, low + len(piece))]
        ends.append(begun[(state[begun - low] == _WORD) & (begun > 0)])  # the end of a text ends its last word
        state[begun - low] = _GAP
        events = _EVENTS[(state << np.uint16(8)) | piece]
        inside = np.clip(offsets - low, 0, len(piece))
        for event, found in counts.items():
            found += np.diff(np.searchsorted(np.flatnonzero(events & event), inside))
        starts.append(np.flatnonzero(events & _STARTS) + low)
        ends.append(np.flatnonzero(events & _ENDS) + low)
    if len(data) and _AFTER[data[-1]] == _WORD:
        ends.append(np.array([len(data)]))
    none = [np.zeros(0, np.int64)]
    return counts, np.concatenate(starts or none), np.sort(np.concatenate(ends or none))


class _Spans:
    """Words as spans of a byte array, hashed and compared eight bytes at a time."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.sizes = data, starts, ends - starts
        padded = np.concatenate([data, np.zeros(8 * _CHUNKS + 8, np.uint8)])
        self.eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        self.masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def chunk(self, words: np.ndarray, k: int) -> np.ndarray:
        return self.eights[self.starts[words] + 8 * k] & self.masks[np.clip(self.sizes[words] - 8 * k, 0, 8)]

    def rest(self, word: int) -> memoryview:
        start = self.starts[word]
        return self.data[start + 8 * _CHUNKS:start + self.sizes[word]].data

    def hashes(self) -> np.ndarray:
        out = tx.mix(self.sizes.astype(np.uint64))
        for k in range(_CHUNKS):
            longer = np.flatnonzero(self.sizes > 8 * k)
            out[longer] = tx.mix(out[longer] ^ self.chunk(longer, k))
        for word in np.flatnonzero(self.sizes > 8 * _CHUNKS):
            out[word] ^= np.uint64(zlib.crc32(self.rest(word)))
        return out

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = self.sizes[a] == self.sizes[b]
        for k in range(_CHUNKS):
            longer = np.flatnonzero(same & (self.sizes[a] > 8 * k))
            same[longer] = self.chunk(a[longer], k) == self.chunk(b[longer], k)
        for pair in np.flatnonzero(same & (self.sizes[a] > 8 * _CHUNKS)):
            same[pair] = self.rest(a[pair]) == self.rest(b[pair])
        return same


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks the words that enter a hash table: one for each text and distinct word of it.

    A word looks at one slot after the other, until it finds a free one or its equal.
    """
    spans, n = _Spans(data, starts, ends), len(starts)
    size = 1 << max(2 * n, 2).bit_length()
    table = np.full(size, -1, np.int64)
    slots = (tx.mix(spans.hashes() + texts.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
    entered = np.zeros(n, bool)
    waiting = np.arange(n)
    while len(waiting):
        at = slots[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        owner = table[at]
        entered[waiting[owner == waiting]] = True
        known = (owner == waiting) | (texts[owner] == texts[waiting])
        compared = np.flatnonzero(known & (owner != waiting))
        known[compared] = spans.equal(owner[compared], waiting[compared])
        waiting = waiting[~known]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    return entered


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        data, offsets = tx.utf8(batch.column("text"))
        counts, starts, ends = read_texts(data, offsets)
        word_offsets = np.searchsorted(starts, offsets)
        words = np.diff(word_offsets)
        texts = np.repeat(np.arange(len(words)), words)
        distinct = np.bincount(texts[distinct_words(data, starts, ends, texts)], minlength=len(words))
        conditions = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words,
                      100 * counts[_CAPITAL] > MOST_CAPITALS_PERCENT * counts[_POINT], counts[_SYMBOL] > 0)
        failed = sum(np.int32(1 << k) * condition for k, condition in enumerate(conditions))
        digests = [hashlib.blake2b(data[a:b].data, digest_size=16).digest()
                   for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), pa.array(digests, pa.binary()),
             pa.array(failed.astype(np.int32))], names=["id", "part", "digest", "failed"])


def _orders() -> tuple[list[str], np.ndarray, dict[str, np.ndarray]]:
    """All orders and steps, the filter of each, and which combinations of failed filters each count takes."""
    names, filters, earlier = [], [], []
    for order in permutations(range(len(FILTERS))):
        for step, k in enumerate(order):
            names.append("".join(FILTERS[i] for i in order))
            filters.append(k)
            earlier.append(sum(1 << i for i in order[:step]))
    combination = np.arange(1 << len(FILTERS))
    own, before = (1 << np.array(filters))[:, None], np.array(earlier)[:, None]
    fails, gone = combination & own != 0, combination & before != 0
    return names, np.array(filters), {
        "kept": ~fails & ~gone, "removed": fails & ~gone, "redundant": fails & gone,
        "unique_fails": np.broadcast_to(combination == own, fails.shape)}


def _count_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, filters, takes = _orders()
    takes = {name: taken.astype(np.int64) for name, taken in takes.items()}
    steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(names) // len(FILTERS))
    for batch in batches:
        for part, combinations in zip(batch.column("part"), batch.column("combinations"), strict=True):
            found = np.zeros((3, 1 << len(FILTERS)), np.int64)
            for c in combinations.as_py():
                found[:, c["failed"]] = c["documents"], c["good"], c["toxic"]
            counts = {name: taken @ found[0] for name, taken in takes.items()}
            counts["good_lost"], counts["toxic_lost"] = takes["removed"] @ found[1], takes["removed"] @ found[2]
            by_filter = np.array([counts["removed"][filters == k].sum() for k in range(len(FILTERS))])
            counts["shapley"] = by_filter[filters]
            yield pa.RecordBatch.from_pydict(
                {"part": [part.as_py()] * len(names), "filter_order": names, "step": steps, **counts})


def audit_filters(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "source") -> DataFrame:
    """Count, for every part of a corpus, what each filter removes at each step of each order.

    One row per part, order and step (from 1), zeros included: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its
    filter but were removed before), ``unique_fails`` (they fail no other),
    ``good_lost`` and ``toxic_lost`` (removed, with ``quality`` or ``toxic`` 1 in
    ``labels``), and ``shapley``, the filter's removals summed over all orders.

    A null text is empty, a null part the empty string.  A document without an
    id repeats none and has no labels.  Rows with the same id are documents of
    their own and do not count as copies of each other.  Of a label that comes
    more than once, one 1 is enough.  No documents give no rows.
    """
    facts = stage(documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.col(text_column).alias("text")).mapInArrow(_measure, "id long, part string, digest binary, failed int"),
        "filter-facts")
    first = facts.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeats = F.when(F.col("first").isNull() & F.col("id").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    combinations = (facts.join(first, ["digest", "id"], "left").join(known, "id", "left")
                    .groupBy("part", F.col("failed").bitwiseOR(repeats).alias("failed"))
                    .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                         F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return (combinations.groupBy("part")
            .agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("combinations"))
            .mapInArrow(_count_orders, "part string, filter_order string, step int, kept long, removed long, "
                        "redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of the ``documents`` table by source, with the ``labels`` table."""
    return audit_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
