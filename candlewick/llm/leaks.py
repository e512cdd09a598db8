"""Benchmark leaks: passages of documents that nearly repeat a benchmark item.

Items and document windows of an item's size are turned into words.  A random
walk over a window repeats or passes each word by a random bit of the word and
the step; two windows a few edits apart then agree at most steps, so edit
distance becomes Hamming distance.  Sampling a few steps, again and again,
gives keys under which near windows meet.  Every meeting is confirmed by the
exact edit distance between the item and the document around the window.

A window can only be near an item if enough of its word triples occur in the
items of its size at all (each edit spoils at most three).  Windows that fail
this are not walked, which costs no match.  Benchmark items share passages with each
other and with everyday text, so windows start all along a run of known triples
and at every triple that begins an item, not only where the run begins.

Items of a few words have too little text for this and are found word for word.
Their words also occur in everyday text, so they count as leaked only where they
stand alone, as a sentence or a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import text as tx
from candlewick.sources.tables import read_table

MAX_EDITS = 0.2  # of an item's words
MIN_ITEM_WORDS = 8  # shorter items count only if no word is edited: with an edit they are everyday phrases
SAMPLED_STEPS = 3
REPEATS = 96  # finds nearly every item with up to 15% of its words edited, and about 97% at MAX_EDITS
BLOCK_CHARS = 8_000_000  # benchmark text searched in one pass over the documents
_SIZE_STEP = 1.15  # window sizes grow by this factor
_STARTS = 10  # windows start this often in a window's length, but at most at every second word
_GRAM = 3
_BITMAP_BITS = 22

# Words for matching: runs of letters and digits, so punctuation doesn't matter.
IS_BREAK = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])
# Scripts written without spaces: each character is a word.
_UNSPACED = "".join(rf"\p{{{script}}}" for script in (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Javanese Balinese Tai_Le New_Tai_Lue Tai_Tham "
    "Tai_Viet").split())
_SENTENCE_ENDS = r"[\n\r\t.!?:;…。！？：；\"“”„«»()\[\]|]+|\s[-–—]+\s"
_SPLIT = rf"([{_UNSPACED}])|[^\x00-\x7F\pL\pM\pN]"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    spaced = pc.replace_substring_regex(pc.utf8_lower(column), _SPLIT, r" \1 ")
    return tx.word_hashes(*tx.utf8(spaced), is_gap=IS_BREAK)


def _window_size(n_words: int) -> int:
    """The largest size of the grid of window sizes that an item fills."""
    size = MIN_ITEM_WORDS
    while max(size + 1, int(size * _SIZE_STEP)) <= n_words:
        size = max(size + 1, int(size * _SIZE_STEP))
    return size


def walk_keys(windows: np.ndarray) -> np.ndarray:
    """Keys of each window (rows of word hashes, 0 beyond the end), one for each repeat."""
    n, size = windows.shape
    rng = np.random.default_rng(size)
    steps = int(1.6 * size)
    sampled = np.stack([rng.permutation(steps) < SAMPLED_STEPS for _ in range(REPEATS)], 1)
    seeds = rng.integers(0, 1 << 63, (steps, REPEATS), dtype=np.uint64)
    padded = np.concatenate([windows, np.zeros((n, steps), np.uint64)], 1).ravel()
    at = np.repeat((np.arange(n) * (size + steps))[:, None], REPEATS, 1)
    keys = np.repeat(np.arange(REPEATS, dtype=np.uint64)[None] + np.uint64(size << 16), n, 0)
    for step in range(steps):
        word = padded[at]
        keys = np.where(sampled[step], tx.mix(keys ^ word), keys)
        at += (tx.mix(word ^ seeds[step]) >> np.uint64(63)).astype(np.int64)
    return keys


def edit_distance_within(item: np.ndarray, passage: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some run of words of ``passage``."""
    places = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (passage != word), out=new[1:])
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


class BenchmarkIndex:
    """Words and keys of a bounded block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        words, at = _words(pa.array(texts, pa.string()))
        self.items = [(i, words[a:b]) for i, a, b in zip(ids, at[:-1], at[1:], strict=True) if b > a]
        # Triples of each item; of a short item, the one run of all its words.
        grams = [tx.runs(w, np.array([0, len(w)]), _GRAM if len(w) >= MIN_ITEM_WORDS else len(w))[0]
                 for _, w in self.items]
        self.grams = np.unique(np.concatenate(grams)) if grams else np.zeros(0, np.uint64)
        self.bitmap = np.zeros(1 << _BITMAP_BITS, bool)
        self.bitmap[self.grams >> np.uint64(64 - _BITMAP_BITS)] = True
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {len(w) for _, w in self.items if len(w) < MIN_ITEM_WORDS}:
            members = np.array([k for k, (_, w) in enumerate(self.items) if len(w) == size])
            whole = np.concatenate([grams[k] for k in members])
            order = np.argsort(whole, kind="stable")
            self.short[size] = whole[order], members[order]
        self.keys: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.grams_of: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # all triples, and those that begin an item
        by_size: dict[int, list[int]] = {}
        for k, (_, w) in enumerate(self.items):
            if len(w) >= MIN_ITEM_WORDS:
                by_size.setdefault(_window_size(len(w)), []).append(k)
        for size, members in by_size.items():
            keys = walk_keys(np.stack([self.items[k][1][:size] for k in members]))
            order = np.argsort(keys.ravel(), kind="stable")
            self.keys[size] = keys.ravel()[order], np.repeat(members, REPEATS)[order]
            self.grams_of[size] = (np.unique(np.concatenate([grams[k] for k in members])),
                                   np.unique([grams[k][0] for k in members]))

    def search(self, column: pa.Array) -> list[tuple[int, int, int, int, int, bool]]:
        """Leaks in a column of texts: (row, item id, edits, words of the item, word where the window starts, and
        whether it is a short item that occurs only within other sentences)."""
        words, at = _words(column)
        grams, gram_at = tx.runs(words, at, _GRAM)
        known = self.bitmap[grams >> np.uint64(64 - _BITMAP_BITS)]
        maybe = np.flatnonzero(known)
        known[maybe] = np.isin(grams[maybe], self.grams)
        found = self._short_items(words, at)
        in_passing = set(found) - self._alone(column, {row for row, _ in found})
        places = np.flatnonzero(known)
        for size, (keys, members) in self.keys.items():
            own, heads = self.grams_of[size]
            starts = places[np.isin(grams[places], own)]
            if not len(starts):
                continue
            rows = np.searchsorted(gram_at, starts, "right") - 1
            largest = int(size * _SIZE_STEP) + 1
            needed = max(1, size - _GRAM + 1 - _GRAM * int(MAX_EDITS * largest))
            ends = np.minimum(starts + largest, gram_at[rows + 1])
            begins = np.append(True, (np.diff(starts) > 1) | (np.diff(rows) > 0))
            into_run = starts - np.maximum.accumulate(np.where(begins, starts, 0))
            tried = np.isin(grams[starts], heads) | (into_run % max(2, size // _STARTS) == 0)
            near = np.flatnonzero(tried & (np.searchsorted(starts, ends) - np.arange(len(starts)) >= needed))
            for part in np.array_split(near, len(near) // 4096 + 1):
                for window, k in self._meetings(words, at, starts[part] - gram_at[rows[part]] + at[rows[part]],
                                                rows[part], size, keys, members):
                    row, item = int(rows[part][window]), self.items[k]
                    start = int(starts[part][window] - gram_at[row] + at[row])
                    slack = int(MAX_EDITS * len(item[1])) + 1
                    low, high = max(at[row], start - 2 * slack), min(at[row + 1], start + len(item[1]) + 2 * slack)
                    edits = edit_distance_within(item[1], words[low:high])
                    if edits <= MAX_EDITS * len(item[1]) and (edits, start) < found.get((row, k), (edits + 1, 0)):
                        found[row, k] = edits, start
        return [(row, self.items[k][0], edits, len(self.items[k][1]), int(start - at[row]), (row, k) in in_passing)
                for (row, k), (edits, start) in sorted(found.items())]

    def _short_items(self, words: np.ndarray, at: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """Where each short item first occurs in a row, word for word: (row, item) to (0 edits, place)."""
        found = {}
        for size, (keys, members) in self.short.items():
            whole, whole_at = tx.runs(words, at, size)
            places = np.flatnonzero(self.bitmap[whole >> np.uint64(64 - _BITMAP_BITS)])
            low, high = np.searchsorted(keys, whole[places]), np.searchsorted(keys, whole[places], "right")
            places, low, high = places[high > low], low[high > low], high[high > low]
            rows = np.searchsorted(whole_at, places, "right") - 1
            for hit in np.unique(rows * len(keys) + low, return_index=True)[1]:
                row = int(rows[hit])
                for k in members[low[hit]:high[hit]]:
                    found[row, int(k)] = 0, int(places[hit] - whole_at[row] + at[row])
        return found

    def _alone(self, column: pa.Array, rows: set[int]) -> set[tuple[int, int]]:
        """Rows and short items that are one of the row's sentences or lines, or the whole text."""
        rows = np.array(sorted(rows), np.int64)
        texts = column.take(pa.array(rows))
        parts = pc.split_pattern_regex(texts, _SENTENCE_ENDS)
        sentences = pa.concat_arrays([pc.list_flatten(parts).cast(pa.string()), texts.cast(pa.string())])
        row_of = np.concatenate([rows[pc.list_parent_indices(parts).to_numpy()], rows])
        words, at = _words(sentences)
        counts = np.diff(at)
        whole, whole_at = tx.runs(words, at, MIN_ITEM_WORDS)  # of a shorter sentence, the one run of all its words
        found = set()
        for size, (keys, members) in self.short.items():
            own = np.flatnonzero(counts == size)
            runs = whole[whole_at[own]]
            low, high = np.searchsorted(keys, runs), np.searchsorted(keys, runs, "right")
            for hit in np.flatnonzero(high > low):
                found |= {(int(row_of[own[hit]]), int(k)) for k in members[low[hit]:high[hit]]}
        return found

    @staticmethod
    def _meetings(words: np.ndarray, at: np.ndarray, starts: np.ndarray, rows: np.ndarray, size: int,
                  keys: np.ndarray, members: np.ndarray) -> list[tuple[int, int]]:
        """Windows and items that share a key."""
        if not len(starts):
            return []
        places = starts[:, None] + np.arange(size)
        inside = places < at[rows + 1][:, None]
        windows = np.where(inside, words[np.minimum(places, len(words) - 1)], np.uint64(0))
        own = walk_keys(windows).ravel()
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
        hit = np.flatnonzero(high > low)
        pairs = {(int(h) // REPEATS, int(k)) for h in hit for k in members[low[h]:high[h]]}
        return sorted(pairs)


def _indexes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of bounded size, each indexed for one pass over the documents."""
    items = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ids, texts, size = [], [], 0
    for row in items.where("id is not null and text is not null").orderBy("id", "text").toLocalIterator():
        if texts and size + len(row.text) > BLOCK_CHARS:
            yield BenchmarkIndex(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
    if texts:
        yield BenchmarkIndex(ids, texts)


def _find(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        found = index.value.search(batch.column("text"))
        rows, items, edits, sizes, places, in_passing = zip(*found, strict=True) if found else ([],) * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
             pa.array(edits, pa.int32()), pa.array(sizes, pa.int32()), pa.array(places, pa.int64()),
             pa.array(in_passing, pa.bool_())],
            names=["id", "item_id", "edits", "item_words", "word_at", "in_passing"])


def _keep(batches: Iterator[pa.RecordBatch], index: Broadcast,
          text_at: int) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches, text_at):
        clean = np.ones(part.num_rows, bool)
        clean[[row for row, *_, in_passing in index.value.search(part.column(text_at)) if not in_passing]] = False
        yield part.filter(pa.array(clean))


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item with at most ``MAX_EDITS`` of its words edited.

    One row per document row and item: ``id_column``, ``item_id``, ``edits``
    (least number found), ``item_words``, ``word_at`` (about where, in words) and
    ``in_passing``.  Case and punctuation don't count.  Null and empty texts hold
    nothing; items of fewer than ``MIN_ITEM_WORDS`` words are found only word for
    word, and null items or those without a word not at all.  ``in_passing`` marks
    such a short item that is nowhere a sentence or line of its own: no sign of a
    leak by itself.  In scripts without spaces each
    character is a word.
    Repeated document rows are answered one by one; repeated items too.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, item_id long, edits int, item_words int, word_at long, in_passing boolean"
    found = source.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_column, item_text_column):
        shared = source.sparkSession.sparkContext.broadcast(index)
        found = found.unionByName(source.mapInArrow(partial(_find, index=shared), schema))
    return found.withColumnRenamed("id", id_column)


def without_leaks(documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns, in one pass and without a shuffle.

    Documents that mention a short item only in passing stay.
    """
    for index in _indexes(benchmark, item_column, item_text_column):
        shared = documents.sparkSession.sparkContext.broadcast(index)
        documents = documents.mapInArrow(
            partial(_keep, index=shared, text_at=documents.columns.index(text_column)), documents.schema)
    return documents


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that repeats an item of the ``benchmark`` table, and which."""
    return find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
