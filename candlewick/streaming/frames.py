"""Per-symbol trailing frames on a stream, kept as state across micro-batches.

Row frames over ``window_start`` are not available on streams, so a
stateful processor keeps, for every symbol, the last N candles (closes,
highs, lows, volumes), the number of candles taken so far and the latest
window taken.  Each new candle yields its frame; the indicator and rule
expressions that batch jobs use then apply unchanged.  Candles at or before
the latest window already taken (replays, or arrivals out of order) are
skipped and do not enter the state.  State has no expiry: a symbol's count
and frame survive restarts, so no symbol warms up twice.

State is keyed by a hash bucket of the symbol, not by the symbol itself.
Every key a micro-batch touches costs a few calls between the Python worker
and the state store, and a candle stream carries about one candle per
symbol per batch, so keying by symbol would make that cost grow with the
number of symbols.  A bucket holds the frames of its symbols in one value
(each frame is at most N candles), and a batch touches at most ``buckets``
keys.  The bucket count is part of the state layout: a query must restart
from its checkpoint with the same count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from candlewick.config import LOOKBACK, SHORT_WINDOW
from candlewick.schemas import FRAME

SYMBOL_STATE = StructType([
    StructField("symbol", StringType()),
    StructField("taken", LongType()),
    StructField("last_start", TimestampType()),
    StructField("closes", ArrayType(DoubleType())),
    StructField("highs", ArrayType(DoubleType())),
    StructField("lows", ArrayType(DoubleType())),
    StructField("volumes", ArrayType(DoubleType())),
])
STATE_NAME = "frames"
STATE = StructType([StructField("symbols", ArrayType(SYMBOL_STATE))])

# Number of state keys symbols are hashed into; fixed for the life of a checkpoint.
FRAME_BUCKETS = 256

# Ties among a micro-batch's candles for one window: first logged wins.
_TIE_ORDER = ["log_time", "topic_partition", "offset"]
# The candle columns kept in the state, in its order, and those a summary row carries.
_VALUES = ["close_price", "high_price", "low_price", "volume"]
_CANDLE = ["open_price", *_VALUES]
SUMMARIES = ["first_close", "last_close", "close_short", "close_sum", "volume_short", "volume_sum",
             "gain_sum", "loss_sum", "high_max", "low_min"]
SUMMARY_FRAME = StructType([*FRAME.fields[:3], *[StructField(name, DoubleType()) for name in [*_CANDLE, *SUMMARIES]]])
_SYMBOL_FIELDS = SYMBOL_STATE.fieldNames()

# The processor is shipped to Python workers by value, so executors need
# no installed copy of this package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TrailingFrames(StatefulProcessor):
    """Stateful processor turning each symbol's candles into trailing frames,
    keyed by symbol bucket."""

    def __init__(self, lookback: int = LOOKBACK, summaries: bool = False):
        self.lookback, self.summaries = lookback, summaries

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(STATE_NAME, STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        parts = list(rows)
        batch = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        order = ["symbol", "window_start"] + [c for c in _TIE_ORDER if c in batch.columns]
        batch = batch.sort_values(order, kind="stable")
        saved = self.state.get()
        frames = {f[0]: f for f in saved[0]} if saved is not None and saved[0] else {}
        # Of each symbol, the first candle of every window after the latest one taken.
        codes, names = pd.factorize(batch["symbol"], use_na_sentinel=False)
        names = [None if pd.isna(name) else name for name in names]
        starts = batch["window_start"].to_numpy()
        taken = np.ones(len(batch), bool)
        taken[1:] = (codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1])
        if any(name in frames for name in names):
            last = [pd.Timestamp(frames[name][2]) if name in frames else pd.NaT for name in names]
            last = np.array([t.to_datetime64() for t in last], "datetime64[us]")[codes]
            taken &= np.isnat(last) | (starts > last)
        if not taken.any():
            return
        batch, (codes, present) = batch[taken], np.unique(codes[taken], return_inverse=True)[::-1]
        names = [names[k] for k in present]
        yield self._frames(batch, codes, names, frames)

    def _frames(self, batch: pd.DataFrame, codes: np.ndarray, names: list, frames: dict) -> pd.DataFrame:
        """The frame of each row of ``batch``; ``codes`` are the places of the rows' symbols in ``names``."""
        n, past = self.lookback, self.lookback - 1
        sizes = np.bincount(codes)
        ends = np.cumsum(sizes)
        rank = np.arange(len(batch)) - (ends - sizes)[codes]
        before = [frames.get(name, (name, 0, None, [], [], [], [])) for name in names]
        kept = np.array([min(len(f[3]), past) for f in before])
        # One line of values per column: each symbol's last ``past`` candles, then its new ones.
        at = np.arange(len(batch)) + (codes + 1) * past
        lines = []
        for k, column in enumerate(_VALUES, 3):
            line = np.zeros(len(batch) + len(names) * past)
            line[at] = batch[column].to_numpy(float)
            for first, f, m in zip(ends - sizes + np.arange(len(names)) * past, before, kept):
                line[first + past - m:first + past] = f[k][len(f[k]) - m:]
            lines.append(line)
        for k, (name, f) in enumerate(zip(names, before)):
            end = at[ends[k] - 1] + 1
            size = min(n, int(kept[k] + sizes[k]))
            start = pd.Timestamp(batch["window_start"].iloc[ends[k] - 1]).to_pydatetime()
            frames[name] = (name, int(f[1] + sizes[k]), start, *[line[end - size:end].tolist() for line in lines])
        self.state.update(([tuple(f) for f in frames.values()],))
        out = {"symbol": batch["symbol"].to_numpy(), "window_start": batch["window_start"].to_numpy(),
               "candle_number": np.array([f[1] for f in before])[codes] + rank + 1}
        if self.summaries:
            out |= {name: batch[name].to_numpy() for name in _CANDLE} | self._summaries(lines, at)
        else:
            sizes = np.minimum(n, kept[codes] + rank + 1)
            out |= {name: [line[end - size:end] for end, size in zip(at + 1, sizes)]
                    for name, line in zip(("closes", "highs", "lows", "volumes"), lines)}
            out["open_price"] = batch["open_price"].to_numpy()
        return pd.DataFrame(out)

    def _summaries(self, lines: list[np.ndarray], at: np.ndarray) -> dict[str, np.ndarray]:
        """The summaries of the frames that end at ``at``, summed oldest first."""
        closes, highs, lows, volumes = ([line[at - back] for back in range(self.lookback - 1, -1, -1)] for line in lines)
        with np.errstate(invalid="ignore", over="ignore"):
            changes = [now - earlier for earlier, now in pairwise(closes)]
            # As in Spark, a change that is not a number ranks above 0.
            return {
                "first_close": closes[0], "last_close": closes[-1],
                "close_short": sum(closes[-SHORT_WINDOW:], 0.0), "close_sum": sum(closes, 0.0),
                "volume_short": sum(volumes[-SHORT_WINDOW:], 0.0), "volume_sum": sum(volumes, 0.0),
                "gain_sum": sum((np.where(d <= 0, 0.0, d) for d in changes), np.zeros(len(at))),
                "loss_sum": sum((np.where(d <= 0, np.abs(d), 0.0) for d in changes), np.zeros(len(at))),
                "high_max": np.maximum.reduce(highs), "low_min": np.minimum.reduce(lows),
            }

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        """Take over the frames of symbols this key has none of; a key's rows may come in several calls."""
        saved = self.state.get()
        frames = list(saved[0]) if saved is not None and saved[0] else []
        given = zip(*[initialState[name].tolist() for name in _SYMBOL_FIELDS])
        frames += [(symbol, int(taken), pd.Timestamp(last).to_pydatetime(), *([float(x) for x in v][-self.lookback:] for v in values))
                   for symbol, taken, last, *values in given]
        self.state.update((frames,))

    def close(self) -> None:
        pass


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).alias("_bucket")


def frames_left(carried: DataFrame) -> DataFrame:
    """What earlier candles left (:mod:`candlewick.operators.carried`) in the layout of the stream's state."""
    past = F.col("candles")
    return carried.select(
        "symbol", "taken", F.element_at(past, -1)["window_start"].alias("last_start"), past["close_price"].alias("closes"),
        past["high_price"].alias("highs"), past["low_price"].alias("lows"), past["volume"].alias("volumes"))


def saved_frames(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The frames that a stopped job keeps in its checkpoint, one row per symbol."""
    state = spark.read.format("statestore").option("stateVarName", STATE_NAME).load(checkpoint)
    return state.select(F.inline("value.symbols"))


def stream_frames(candles: DataFrame, lookback: int = LOOKBACK, buckets: int = FRAME_BUCKETS,
                  before: DataFrame | None = None, summaries: bool = False) -> DataFrame:
    """Trailing frames of a candle stream, one row per candle taken.

    ``before`` holds frames to start with, one row per symbol, from
    :func:`frames_left` or :func:`saved_frames`.  A new stream then goes on from
    them.  Spark reads them in the first micro-batch only; a restarted stream
    goes on from its checkpoint.

    ``summaries`` gives the candle and the summaries of its frame
    (:func:`candlewick.operators.indicators.summaries_from_arrays`) in place of
    the four arrays, which cost more to pass on than to sum up.  They count only
    once a symbol has ``lookback`` candles.
    """
    keep = ["symbol", "window_start", *_VALUES]
    keep += [c for c in _TIE_ORDER if c in candles.columns]
    opened = F.col("open_price") if "open_price" in candles.columns else F.lit(None).cast("double").alias("open_price")
    initial = None if before is None else before.select(_bucket(buckets), *_SYMBOL_FIELDS).groupBy("_bucket")
    frames = candles.select(_bucket(buckets), *keep, opened).groupBy("_bucket").transformWithStateInPandas(
        statefulProcessor=TrailingFrames(lookback, summaries), outputStructType=SUMMARY_FRAME if summaries else FRAME,
        outputMode="Append", timeMode="None", initialState=initial)
    if not summaries:
        return frames
    # A sum over infinite prices may be NaN, which pandas hands over as null.
    return frames.withColumns({name: F.coalesce(name, F.lit(float("nan"))) for name in SUMMARIES})
