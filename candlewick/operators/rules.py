"""Rule scoring: votes, decision, reasons, signal records and the text report.

Eight rules vote on each full frame, compared strictly on unrounded values:

====  =======  ======================================  ==============================
rule  side     condition                               reason text
====  =======  ======================================  ==============================
1     bullish  sma_short > sma_long                    SMA crossover bullish
2     bullish  momentum > 0.5                          Positive momentum (M%)
3     bullish  rsi < 30                                RSI oversold (R)
4     bullish  volume_increase and momentum > 0        Volume confirming uptrend
5     bearish  sma_short < sma_long                    SMA crossover bearish
6     bearish  momentum < -0.5                         Negative momentum (M%)
7     bearish  rsi > 70                                RSI overbought (R)
8     bearish  volume_increase and momentum < 0        Volume confirming downtrend
====  =======  ======================================  ==============================

"Crossover" compares the current levels only; it does not detect a crossing.
A null momentum fires none of rules 2, 4, 6 and 8.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.config import LOOKBACK
from candlewick.functions.numfmt import fixed_text, half_even, shortest_text
from candlewick.functions.timeparse import wall_clock_text

# Reason texts of rules 1-8 and the text used when none fires.
REASONS = {
    1: "SMA crossover bullish",
    2: "Positive momentum ({m}%)",
    3: "RSI oversold ({r})",
    4: "Volume confirming uptrend",
    5: "SMA crossover bearish",
    6: "Negative momentum ({m}%)",
    7: "RSI overbought ({r})",
    8: "Volume confirming downtrend",
}
NO_TREND = "No clear trend detected"
# Report marks per signal; any other signal (WAIT) gets the hourglass.
MARKS = {"BUY": "🟢", "SELL": "🔴", "HOLD": "🟡"}
WAIT_MARK = "⏳"
# Output rounding of the indicator record: places per field.
ROUNDING = {"sma_short": 4, "sma_long": 4, "momentum": 2, "rsi": 1, "price_position": 2}


def rule_conditions() -> dict[int, Column]:
    """The eight rule conditions over indicator columns, never null."""
    s, l = F.col("sma_short"), F.col("sma_long")
    m, r, v = F.col("momentum"), F.col("rsi"), F.col("volume_increase")
    raw = {
        1: s > l, 2: m > 0.5, 3: r < 30, 4: v & (m > 0),
        5: s < l, 6: m < -0.5, 7: r > 70, 8: v & (m < 0),
    }
    return {k: F.coalesce(c, F.lit(False)) for k, c in raw.items()}


def _points(conds: dict[int, Column], rules) -> Column:
    total = F.lit(0)
    for k in rules:
        total = total + conds[k].cast("int")
    return total


def with_votes(indicators: DataFrame) -> DataFrame:
    """Add ``rules`` (fired rule numbers, ascending) and each side's points."""
    conds = rule_conditions()
    fired = F.filter(F.array(*[F.when(c, F.lit(k)) for k, c in conds.items()]),
                     lambda x: x.isNotNull())
    return indicators.select("*", fired.alias("rules"),
                             _points(conds, (1, 2, 3, 4)).alias("bullish_points"),
                             _points(conds, (5, 6, 7, 8)).alias("bearish_points"))


def decision(bull: Column, bear: Column) -> Column:
    """BUY with at least two bullish points and more than bearish; SELL the
    mirror image; HOLD otherwise."""
    return (F.when((bull >= 2) & (bull > bear), F.lit("BUY"))
            .when((bear >= 2) & (bear > bull), F.lit("SELL"))
            .otherwise(F.lit("HOLD")))


def confidence(signal: Column, bull: Column, bear: Column) -> Column:
    """``min(0.5 + 0.15 * winning points, 0.95)`` to 2 places; 0.5 for HOLD."""
    def capped(points: Column) -> Column:
        return half_even(F.least(F.lit(0.5) + points * F.lit(0.15), F.lit(0.95)), 2)
    return (F.when(signal == "BUY", capped(bull)).when(signal == "SELL", capped(bear))
            .otherwise(F.lit(0.5)))


def reasons() -> Column:
    """Reason text of every fired rule, losing side included, in rule order;
    ``[No clear trend detected]`` when none fired."""
    conds = rule_conditions()
    m = fixed_text(F.col("momentum"), 2)
    r = fixed_text(F.col("rsi"), 1)

    def text(k: int) -> Column:
        template = REASONS[k]
        if "{m}" in template:
            head, tail = template.split("{m}")
            return F.concat(F.lit(head), m, F.lit(tail))
        if "{r}" in template:
            head, tail = template.split("{r}")
            return F.concat(F.lit(head), r, F.lit(tail))
        return F.lit(template)

    listed = F.filter(F.array(*[F.when(conds[k], text(k)) for k in sorted(conds)]),
                      lambda x: x.isNotNull())
    return F.when(F.size(listed) > 0, listed).otherwise(F.array(F.lit(NO_TREND)))


def _now_text(now) -> Column:
    if now is None:
        return wall_clock_text(F.current_timestamp())
    if isinstance(now, _dt.datetime):
        return F.lit(now.isoformat())
    return F.lit(str(now))


def rounded_indicators() -> Column:
    """The indicator record as signals carry it, each field rounded half-even."""
    return F.struct(*[half_even(F.col(c), p).alias(c) for c, p in ROUNDING.items()])


def warmup_reason(frame_number: Column, lookback: int) -> Column:
    return F.concat(F.lit("Collecting data ("), frame_number.cast("string"),
                    F.lit(f"/{lookback})"))


def signals(indicators: DataFrame, lookback: int = LOOKBACK, now=None,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """One signal record per candle.

    A symbol's first ``lookback - 1`` candles give ``WAIT`` with confidence
    0.0 and ``Collecting data (k/N)``.  Later candles give BUY, SELL or HOLD
    with reasons, the rounded indicators, the close as ``current_price`` and
    the evaluation time (``now``, or the wall clock) as zone-less ISO text.
    ``keep`` names input columns to carry along, such as the candle itself.
    """
    voted = with_votes(indicators)
    k = F.col("candle_number")
    full = k >= lookback
    bull, bear = F.col("bullish_points"), F.col("bearish_points")
    decided = decision(bull, bear)
    return voted.select(
        "symbol", "window_start", *keep,
        F.when(full, decided).otherwise(F.lit("WAIT")).alias("signal"),
        F.when(full, confidence(decided, bull, bear)).otherwise(F.lit(0.0)).alias("confidence"),
        F.when(~full, warmup_reason(k, lookback)).alias("reason"),
        F.when(full, reasons()).alias("reasons"),
        F.when(full, rounded_indicators()).alias("indicators"),
        F.when(full, F.col("last_close")).alias("current_price"),
        F.when(full, _now_text(now)).alias("timestamp"),
    )


def report(candles_with_signals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The text block the signal job prints for each candle and its signal.

    Line 1: the candle (prices to 4 places, volume to 2).  Line 2: mark,
    signal and whole-percent confidence.  WAIT rows stop there.  Then one
    line per reason, and a line with the rounded RSI and momentum and both
    moving averages to 4 places.  Lines are joined by line feeds.  ``keep``
    names input columns to carry along.
    """
    sig = F.col("signal")
    mark = F.lit(WAIT_MARK)
    for name, symbol in reversed(list(MARKS.items())):
        mark = F.when(sig == name, F.lit(symbol)).otherwise(mark)
    line1 = F.concat(F.lit("📥 "), F.col("symbol"), F.lit(" | O:"), fixed_text(F.col("open_price"), 4),
                     F.lit(" H:"), fixed_text(F.col("high_price"), 4),
                     F.lit(" L:"), fixed_text(F.col("low_price"), 4),
                     F.lit(" C:"), fixed_text(F.col("close_price"), 4),
                     F.lit(" | Vol:"), fixed_text(F.col("volume"), 2))
    line2 = F.concat(F.lit("   "), mark, F.lit(" "), sig, F.lit(" | Confidence: "),
                     fixed_text(F.col("confidence") * F.lit(100.0), 0), F.lit("%"))
    ind = F.col("indicators")

    def shown(c: str, places: int) -> Column:
        return F.coalesce(shortest_text(ind[c], places), F.lit("None"))

    reason_lines = F.transform(F.col("reasons"), lambda r: F.concat(F.lit("      → "), r))
    line4 = F.concat(F.lit("      📈 RSI:"), shown("rsi", 1), F.lit(" | Momentum:"),
                     shown("momentum", 2), F.lit("% | SMA:"), fixed_text(ind["sma_short"], 4),
                     F.lit("/"), fixed_text(ind["sma_long"], 4))
    tail = F.when(ind.isNotNull(), F.concat(
        F.lit("\n"),
        F.when(F.size("reasons") > 0,
               F.concat(F.array_join(reason_lines, "\n"), F.lit("\n"))).otherwise(F.lit("")),
        line4)).otherwise(F.lit(""))
    return candles_with_signals.select("symbol", "window_start", *keep,
                                       F.concat(line1, F.lit("\n"), line2, tail).alias("report"))
