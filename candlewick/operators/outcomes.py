"""What signals and rules were worth: positions taken by signals, and the price change after each rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import rules as R

HORIZON = 10  # candles
BULLISH_RULES = (1, 2, 3, 4)


def positions(signals: DataFrame) -> DataFrame:
    """Positions bought at BUY and sold at the next SELL, one row each.

    ``signals`` carries ``candle_number`` beside the signal columns.  BUY while
    a position is open and SELL while none is change nothing, so only the rows
    where the two alternate matter.  Repeats are removed within each day first;
    what is then ordered per symbol is one row per change of mind, not its
    whole history.  A position still open at the end has no exit.
    """
    turns = (signals.where(F.col("signal").isin("BUY", "SELL"))
             .select("symbol", "window_start", "candle_number", "signal", "current_price"))
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    by_day = Window.partitionBy("symbol", F.to_date("window_start")).orderBy("window_start")
    for order in (by_day, by_symbol):
        turns = (turns.withColumn("_before", F.lag("signal").over(order))
                 .where(~F.col("signal").eqNullSafe(F.col("_before"))).drop("_before"))
    following = {name: F.lead(name).over(by_symbol) for name in ("window_start", "current_price", "candle_number")}
    entry, leave = F.col("current_price"), F.col("exit_price")
    return (turns.select("symbol", "signal", F.col("window_start").alias("entry_window"), "current_price",
                         following["window_start"].alias("exit_window"),
                         following["current_price"].alias("exit_price"),
                         (following["candle_number"] - F.col("candle_number")).alias("candles_held"))
            .where("signal = 'BUY'")
            .select("symbol", "entry_window", entry.alias("entry_price"), "exit_window", "exit_price", "candles_held",
                    (F.try_divide(leave - entry, entry) * 100.0).alias("return_pct")))


def summary(positions: DataFrame) -> DataFrame:
    """How many positions were opened, closed and won, and the mean return of the closed ones: always one row."""
    closed = F.col("exit_window").isNotNull()
    return positions.agg(F.count("*").alias("positions"), F.count_if(closed).alias("closed"),
                         F.count_if(closed & (F.col("return_pct") > 0)).alias("wins"),
                         F.avg(F.when(closed, F.col("return_pct"))).alias("mean_return"))


def rule_outcomes(indicators: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """How the close moved in the ``horizon`` candles after each rule fired: always eight rows.

    ``judged`` counts the firings with a later candle and a close other than 0,
    ``hits`` those where the price moved the rule's way.  A candle meets its
    later one by symbol and candle number, so no task holds a whole symbol.
    """
    fired = F.lit(0)
    for rule, condition in R.rule_conditions().items():
        fired = fired + condition.cast("int") * (1 << rule)
    number, close = F.col("candle_number"), F.col("last_close")
    no_price = F.lit(None).cast("double")
    as_itself = F.struct(number.alias("at"), fired.alias("fired"), close.alias("close"), no_price.alias("later"))
    as_outcome = F.struct((number - horizon).alias("at"), F.lit(0).alias("fired"), no_price.alias("close"),
                          close.alias("later"))
    change = F.try_divide(F.col("later") - F.col("close"), F.col("close")) * 100.0
    changes = (indicators.select("symbol", F.inline(F.array(as_itself, as_outcome)))
               .groupBy("symbol", "at")
               .agg(F.max("fired").alias("fired"), F.max("close").alias("close"), F.max("later").alias("later"))
               .select("fired", change.alias("change")))
    moved, scores = F.col("change"), []
    for rule in R.REASONS:
        on = F.col("fired").bitwiseAND(F.lit(1 << rule)) != 0
        hit = moved > 0 if rule in BULLISH_RULES else moved < 0
        scores.append(F.struct(
            F.lit(rule).alias("rule"), F.count_if(on).alias("fired"),
            F.count_if(on & moved.isNotNull()).alias("judged"), F.count_if(on & hit).alias("hits"),
            F.avg(F.when(on, moved)).alias("mean_change")))
    return changes.agg(F.array(*scores).alias("_scores")).select(F.inline("_scores"))
