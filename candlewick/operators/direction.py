"""The chance that a candle's close is followed by a higher one, learned from past candles.

An alternative to the fixed signal rules: a logistic regression over the same
indicators.  Time is cut into equal periods, and the model that scores a period
has seen only candles whose outcome was known before the period began.  So
every chance is one that could have been acted upon.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.outcomes import HORIZON

PERIODS = 5
REGULARISATION = 1e-4
ITERATIONS = 50


def features() -> dict[str, Column]:
    """Indicators without the price's own scale, each between fixed bounds; one that can't be computed is neutral."""
    def change(now: Column, before: Column) -> Column:
        share = F.coalesce(F.try_divide(now - before, F.abs(before)), F.lit(0.0))
        return F.when(F.isnan(share), 0.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share)))

    last = F.col("last_close")
    return {
        "over_short": change(last, F.col("sma_short")),
        "over_long": change(last, F.col("sma_long")),
        "climb": change(last, F.col("first_close")),
        "surge": change(F.col("vol_recent"), F.col("vol_avg")),
        "strength": F.coalesce(F.nanvl("rsi", F.lit(50.0)), F.lit(50.0)) / 100.0,
        "position": F.coalesce(F.nanvl("price_position", F.lit(0.5)), F.lit(0.5)),
    }


def examples(indicators: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Candles with a full frame, their features and their outcome ``horizon`` candles later.

    Columns symbol, window_start, the features, known_at (start of the later
    candle) and rose (1 if its close is higher, else 0); both are null while
    there is no later candle.  A candle meets its later one by symbol and candle
    number, so no task holds a whole symbol.
    """
    number, close = F.col("candle_number"), F.col("last_close")
    own = {"window_start": F.col("window_start"), "close": close, "full": F.col("sma_long").isNotNull(), **features()}
    later = {"known_at": F.col("window_start"), "later": close}
    types = {**dict.fromkeys([*own, "later"], "double"), "window_start": "timestamp", "known_at": "timestamp",
             "full": "boolean"}

    def row(at: Column, filled: dict[str, Column]) -> Column:
        return F.struct(at.alias("at"), *[filled.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    return (indicators.select("symbol", F.inline(F.array(row(number, own), row(number - horizon, later))))
            .groupBy("symbol", "at").agg(*[F.max(c).alias(c) for c in types]).where("full")
            .select("symbol", "window_start", *features(), "known_at", (F.col("later") > F.col("close")).cast("int")
                    .alias("rose")))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(features()), outputCol="_features").transform(rows)


def fit(known: DataFrame) -> LogisticRegressionModel:
    """Fit a model on :func:`examples` rows with an outcome; Spark spreads every pass over the rows."""
    return LogisticRegression(featuresCol="_features", labelCol="rose", regParam=REGULARISATION,
                              maxIter=ITERATIONS).fit(_assembled(known))


def chances(rows: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``chance``, from 0 to 1; null without a model."""
    if model is None:
        return rows.withColumn("chance", F.lit(None).cast("double"))
    scored = (model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
              .transform(_assembled(rows)))
    return scored.withColumn("chance", vector_to_array("_probability")[1]).drop("_features", "_probability")


def walk_forward(rows: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Score each period of :func:`examples` rows by a model of what was known before it; adds period and chance.

    ``rows`` is read once for each period, so it should be a stored table.  The
    chance is null in the first period, and wherever the outcomes known so far
    all point the same way.
    """
    first, last = rows.agg(F.min(F.unix_micros("window_start")), F.max(F.unix_micros("window_start"))).first()
    if first is None:
        return chances(rows.withColumn("period", F.lit(0)), None)
    width = (last - first) // periods + 1

    def period(time: str) -> Column:
        return F.floor((F.unix_micros(time) - first) / width).cast("int")

    cut = rows.withColumns({"period": period("window_start"), "_known": period("known_at")})
    outcomes = cut.where("rose is not null").groupBy("_known", "rose").count().collect()
    scored = []
    for k in range(periods):
        both = len({r.rose for r in outcomes if r["_known"] < k}) == 2
        model = fit(cut.where(F.col("_known") < k)) if both else None
        scored.append(chances(cut.where(F.col("period") == k), model))
    whole = scored[0]
    for part in scored[1:]:
        whole = whole.unionByName(part)
    return whole.drop("_known")


def reliability(scored: DataFrame, steps: int = 10) -> DataFrame:
    """How often the close rose for each range of chances, as a check of what a chance is worth.

    Columns chance_from, candles, mean_chance and rose_share; only candles with a chance and an outcome count.
    """
    step = F.least(F.floor(F.col("chance") * steps), F.lit(steps - 1))
    return (scored.where("chance is not null and rose is not null").groupBy((step / steps).alias("chance_from"))
            .agg(F.count("*").alias("candles"), F.avg("chance").alias("mean_chance"), F.avg("rose").alias("rose_share")))
