"""Mixing sources to target weights, with a limit on how often a document may repeat.

Targets follow from capped water-filling: all sources share the mix in
proportion to their weights, a source that would repeat more often than allowed
stops at its limit, and the others share the excess.  Documents are then
repeated whole, and a seeded part of each source once more, to meet its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096  # of the seeded order, to find where the extra copies of a source end


def n_words(text: Column | str) -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    The mix holds ``total_share`` times all sizes.  With sources in the order in
    which they reach their limits, the level ``target / weight`` of the
    unlimited ones is the largest that any split into limited and unlimited
    sources gives.
    """
    limit = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * float(total_share)
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    return (sizes.withColumn("limit", limit).withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("limit"), F.col("weight") * F.col("level")))
            .drop("limit", "level"))


def source_plan(documents: DataFrame, weights: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", total_share: float = 1.5, max_repeats: float = 2.0,
                seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How often to repeat each source's documents, as (plan, sized documents).

    The plan has one row per source: ``source``, ``source_size``, ``target``,
    ``copies`` (of every document) and ``extra_until`` (documents whose place in
    the seeded order is below it get one copy more).  ``weights`` has columns
    source and weight.  Only sizes are shuffled, never texts.
    """
    sized = stage(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), n_words(text_column).alias("size"),
        seeded_place(F.col(id_column), seed).alias("place")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    joined = sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = source_targets(joined, total_share, max_repeats)
    targets = stage(targets.withColumn(
        "copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "targets")

    # Find the place up to which documents fill the rest: first the bin, then the document in it.
    in_bin = F.floor(F.col("place") * BINS).cast("int")
    bins = sized.groupBy("source", in_bin.alias("bin")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bin")
    bins = bins.withColumn("until", F.sum("words").over(running)).withColumnRenamed("source", "of")
    reached = (bins.join(targets, F.col("of").eqNullSafe(F.col("source")))
               .where("until >= rest and until - words < rest").select("of", "bin", (F.col("until") - F.col("words"))
                                                                       .alias("before"), "rest"))
    last = sized.join(reached, F.col("source").eqNullSafe(F.col("of")) & (in_bin == F.col("bin")))
    inner = Window.partitionBy("of").orderBy("place", "id")
    # A document counts if its middle lies below the target, so the sum ends nearest to it.
    ends = (last.withColumn("middle", F.col("before") + F.sum("size").over(inner) - F.col("size") / 2)
            .groupBy("of").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("last"),
                               F.min("bin").alias("bin"))
            .select("of", F.coalesce(F.col("last") + 2.0 ** -41, F.col("bin") / BINS).alias("extra_until")))
    plan = (targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "copies", F.coalesce("extra_until", F.lit(0.0))
                    .alias("extra_until")))
    return stage(plan, "plan"), sized


def seeded_place(record_id: Column, seed: int) -> Column:
    """A document's place in [0, 1) in the seeded order of its source."""
    return F.pmod(F.xxhash64(F.lit(seed), record_id), F.lit(1 << 40)) / float(1 << 40)


def cycled_weights(documents: DataFrame, weights: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn.

    Sources are numbered in one task: their list is a catalogue, not data.
    """
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)
                          .cast("double").alias("weight"))


def mix(documents: DataFrame, weights: DataFrame, *, id_column: str = "doc_id", source_column: str = "source",
        seed: int = 0, **options) -> DataFrame:
    """The mixed corpus: every document as often as its source's plan says, with its own columns.

    A source without words, or missing from ``weights``, contributes nothing; a
    document without words has no effect on sizes and is repeated like the
    others of its source.  A null source is a source.  Rows that repeat an id
    have one place in the seeded order.
    """
    plan, _ = source_plan(documents, weights, id_column=id_column, source_column=source_column, seed=seed, **options)
    wanted = plan["copies"] + (seeded_place(documents[id_column], seed) < plan["extra_until"]).cast("long")
    joined = documents.join(plan, documents[source_column].eqNullSafe(plan["source"]))
    rows = joined.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"),
                         F.explode(F.array_repeat(F.lit(0), wanted.cast("int"))))
    return rows.select("row.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a mix takes that weighs the sources 3, 1, 2 in turn.

    The mix has 150% of all words and repeats no document more than twice.
    """
    documents = read_table(spark, tables, "documents")
    plan, sized = source_plan(documents, cycled_weights(documents, (3, 1, 2)))
    plan = plan.withColumnRenamed("source", "of")
    repeats = F.col("copies") + (F.col("place") < F.col("extra_until")).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * repeats).alias("taken"), repeats.alias("repeats")))
