"""Sharding by fixed virtual slots.

A record's text decides its slot, so equal texts stay together.  Bytes are added
up per slot, and a small versioned map says which shard holds each slot.
Rebalancing edits the map: slots stay where they are as long as their shard is
not overfull, and only the others move.

A slot that outweighs a shard's fair share, as one text repeated very often can
make it, is split into parts by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table, stored_table

SLOTS = 4096
PARTS = 64  # of an overweight slot
RECORD_OVERHEAD = 8
SLOT_MAP = "version int, slot int, part int, shard int, bytes long, n_rows long"


def record_bytes(text: str) -> Column:
    """Size of a record: the UTF-8 bytes of its text, none if null, and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def slot_of(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(SLOTS)).cast("int")


def part_of(record_id: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(1), record_id), F.lit(PARTS)).cast("int")


def slot_loads(records: DataFrame, shards: int) -> DataFrame:
    """Bytes and rows of each slot: columns slot, part, bytes, n_rows.

    ``part`` is -1 for a whole slot; one with more than a shard's share of the
    bytes or of the rows, as of many empty texts, is split.  The table has at most
    ``SLOTS + shards * PARTS`` rows, however many records there are.
    """
    totals = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))
    over_share = [F.col(load) > F.sum(load).over(Window.partitionBy()) / shards for load in ("bytes", "n_rows")]
    heavy = totals.select("slot", (over_share[0] | over_share[1]).alias("heavy"))
    return (records.join(F.broadcast(heavy), "slot")
            .groupBy("slot", F.when(F.col("heavy"), F.col("part")).otherwise(-1).alias("part"))
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows")))


def assign_slots(loads: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A new version of the slot map: columns version, slot, part, shard, bytes, n_rows.

    Slots are placed from the largest down, each in the shard with the fewest
    bytes.  With a ``previous`` map, a slot first stays in its shard if the
    shard, filled with its own slots from the largest down, still has room for
    it; so growing or rebalancing moves little more than the excess.
    """
    if previous is None:
        placed = loads.withColumns({"version": F.lit(1), "old": F.lit(None).cast("int")})
    else:
        version = previous.agg((F.max("version") + 1).alias("version"))
        latest = previous.join(version.select((F.col("version") - 1).alias("version")), "version")
        placed = (loads.join(latest.select("slot", "part", F.when(F.col("shard") < shards, F.col("shard")).alias("old")),
                             ["slot", "part"], "left").crossJoin(F.broadcast(version)))
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    filled = F.sum("bytes").over(Window.partitionBy("old").orderBy(F.desc("bytes"), "slot", "part"))
    placed = placed.withColumn("share", share).withColumn(
        "old", F.when(filled <= F.col("share") * 1.001, F.col("old")))

    entry = F.struct(F.col("old").isNull().alias("moves"), (-F.col("bytes")).alias("less"), "slot", "part", "old",
                     "bytes", "n_rows")
    ordered = placed.groupBy("version").agg(F.sort_array(F.collect_list(entry)).alias("slots"))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("chosen"))

    def place(state: Column, slot: Column) -> Column:
        emptiest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        shard = F.coalesce(slot["old"], emptiest)
        filled = F.transform(state["loads"], lambda load, k: load + F.when(k == shard, slot["bytes"]).otherwise(0))
        return F.struct(filled.alias("loads"), F.concat(state["chosen"], F.array(shard)).alias("chosen"))

    chosen = F.aggregate("slots", start, place, lambda state: state["chosen"])
    return (ordered.select("version", F.explode(F.arrays_zip("slots", chosen.alias("shard"))).alias("x"))
            .select("version", "x.slots.slot", "x.slots.part", "x.shard", "x.slots.bytes", "x.slots.n_rows"))


def keyed_records(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size, slot and part of every record."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return documents.select(
        F.col(id_column).alias("id"), record_bytes(text_column).alias("size"),
        F.crc32(F.col(text_column).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        slot_of(text).alias("slot"), part_of(F.col(id_column)).alias("part"))


def shard(documents: DataFrame, shards: int, previous: DataFrame | None = None, *, id_column: str = "doc_id",
          text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Place every record in a shard; returns (records, slot map).

    Records have columns id, size, text_crc32, shard, position (from 0 without
    gaps in each shard, equal texts side by side) and slot.  Null texts count
    as empty.  Repeated rows are placed one by one.
    """
    records = stage(keyed_records(documents, id_column, text_column), "records")
    slot_map = stage(assign_slots(slot_loads(records, shards), shards, previous), "slot-map")
    order = Window.partitionBy("shard").orderBy("slot", "part")
    offsets = slot_map.select(F.col("slot").alias("s"), F.col("part").alias("p"), "shard",
                              (F.sum("n_rows").over(order) - F.col("n_rows")).alias("offset"))
    # The map's size is fixed by SLOTS, PARTS and the number of shards.
    placed = records.join(F.broadcast(offsets), (F.col("slot") == F.col("s"))
                          & ((F.col("p") == -1) | (F.col("part") == F.col("p"))))
    within = Window.partitionBy("s", "p").orderBy("text_hash", "id")
    return placed.select("id", "size", "text_crc32", "shard",
                         (F.col("offset") + F.row_number().over(within) - 1).alias("position"), "slot"), slot_map


def reshard(documents: DataFrame, shards: int, maps: str, *, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Place every record by the newest slot map stored under the folder ``maps``, and store the next version there.

    The first call starts the folder.  Later ones, with other documents or
    another number of shards, move only slots of overfull or dropped shards.
    Two calls at once can't both store a version: the later one fails.  Returns
    the records of :func:`shard`; without documents no version is stored.
    """
    stored = stored_table(documents.sparkSession, maps, SLOT_MAP)
    last = stored.agg(F.max("version")).first()[0]
    records, slot_map = shard(documents, shards, None if last is None else stored, id_column=id_column,
                              text_column=text_column)
    if not slot_map.isEmpty():
        slot_map.drop("version").write.parquet(f"{maps.rstrip('/')}/version={(last or 0) + 1}")
    return records


def with_shard(documents: DataFrame, shards: int, previous: DataFrame | None = None, *, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """The documents with their ``shard``, which replaces a column of that name; texts are not shuffled."""
    keys = stage(keyed_records(documents, id_column, text_column).select("slot", "part", "size"), "records")
    slot_map = stage(assign_slots(slot_loads(keys, shards), shards, previous), "slot-map")
    text = F.coalesce(documents[text_column], F.lit(""))
    placed = documents.join(F.broadcast(slot_map), (slot_of(text) == slot_map["slot"]) & (
        (slot_map["part"] == -1) | (part_of(documents[id_column]) == slot_map["part"])))
    return placed.select([documents[c] for c in documents.columns if c != "shard"] + [slot_map["shard"]])


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; ``slot`` is the place within the shard."""
    records, _ = shard(read_table(spark, tables, "documents"), 24)
    return records.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                          F.col("slot").alias("virtual_slot"))
