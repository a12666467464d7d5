"""Shards of near-equal size through fixed virtual slots and a versioned slot-to-shard map."""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from skirmish.llm.common import stored
from skirmish.session import new_run_folder
from skirmish.sources.tables import read_table

#: Virtual slots. Fixed for the life of a data set: only the map from slots to shards changes.
SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def rebalance(owners: list[int], loads: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map so that the shards' loads are near equal; returns the new map.

    Each shard keeps its slots, largest first, as long as they fit the mean load; only the others
    move, each to the shard that is then emptiest. The work depends on the number of slots alone.
    """
    mean = sum(loads) / shards
    filled, moving, edited = [0] * shards, [], list(owners)
    for slot in sorted(range(len(loads)), key=lambda s: (-loads[s], s)):
        owner = owners[slot]
        if owner < shards and filled[owner] + loads[slot] <= mean:
            filled[owner] += loads[slot]
        else:
            moving.append(slot)
    emptiest = [(load, shard) for shard, load in enumerate(filled)]
    heapq.heapify(emptiest)
    for slot in moving:
        load, shard = heapq.heappop(emptiest)
        edited[slot] = shard
        heapq.heappush(emptiest, (load + loads[slot], shard))
    return edited


def slot_map(spark: SparkSession, owners: list[int], version: int) -> DataFrame:
    """One version of the map as rows (version, virtual_slot, shard)."""
    return spark.range(1).select(F.lit(version).alias("version"), F.posexplode(F.array(*map(F.lit, owners))).alias("virtual_slot", "shard"))


def newest_map(spark: SparkSession, folder: str) -> tuple[int, list[int]]:
    """Number and slot owners of the newest map stored in ``folder``; (0, []) if there is none yet."""
    try:
        versions = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    version = versions.agg(F.max("version")).first()[0]
    rows = versions.where(F.col("version") == version).orderBy("virtual_slot").collect()  # one row for each virtual slot
    return version, [row.shard for row in rows]


def assign_shards(docs: DataFrame, shards: int = 40, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards of near-equal bytes.

    A row's id and text checksum decide its virtual slot. Bytes are added up per slot, and the newest
    map in ``map_folder`` is edited to even out the shards, so that few rows move when documents or
    shards are added; the result is stored there as the next version and holds. Without a stored map,
    one that deals ``slots`` slots out in turn comes first; later calls keep its number of slots. ``slot`` numbers the rows of a shard from 0 without
    gaps. A null text has no bytes and checksum 0, null ids are hashed like any other, repeated rows
    each get a place, and an empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = map_folder or new_run_folder(spark, "slot-map")
    version, owners = newest_map(spark, folder)
    if not owners:
        version, owners = 1, [slot % shards for slot in range(slots)]
        slot_map(spark, owners, version).write.mode("append").parquet(folder)
    slots = len(owners)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"))
    rows = stored(rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")), "shard-rows")
    used = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    loads = [0] * slots
    for row in used.collect():  # at most one row for each virtual slot
        loads[row.virtual_slot] = row.bytes
    newest = slot_map(spark, rebalance(owners, loads, shards), version + 1)
    newest.write.mode("append").parquet(folder)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(newest.join(used, "virtual_slot").withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0))), "slot-starts")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(within)).join(places.select("virtual_slot", "version", "shard", "start"), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("start") + F.col("place") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return assign_shards(read_table(spark, data_dir, "documents"))
