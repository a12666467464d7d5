"""Shard sizes, gapless places and edits of the slot map."""

import random
import zlib

from pyspark.sql import functions as F

from skirmish.llm.sharding import assign_shards, rebalance


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(2)
    texts = [None, "", "ü" * 5000] + ["same text"] * 700 + ["x" * rng.randint(0, 400) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    rows = assign_shards(docs, shards=8, slots=512).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        shards.setdefault(r.shard, []).append(r)
    assert sorted(shards) == list(range(8))
    assert all(sorted(r.slot for r in held) == list(range(len(held))) for held in shards.values())
    sizes = [sum(r.size for r in held) for held in shards.values()]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)


def test_rebalancing_moves_few_slots():
    rng = random.Random(4)
    loads = [rng.randint(1, 100) for _ in range(400)]
    even = rebalance([slot % 10 for slot in range(400)], loads, 10)
    moved = lambda edited: sum(load for load, a, b in zip(loads, even, edited) if a != b)
    assert moved(rebalance(even, loads, 10)) < 0.03 * sum(loads)
    grown = rebalance(even, loads, 11)
    assert moved(grown) < 0.12 * sum(loads)  # a new shard needs a share of 1 / 11
    totals = [sum(load for load, shard in zip(loads, grown) if shard == s) for s in range(11)]
    assert max(totals) - min(totals) <= max(loads)
    shrunk = rebalance(even, loads, 9)
    assert max(shrunk) == 8


def test_later_calls_edit_the_stored_map(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 300).cast("int")).alias("text"))
    folder = str(tmp_path / "map")
    before, after = ({r.doc_id: r for r in assign_shards(docs, shards, 512, folder).collect()} for shards in (8, 9))
    assert {r.map_version for r in before.values()} == {2} and {r.map_version for r in after.values()} == {3}
    assert {r.shard for r in after.values()} == set(range(9))
    assert sum(before[i].shard != after[i].shard for i in before) < 0.2 * len(before)  # a new shard needs a share of 1 / 9


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert assign_shards(spark.createDataFrame([], schema)).count() == 0
    rows = assign_shards(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], schema), shards=1).collect()
    assert sorted(r.slot for r in rows) == [0, 1, 2]
