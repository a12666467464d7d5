"""SimHash near-duplicates against a comparison of all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from skirmish.llm.common import components
from skirmish.llm.simhash import fingerprint_links, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and parent[j] < parent[i]:
                    parent[i], changed = parent[j], True
    return parent


def test_links_match_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(12)] + [0]
    for value in list(values):
        for _ in range(12):
            flips = rng.sample(range(64), rng.randint(1, 5))
            values.append(value ^ sum(1 << f for f in flips))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {(r.a, r.b) for r in links} == expected
    assert len(links) == len(expected)


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "Élan b", "a b\u00a0c", "a b c"]
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(250)]
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(70_000)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == plain_components(prints)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "z")], "doc_id long, text string")
    assert sorted(near_duplicates(docs).select("doc_id", "component_id").collect(), key=str) == sorted(
        [(None, 4), (4, 4), (4, 4), (None, None)], key=str)


def test_components_follow_long_chains(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(101, 130).select(F.lit(200).cast("long").alias("a"), F.col("id").alias("b"))
    found = {r.node: r.component for r in components(chain.union(star)).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 101 for i in [*range(101, 130), 200]}}
