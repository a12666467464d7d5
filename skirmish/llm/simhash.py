"""Near-duplicate documents by SimHash, found with pigeonring filtering."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.common import components, stored
from skirmish.sources.tables import read_table

BITS = 64


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text: each bit is the majority over the hashes of its word shingles.

    A-Z count as lower case and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # keeps the unpacked bits of a very long text small
        ones += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def _mask(start: int, end: int) -> int:
    """Bits start..end-1 counted from the highest, as a signed long."""
    value = ((1 << (end - start)) - 1) << (BITS - end)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct values of ``fingerprint`` that differ in 1..max_distance bits.

    The bits form a ring of max_distance + 1 segments. If two fingerprints are close, some
    segment starts a chain in which any first n segments differ in at most n - 1 bits: their
    proportional budget. So the first segment of the chain is equal, and so is at least one half
    of the second; both together are the join key. Pairs that break a longer chain's budget are
    dropped before the full distance is computed.
    """
    distinct = prints.select("fingerprint").distinct()
    count = max_distance + 1
    if count == 1:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    edges = [BITS * i // count for i in range(count + 1)]
    segment = [_mask(edges[i], edges[i + 1]) for i in range(count)]
    keys = []
    for i in range(count):
        start, end = edges[(i + 1) % count], edges[(i + 1) % count + 1]
        middle = (start + end) // 2
        for half in (_mask(start, middle), _mask(middle, end)):
            keys.append(F.struct(F.lit(i).alias("first"),
                                 F.lit(len(keys)).alias("kind"),
                                 F.col("fingerprint").bitwiseAND(F.lit(segment[i] | half)).alias("bits")))
    probes = distinct.select("fingerprint", F.inline(F.array(*keys)))
    left = probes.select("kind", "bits", "first", F.col("fingerprint").alias("a"))
    right = probes.select("kind", "bits", F.col("fingerprint").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differ) <= max_distance
    pairs = left.join(right, ["kind", "bits"]).where("a < b")
    return pairs.where(_chain_holds(differ, segment)).where(within).select("a", "b").distinct()


def _chain_holds(differ: Column, segment: list[int]) -> Column:
    """Whether every chain from segment ``first`` stays within its budget."""
    count, holds = len(segment), None
    for i in range(count):
        chain, mask = F.col("first") == i, 0
        for n in range(1, count):
            mask |= segment[(i + n - 1) % count]
            chain &= F.bit_count(differ.bitwiseAND(F.lit(mask))) <= n - 1
        holds = chain if holds is None else holds | chain
    return holds


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Equal fingerprints are one node,
    so copies never form pairs. Null and empty texts have fingerprint 0 and are linked like any
    other; a row without doc_id gets the component of its fingerprint, null if no linked row has
    an id. An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    linked = components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    nodes = stored(lowest.join(linked, "fingerprint", "left")
                   .select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")), "nodes")
    smallest = nodes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = nodes.join(smallest, "component").select("fingerprint", "component_id")
    return (prints.join(labels, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on 3-word shingles and at most 3 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
