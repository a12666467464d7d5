"""Steps that several text operators share: stored intermediate tables and connected components, portions of text, mixed numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.session import new_run_folder, write_settings


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from the written copy, also after an executor is lost,
    and read only the columns they need. The shuffle files of the step are removed at once.
    """
    path = new_run_folder(df.sparkSession, name)
    with write_settings(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(texts: list[str], characters: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about so many characters together, to bound the memory for what is derived from them."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held >= characters or end == len(texts):
            yield start, end
            start, held = end, 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node reachable. Each pass hangs the larger, then the
    smaller neighbours of every node below its smallest neighbour, which shrinks long
    chains by a constant factor; the links stay distributed and are stored after each pass.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = stored(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b")).distinct())
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())
        links = stored(small, "links")


def fresh(df: DataFrame, *names: str) -> list[str]:
    """The names, each extended until it differs from every column of ``df``."""
    taken = {column.lower() for column in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
