"""Benchmark decontamination: word n-grams seed Smith-Waterman alignments with test items."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from skirmish.llm.common import fresh, stored
from skirmish.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Words in a seed.
SEED_WORDS = 3
#: Alignment scores: equal words, different words, a word left out on either side.
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of the item's perfect score from which a passage counts as a copy.
MIN_SCORE = 0.5
#: Test items searched for at a time; more are handled in further passes over the documents.
BLOCK_ITEMS = 20_000
HITS = ArrayType(StructType([StructField("item_id", LongType()), StructField("score", DoubleType()),
                             StructField("first_word", IntegerType()), StructField("last_word", IntegerType())]))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in ``passage``."""
    row, best, end, steps = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0, -GAP * np.arange(len(passage) + 1)
    for word in item:
        reached = np.maximum(row + GAP, 0)
        reached[1:] = np.maximum(reached[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(reached + steps) - steps  # words of the passage left out
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


class Benchmark:
    """A block of test items with their seeds: all their word n-grams, as an edit can replace any word."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        self.number: dict[str, int] = {}
        self.items: dict[int, np.ndarray] = {}
        self.seeds: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = [self.number.setdefault(word, len(self.number)) for word in words]
            self.items[item_id] = np.array(ids)
            size = min(SEED_WORDS, len(words))
            for i in range(len(words) - size + 1):
                self.seeds[tuple(ids[i:i + size])].append((item_id, i))
        self.sizes = sorted({len(seed) for seed in self.seeds})

    def copies(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """(item_id, score, first word, last word) of every test item that stands in the text."""
        ids = np.fromiter((self.number.get(word, -1) for word in words_of(text)), dtype=np.int64)
        found = defaultdict(set)
        for size in self.sizes:
            known = np.flatnonzero(np.logical_and.reduce([ids[i:len(ids) - size + 1 + i] >= 0 for i in range(size)])) if len(ids) >= size else []
            for place in known:
                for item_id, i in self.seeds.get(tuple(ids[place:place + size].tolist()), ()):
                    found[item_id].add(int(place) - i)
        return [hit for item_id, starts in found.items() if (hit := self._best(item_id, sorted(starts), ids))]

    def _best(self, item_id: int, starts: list[int], ids: np.ndarray) -> tuple[int, float, int, int] | None:
        """Align around the seeds' places; nearby ones share an alignment."""
        item, best, reach = self.items[item_id], None, -1
        for start in starts:
            if start <= reach:
                continue
            slack = len(item) // 2 + 1
            first = max(0, start - slack)
            score, end = align(ids[first:start + len(item) + 2 * slack], item)
            reach = start + slack // 2
            share = score / (MATCH * len(item))
            if share >= MIN_SCORE and (best is None or share > best[1]):
                best = item_id, share, max(first, first + end - len(item)), first + end - 1
        return best


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The test items (item_id, text) in blocks of at most BLOCK_ITEMS."""
    block: list[tuple[int, str]] = []
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator()
    for row in rows:
        block.append((row.item_id, row.text))
        if len(block) == BLOCK_ITEMS:
            yield Benchmark(block)
            block = []
    if block:
        yield Benchmark(block)


def copies_in(text: str, block: Benchmark) -> Column:
    """Array of the block's test items that stand in a text column."""

    @F.pandas_udf(HITS)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([block.copies(text) for text in texts], dtype=object)

    return found(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) for every test item that a text holds a copy of.

    Copies may be edited: the local alignment of their words must reach half of the item's perfect
    score. Case and punctuation do not count. Texts or items that are null or without words match
    nothing, repeated rows of ``docs`` give repeated rows, repeated items count once, and either
    table may be empty. Other columns are ignored.
    """
    parts = [stored(docs.select("doc_id", F.inline(copies_in("text", block))), "benchmark-copies") for block in benchmark_blocks(benchmark)]
    result = parts[0] if parts else docs.sparkSession.createDataFrame([], StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *HITS.elementType.fields]))
    for part in parts[1:]:
        result = result.union(part)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a test item, with their columns."""
    kept, (found,) = docs, fresh(docs, "copies")
    for block in benchmark_blocks(benchmark):
        kept = kept.withColumn(found, copies_in("text", block)).where(F.size(found) == 0).drop(found)
    return kept


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of the benchmark's items in all documents."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
