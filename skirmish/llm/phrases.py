"""Phrases of words that stand together far more often than chance, mined in few passes over the texts.

A sample proposes phrases. A full pass then counts, exactly, the proposed phrases and their border: phrases
that are not proposed themselves though both their parts without the last and without the first word are.
Every frequent phrase that this pass did not count contains a frequent one of the border. Without any, nothing
is missing. Otherwise an expansion pass adds them to the proposal and counts all phrases made of parts that are
frequent or not yet counted, which closes the set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.llm.common import stored
from skirmish.sources.tables import read_table

LONGEST = 5
#: A proposal is a table of 2 ** BITS bits, one for the hash of each phrase. It has the same size (8 MB)
#: for any corpus; phrases that share a bit with a proposed one are merely counted too.
BITS = 26
#: Share of the texts in the sample, and the part of a phrase's expected count that proposes it.
SAMPLE, LENIENCE = 1 / 16, 0.35
#: Text counted at once, in bytes, and words whose hashes a task remembers at most.
PORTION, MEMORY = 1 << 22, 400_000

#: Upper to lower case for A-Z, tabs to spaces, and a byte that no text holds for the ends of pieces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
_STEP = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], dtype=np.uint64)
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


class Hashes:
    """128-bit hashes of words, as two rows of numbers, remembered by a task."""

    def __init__(self):
        self.known, self.table = {}, np.empty((2, 0), dtype=np.uint64)

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > MEMORY:
            self.__init__()
        if new := list(set(words).difference(self.known)):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, new)), dtype=np.uint64)
            self.table = np.concatenate((self.table, digests.reshape(-1, 2).T), axis=1)
        return self.table[:, np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))]


def _held(proposal: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the proposal has the phrases with these hashes."""
    place = hashes >> np.uint64(64 - BITS)
    return proposal[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1


def _phrase_counts(lang: str, texts: list[bytes], hashes: Hashes, new: np.ndarray | None, old: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts in some texts of one language: of all phrases, or of those that ``new`` adds to what ``old`` has counted.

    The full pass, without ``old``, also counts every word, and the empty phrase once for each word. The
    expansion pass takes parts that it counts itself for frequent, so that no longer phrase is left for another.
    """
    words = b"\xff".join(texts).translate(_PLAIN).replace(b"\xff", b" \xff ").split()
    seed = np.frombuffer(xxhash.xxh3_128_digest(lang.encode()), dtype=np.uint64)[:, None]
    word = hashes.of(words)
    inside = word[0] != hashes.of([b"\xff"])[0, 0]
    if new is not None and old is None:
        yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": b"", "a": 0, "b": 0, "n": int(inside.sum())}], _COUNTS)
    whole, phrase, factor, parts = inside, word * _STEP + seed, _STEP, ()
    for size in range(1, LONGEST + 1):
        if size > 1:
            factor = factor * _STEP
            whole = whole[:-1] & inside[size - 1:]
            phrase = phrase[:, :-1] + word[:, size - 1:] * factor
        named, wanted = np.zeros(len(whole), dtype=bool), whole
        if new is not None:
            held = [np.zeros(len(whole), dtype=bool) if table is None else _held(table, phrase[0]) for table in (new, old)]
            if size == 1:
                named, wanted = whole, whole & (old is None)
            else:
                border = [part[:-1] & part[1:] for part in parts]
                named, wanted = held[0], whole & ~held[1] & (held[0] | border[0] & ~border[1])
            if old is not None:
                named, held[0] = whole, held[0] | wanted
            parts = held
        at = np.flatnonzero(wanted)
        at = at[np.argsort(phrase[0, at])]
        a, b = phrase[:, at].view(np.int64)
        first = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[:len(at)])
        counts, a, b, at = np.diff(np.append(first, len(at))), a[first], b[first], at[first]
        for texted in (True, False):
            some = named[at] == texted
            n = int(some.sum())
            text = [b" ".join(words[i:i + size]) for i in at[some].tolist()] if texted else [None] * n
            yield pa.RecordBatch.from_arrays([pa.array([lang if texted else None] * n, pa.string()), pa.array(text, pa.binary()),
                                              pa.array(a[some]), pa.array(b[some]), pa.array(counts[some])], schema=_COUNTS)


def _counted(docs: DataFrame, new: np.ndarray | None = None, old: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, a, b, n): exact counts by the phrases' hashes; in the full pass only proposed phrases and words carry their text."""
    tables = docs.sparkSession.sparkContext.broadcast((new, old))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = Hashes(), {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                held.setdefault(lang, []).append(text := text.as_py())
                size += len(text)
                if size > PORTION:
                    for lang, texts in held.items():
                        yield from _phrase_counts(lang, texts, hashes, *tables.value)
                    held, size = {}, 0
        for lang, texts in held.items():
            yield from _phrase_counts(lang, texts, hashes, *tables.value)

    rows = docs.mapInArrow(count, "lang string, phrase binary, a long, b long, n long")
    return rows.groupBy("lang", "phrase", "a", "b").agg(F.sum("n").alias("n"))


def _proposal(phrases: DataFrame) -> np.ndarray:
    """The table of bits for the hashes ``a``, put together from at most 2 ** BITS / 32,768 rows."""
    place = F.shiftrightunsigned("a", 64 - BITS) + 1
    rows = (phrases.where("phrase is null or phrase <> X''").groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    table = np.zeros(1 << (BITS - 3), dtype=np.uint8)
    for bucket, bits in rows.collect():
        table[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return table


def frequent_phrases(docs: DataFrame, least: int = 100, sample: float = SAMPLE) -> DataFrame:
    """(lang, phrase, n) for every phrase of one to five words found ``least`` times or more in its language.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs; phrases lie within pieces, and all their places count. Null texts are empty, a null
    language is ``und``; repeated rows count each time; an empty table has no phrases. The empty phrase counts
    once for each word. The sample decides how many passes are needed, never the result.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    few = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(sample * (1 << 20)))
    proposed = _proposal(_counted(few).where(F.col("n") >= max(2, least * sample * LENIENCE)))
    counts = stored(_counted(docs, proposed).where(F.col("n") >= least), "phrases")
    found, frequent = counts.where("phrase is not null"), _proposal(counts)
    if (frequent & ~proposed).any():
        found = found.union(stored(_counted(docs, proposed | frequent, proposed).where(F.col("n") >= least), "phrases"))
    return found.select("lang", F.col("phrase").cast("string").alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of two to five words of each language that stand out most.

    A phrase found a times, cut into parts found l and r times among the n words of its language, scores
    1000 * a * n / (l * r), rounded down; its lowest-scoring cut counts, the earliest of equal ones. Phrases
    that always stand within one longer frequent phrase are left out. Returns (lang, rank, phrase, a, l, r,
    n, score), by score, a and phrase.
    """
    known = frequent_phrases(docs, least, sample)
    total = known.where("phrase = ''").select("lang", "n")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    inner = phrases.where("size(words) > 2").select("lang", F.col("a").alias("within"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where("within is null or within < a").drop("within")
    cuts = kept.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("*", part(F.lit(1), F.col("cut")).alias("head"), part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("tail"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    big = lambda name: F.col(name).cast("decimal(18,0)")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(total, "lang")
              .withColumn("over", big("a") * big("n") * F.lit(1000).cast("decimal(4,0)")).withColumn("under", big("l") * big("r"))
              .withColumn("score", F.expr("over div under")))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's phrases are first ranked in 64 parts, so that no task has to sort them all.
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order))
    ranked = best.withColumn("rank", part_rank).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most outstanding phrases of the documents in each language."""
    return collocations(read_table(spark, data_dir, "documents"))
