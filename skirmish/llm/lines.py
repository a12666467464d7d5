"""Line deduplication: exact repeats, and near-equal lines by a segment-partition edit-distance join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.common import fresh, stored
from skirmish.sources.tables import read_table

#: Characters that may be added, left out or changed between near-equal lines.
MAX_EDITS = 2
#: Shorter lines are compared for equality only: a few edits would change their meaning.
MIN_CHARS = 24
#: Up to so many hashes are broadcast to find the rows that have them; beyond it the rows are shuffled.
BROADCAST_HASHES = 500_000
LINE_SCHEMA = ["line_hash", "line_check"]


def numbered_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, line_hash, line_check) for every line with a word; the hashes identify the line."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    return lines.select("*", F.xxhash64("line").alias("line_hash"), F.xxhash64("line", F.lit(1)).alias("line_check"))


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a line cut into edits + 1 segments, the last ones longer by one."""
    count = edits + 1
    size, short = F.floor(length / count).cast("int"), count - length % count
    return i * size + F.greatest(i - short, F.lit(0)), size + F.when(short <= i, 1).otherwise(0)


def segment_keys(line: Column, edits: int) -> Column:
    """Hashes under which a line meets lines at most ``edits`` apart; it is indexed under the first edits + 1 of them.

    Of edits + 1 segments at least one survives all edits. In a line longer by ``more`` it stands
    shifted by at most the edits before it, and what follows it by at most the edits left, which
    bounds the starts to look up for each segment and length. Two near-equal lines thus share a key
    under which the shorter one is indexed. Lines have at least (edits + 1) ** 2 characters.
    """
    length = F.char_length(line)
    indexed, looked_up = [], []
    for more in range(edits + 1):
        for i in range(edits + 1):
            start, size = _segment(length - more, i, edits)
            for shift in range(max(-i, more - (edits - i)), min(i, more + edits - i) + 1):
                key = F.xxhash64(length - more, F.lit(i), F.substr(line, start + shift + 1, size))
                (looked_up if more or shift else indexed).append(key)
    return F.array(*indexed, *looked_up)


def pair_parity(characters: Column) -> Column:
    """256 bits in four numbers, each telling whether the neighbouring characters that fall to it are odd in number.

    An edit breaks up to two pairs of neighbours and makes up to two others, so it changes at most four bits.
    """
    bits = F.zip_with(characters, F.slice(characters, 2, F.size(characters)), lambda a, b: F.pmod(F.hash(a, b), F.lit(256)))
    flipped = lambda found, bit: found.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63))))
    return F.array(*(F.aggregate(F.filter(bits, lambda bit: F.shiftright(bit, 6) == part), F.lit(0).cast("long"), flipped) for part in range(4)))


def within_edits(left: Column, right: Column, edits: int) -> Column:
    """Whether two arrays of characters are at most ``edits`` (up to 4) edits apart, by banded bit-parallel steps.

    Only prefixes whose lengths differ by at most ``edits`` matter: each difference is a bit, and
    word d holds those that d edits can reach. All words lie side by side in one long. A character
    of ``right`` moves every bit at once: along equal characters, and from the word before by a
    change or an addition; then omissions are followed within the new words.
    """
    band, width = 2 * edits + 1, 2 * edits + 3
    words = range(edits + 1)
    every = sum(1 << d * width for d in words)
    inside = F.lit(every * ((1 << band) - 1) << 1).cast("long")
    either = lambda *bits: bits[0] if len(bits) == 1 else bits[0].bitwiseOR(either(*bits[1:]))
    more = lambda state: F.shiftleft(state, width)

    def equal(j: Column) -> Column:
        return sum(F.when(F.get(left, j + k - edits) == F.get(right, j), 1 << k + 1).otherwise(0) for k in range(band)) * F.lit(every).cast("long")

    def step(state: Column, same: Column) -> Column:
        reached = either(state.bitwiseAND(same), more(state), F.shiftright(more(state), 1)).bitwiseAND(inside)
        for _ in range(edits):
            reached = either(reached, more(reached), F.shiftleft(more(reached), 1)).bitwiseAND(inside)
        return reached

    start = F.lit(sum((1 << d + 1) - 1 << edits + 1 + d * width for d in words)).cast("long")
    gap = F.size(left) - F.size(right)
    last = F.aggregate(F.transform(F.sequence(F.lit(0), F.size(right) - 1), equal), start, step)
    return F.when(F.abs(gap) > edits, False).otherwise(F.call_function("shiftright", last, gap + (edits * width + edits + 1)).bitwiseAND(F.lit(1).cast("long")) == 1)


def _having(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """The ``rows`` with one of the stored ``hashes``, a table of one column."""
    return rows.join(F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes, hashes.columns, "left_semi")


def lines_after_near_equal(lines: DataFrame, first: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(line_hash) of the lines that come after a different line at most ``edits`` apart.

    ``lines`` has line_hash and line, ``first`` each line_hash and where it comes ``first``. One
    earlier line is enough, so lines are compared with the earliest line under each of their keys,
    and only those still without one with all others. Texts are read for lines that share a key alone.
    """
    long = lines.where(F.char_length("line") >= MIN_CHARS)
    keys = stored(long.select("line_hash", segment_keys(F.col("line"), edits).alias("keys")), "line-keys")
    keys = keys.select("line_hash", F.posexplode("keys").alias("place", "key"))
    shared = keys.groupBy("key").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high"), F.min("place").alias("place"))
    shared = stored(shared.where((F.col("low") < F.col("high")) & (F.col("place") <= edits)).select("key"), "shared-keys")
    members = _having(keys, shared).groupBy("key", "line_hash").agg((F.min("place") <= edits).alias("indexed"))
    members = stored(members, "key-members")
    wanted = stored(members.select("line_hash").distinct(), "lines-with-shared-keys")
    texts = _having(long.select("line_hash", "line"), wanted).groupBy("line_hash").agg(F.min("line").alias("line"))
    texts = texts.select("line_hash", F.split("line", "").alias("characters"))
    texts = stored(texts.withColumn("parity", pair_parity(F.col("characters"))), "line-texts")
    places = _having(first, wanted).groupBy("line_hash").agg(F.min("first").alias("first"))
    members = stored(members.join(texts.select("line_hash", "parity").join(places, "line_hash"), "line_hash"), "placed-members")
    earliest = members.groupBy("key").agg(F.min_by(F.struct(members.columns), "first").alias("earliest")).select("earliest.*")
    found = stored(_after_near_equal(members, earliest, texts, edits), "found-lines")
    return found.union(_after_near_equal(members.join(found, "line_hash", "left_anti"), members, texts, edits))


def _after_near_equal(members: DataFrame, others: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """(line_hash) of the ``members`` of a key that come after one of the ``others`` under it and are near-equal to it."""
    others = others.select("key", *(F.col(name).alias(f"other_{name}") for name in ("line_hash", "indexed", "first", "parity")))
    flips = sum(F.bit_count(F.get("parity", F.lit(part)).bitwiseXOR(F.get("other_parity", F.lit(part)))) for part in range(4))
    similar = (F.col("other_first") < F.col("first")) & (F.col("indexed") | F.col("other_indexed")) & (flips <= 4 * edits)
    pairs = stored(members.join(others, "key").where(similar).select("line_hash", "other_line_hash").distinct(), "line-pairs")
    texts = _having(texts, stored(pairs.select(F.explode(F.array("line_hash", "other_line_hash")).alias("line_hash")).distinct(), "lines-in-pairs"))
    # Pairs take few bytes but long to verify, so they are spread by number instead of size.
    pairs = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    left, right = (texts.select(F.col("line_hash").alias(name), F.col("characters").alias(side)) for name, side in (("line_hash", "left"), ("other_line_hash", "right")))
    near = pairs.join(left, "line_hash").join(right, "other_line_hash").where(within_edits(F.col("left"), F.col("right"), edits))
    return near.select("line_hash").distinct()


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, line_no) of every line that repeats an earlier one of the table, exactly or nearly.

    Lines are ordered by doc_id, then by place. The first of equal lines stays unless a near-equal
    line comes before it. Lines without a word are never repeats.
    """
    lines = numbered_lines(docs)
    places = stored(lines.select("doc_id", "line_no", *LINE_SCHEMA), "line-places")
    first = places.groupBy(*LINE_SCHEMA).agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("times"))
    first = stored(first, "first-lines")
    late = stored(lines_after_near_equal(lines, first, edits), "late-lines").withColumn("late", F.lit(True))
    judged = first.join(late, "line_hash", "left").withColumn("late", F.coalesce("late", F.lit(False)))
    judged = judged.where("times > 1 or late").select(*LINE_SCHEMA, "first", "late")
    return (places.join(judged, LINE_SCHEMA).where(F.col("late") | (F.struct("doc_id", "line_no") != F.col("first")))
            .select("doc_id", "line_no"))


def line_repeats(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, n_lines, n_repeated, repeated) for every row of ``docs`` (doc_id, text).

    ``repeated`` lists the places, from 0, of lines that ``repeated_lines`` finds. Null texts have no
    lines and empty ones a single blank line. Rows that share a doc_id count as one document; rows
    without an id come first in the order. An empty table gives an empty result, other columns are ignored.
    """
    found = repeated_lines(docs, edits).groupBy(F.col("doc_id").alias("id")).agg(F.array_sort(F.collect_set("line_no")).alias("repeated"))
    rows = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    rows = rows.withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
    none = F.array().cast("array<int>")
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "n_lines", F.coalesce(F.size(F.coalesce("repeated", none)), F.lit(0)).alias("n_repeated"),
                    F.coalesce("repeated", none).alias("repeated")))


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` with its repeated lines cut out of ``text``; rows and columns stay, n_chars follows the text."""
    key, repeated = fresh(docs, "line_doc", "repeated")
    found = repeated_lines(docs, edits).groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("line_no").alias(repeated))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col(repeated), i)), "\n")
    rows = docs.join(found, F.col("doc_id").eqNullSafe(F.col(key)), "left").withColumn("text", F.when(F.col(repeated).isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col(repeated).isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast(docs.schema["n_chars"].dataType)))
    return rows.select(docs.columns)


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of all documents."""
    return line_repeats(read_table(spark, data_dir, "documents"))
