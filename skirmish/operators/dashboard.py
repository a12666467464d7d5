"""Dashboard aggregations over the served battle documents.

Usage panels count battles, not occurrences: a document counts once per
distinct term in a multi-valued field, and the empty terms that padded team
slots leave behind are ignored. Every panel is one or two scans with
map-side partial aggregation, so a term found in a third of all battles is
combined in each task before the shuffle. Top lists are bounded by their
size, so they are collected and the second pass tests documents against a
literal list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Named filters of the outcome panel: (actual win, prediction, label).
VERDICTS = [
    (1, 1, "Correct Win Prediction"),
    (1, 0, "Wrong Win Prediction"),
    (0, 0, "Correct Lose Prediction"),
    (0, 1, "Wrong Lose Prediction"),
]
OUTCOMES = [(1, "Wins"), (0, "Losses")]

# Colour bands of the turn gauge, [low, high); values between bands get none.
TURN_BANDS = [(0, 20, "0-20"), (30, 40, "30-40"), (50, 60, "50-60")]

DOC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def term_sets(docs: DataFrame, field: str) -> DataFrame:
    """Distinct non-empty terms of ``field`` per document, as column ``terms``."""
    return docs.select(F.array_distinct(F.filter(F.col(field), lambda t: t != F.lit(""))).alias("terms"))


def term_counts(sets: DataFrame) -> DataFrame:
    """Battles per term: documents whose term set holds it."""
    return sets.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("battles"))


def _ordering(order: str) -> list[Column]:
    if order == "count":
        return [F.desc("battles"), F.asc("term")]
    if order == "key_asc":
        return [F.asc("term")]
    if order == "key_desc":
        return [F.desc("term")]
    raise ValueError(f"unknown order {order!r}")


def terms(docs: DataFrame, field: str, size: int, order: str = "count", other: bool = True) -> DataFrame:
    """Top ``size`` terms of ``field`` in the given order, ranked from 1.

    ``order`` is ``count`` (battles descending, then key ascending),
    ``key_asc`` or ``key_desc``. With ``other``, a last row ``Other`` counts
    the documents that have some term but none of the shown ones.
    Returns ``rank, term, battles``.

    The shown list is at most ``size`` rows, so it is taken to the driver and
    the ``Other`` pass tests each document against it as a literal array:
    two scans in all, and no shuffle keyed by document.
    """
    spark = docs.sparkSession
    sets = term_sets(docs, field)
    top = term_counts(sets).orderBy(*_ordering(order)).limit(size).collect()
    shown = spark.createDataFrame([(i + 1, r.term, r.battles) for i, r in enumerate(top)],
                                  "rank int, term string, battles bigint")
    if not other:
        return shown
    listed = F.array(*[F.lit(r.term) for r in top]).cast("array<string>")
    other_row = sets.agg(F.count_if((F.size("terms") > 0) & ~F.arrays_overlap("terms", listed)).alias("battles"))
    return shown.unionByName(other_row.select(F.lit(size + 1).cast("int").alias("rank"),
                                              F.lit("Other").alias("term"), "battles"))


def with_share(panel: DataFrame) -> DataFrame:
    """Add ``share``: 100 x battles / total battles of the (small) panel; null when there are none."""
    return panel.withColumn("share", F.try_divide(F.col("battles") * 100.0, F.sum("battles").over(Window.partitionBy())))


def cooccurrence_leaders(docs: DataFrame, field: str) -> DataFrame:
    """For each term, the term most often found in the same documents.

    Pairs are formed within one document's distinct terms (a team has at most
    six members), counted with partial aggregation, then reduced per outer
    term. Ties go to the smaller inner term. Returns
    ``outer, outer_battles, inner, battles``.
    """
    sets = term_sets(docs, field)
    pairs = (sets.select(F.explode("terms").alias("outer"), "terms")
             .select("outer", F.explode("terms").alias("inner")))
    counts = pairs.groupBy("outer", "inner").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("outer").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("inner").alias("inner"))).alias("best"),
        F.max(F.when(F.col("inner") == F.col("outer"), F.col("n"))).alias("outer_battles"),
    )
    return best.select("outer", "outer_battles", F.col("best.inner").alias("inner"),
                       (-F.col("best.neg")).alias("battles"))


def _decided(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("win").isin(0, 1) & F.col("prediction").isin(0, 1))


def _cell(w: int, p: int) -> Column:
    return F.count_if((F.col("win") == w) & (F.col("prediction") == p)).alias(f"c{w}{p}")


def outcome_breakdown(docs: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Battles by actual outcome, then by whether the prediction was right.

    One aggregate row of four cells per group, unfolded into six rows: the
    two outcome rows (``verdict`` null) and the four verdict rows, all present
    even when zero. Returns ``*group_cols, outcome, verdict, battles``.
    """
    cells = _decided(docs).groupBy(*group_cols).agg(*[_cell(w, p) for w, p, _ in VERDICTS])
    rows = []
    for w, outcome in OUTCOMES:
        rows.append(F.struct(F.lit(outcome).alias("outcome"), F.lit(None).cast("string").alias("verdict"),
                             (F.col(f"c{w}0") + F.col(f"c{w}1")).alias("battles")))
        for vw, vp, label in VERDICTS:
            if vw == w:
                rows.append(F.struct(F.lit(outcome).alias("outcome"), F.lit(label).alias("verdict"),
                                     F.col(f"c{vw}{vp}").alias("battles")))
    return cells.select(*group_cols, F.inline(F.array(*rows)))


def confusion(docs: DataFrame) -> DataFrame:
    """Counts by actual win (0.0 and 1.0, both always present) and prediction."""
    cells = _decided(docs).agg(*[_cell(w, p) for w, p, _ in VERDICTS])
    rows = [F.struct(F.lit(float(w)).alias("win"), F.col(f"c{w}0").alias("pred0"), F.col(f"c{w}1").alias("pred1"))
            for w in (0, 1)]
    return cells.select(F.inline(F.array(*rows)))


def accuracy(docs: DataFrame) -> DataFrame:
    """Share of documents whose prediction equals the actual outcome."""
    known = docs.where(F.col("win").isNotNull() & F.col("prediction").isNotNull())
    agg = known.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("prediction") == F.col("win")).alias("correct"))
    return agg.select("n", "correct",
                      F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def average_turns(docs: DataFrame) -> DataFrame:
    """Mean battle length and the gauge band it falls in (null between bands)."""
    agg = docs.agg(F.avg("turns").alias("avg_turns"), F.count("turns").alias("n"))
    band = F.lit(None).cast("string")
    for low, high, label in reversed(TURN_BANDS):
        band = F.when((F.col("avg_turns") >= low) & (F.col("avg_turns") < high), F.lit(label)).otherwise(band)
    return agg.select(F.col("avg_turns").cast("double"), "n", band.alias("band"))


def doc_time(col: str = "timestamp") -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` as a UTC instant; null when it does not parse."""
    return F.try_to_timestamp(F.col(col), F.lit(DOC_TIME_FORMAT))


def week_start(ts_col: str = "timestamp") -> Column:
    """Monday of the UTC week of a parsed document time, independent of session time zone."""
    day = F.to_date(F.substring(F.col(ts_col), 1, 10))
    return F.when(doc_time(ts_col).isNotNull(), F.date_sub(day, (F.dayofweek(day) + 5) % 7))


def week_bounds(now: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Start (Monday 00:00 UTC) and end of the calendar week holding ``now``."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    now = now.astimezone(dt.timezone.utc)
    start = (now - dt.timedelta(days=now.weekday())).replace(hour=0, minute=0, second=0, microsecond=0)
    return start, start + dt.timedelta(days=7)


def in_week(docs: DataFrame, now: dt.datetime, key_col: str = "doc_id") -> DataFrame:
    """Documents of the calendar week holding ``now``, as ``key_col, ts``.

    The range is half-open, so on a date-partitioned store it prunes to at
    most eight partitions.
    """
    start, end = week_bounds(now)
    ts = doc_time()
    # ISO time strings sort like the times they denote, so this implied range on the raw
    # string reaches the Parquet scan and skips row groups outside the week.
    lo, hi = start.strftime("%Y-%m-%d"), end.strftime("%Y-%m-%d")
    candidates = docs.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    return (candidates.select(F.col(key_col), ts.alias("ts"))
            .where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))))
