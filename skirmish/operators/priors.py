"""Usage priors: report choice, tier merging and the candidate cuts.

Priors are small per-species lists (a few dozen rows each), so the ordered
walks below are windows partitioned by species and kind: each partition is
one species' list, never a whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tiers searched, lowest first, for a mode without a report of its own.
TIER_ORDER = ["lc", "pu", "nu", "ru", "uu", "ou", "ubers"]
# Items that reveal themselves in battle, so they are never guessed.
REVEALED_ITEMS = ["leftovers", "focussash", "blacksludge", "airballoon"]
# Abilities that announce themselves at switch-in, so they are never guessed.
REVEALED_ABILITIES = ["moldbreaker", "pressure", "trace", "download"]
UNKNOWN_ITEM = "unknown_item"
# Spread given when nothing better is known: neutral nature, 85 EVs in every stat.
DEFAULT_SPREAD = "serious:85,85,85,85,85,85"
SPREAD_ALIKE_EVS = 24


def mode_tier(mode: Column) -> Column:
    """The report tier of a battle mode: a trailing ``blitz`` is removed."""
    return F.regexp_replace(mode, "blitz$", "")


def month_before(as_of: dt.date, months: int) -> str:
    """``YYYY-MM`` of the calendar month ``months`` before ``as_of``."""
    y, m = as_of.year, as_of.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    return f"{y:04d}-{m:02d}"


def choose_reports(reports: DataFrame, modes: DataFrame, as_of: dt.date) -> DataFrame:
    """For each ``mode``, the report of its tier for the month before ``as_of``,
    else two months before, else none: ``mode, tier, month, report_id``."""
    m1, m2 = month_before(as_of, 1), month_before(as_of, 2)
    wanted = modes.select("mode", mode_tier(F.col("mode")).alias("tier"))
    cands = (reports.where(F.col("month").isin(m1, m2))
             .select("tier", "month", "report_id", F.when(F.col("month") == m1, 1).otherwise(2).alias("pref")))
    joined = wanted.join(cands, "tier", "left")
    best = joined.groupBy("mode", "tier").agg(
        F.min(F.when(F.col("report_id").isNotNull(), F.struct("pref", "report_id", "month"))).alias("b"))
    return best.select("mode", "tier", F.col("b.month").alias("month"), F.col("b.report_id").alias("report_id"))


def merge_tiers(entries: DataFrame, tier_rank: Column) -> DataFrame:
    """Each species' whole entry from the first tier (lowest ``tier_rank``) that lists it."""
    first = entries.groupBy("species").agg(F.min(tier_rank).alias("best_rank"))
    return (entries.withColumn("rank", tier_rank)
            .join(first, "species")
            .where(F.col("rank") == F.col("best_rank"))
            .drop("rank", "best_rank"))


def tier_rank(tier: Column, prefix: str = "gen8") -> Column:
    """Position of a tier in the lowest-first search order; null for other tiers."""
    rank = F.lit(None).cast("int")
    for i, t in reversed(list(enumerate(TIER_ORDER))):
        rank = F.when(tier == F.lit(prefix + t), F.lit(i)).otherwise(rank)
    return rank


def _spread_parts(value: Column) -> tuple[Column, Column]:
    nature = F.split_part(value, F.lit(":"), F.lit(1))
    evs = F.transform(F.split(F.split_part(value, F.lit(":"), F.lit(2)), ","), lambda x: x.try_cast("int"))
    return nature, evs


def dedupe_spread_array(spreads: Column) -> Column:
    """Greedy near-duplicate removal over an ordered array of spread strings.

    A spread is dropped when an already kept one has the same nature and
    every EV within 24 (strictly); only kept spreads are compared.
    """
    def alike(a: Column, b: Column) -> Column:
        na, ea = _spread_parts(a)
        nb, eb = _spread_parts(b)
        close = F.forall(F.zip_with(ea, eb, lambda x, y: F.abs(x - y) < SPREAD_ALIKE_EVS), lambda ok: ok)
        return (na == nb) & (F.size(ea) == F.size(eb)) & close

    empty = F.array().cast("array<string>")
    return F.aggregate(spreads, empty,
                       lambda kept, s: F.when(F.exists(kept, lambda k: alike(k, s)), kept)
                       .otherwise(F.concat(kept, F.array(s))))


def distinct_spreads(spread_rows: DataFrame, keys: tuple[str, ...] = ("report_id", "species")) -> DataFrame:
    """Spread rows left after near-duplicate removal within each list, with their ``ord``; of equal rows the first."""
    lists = (spread_rows.groupBy(*keys)
             .agg(F.sort_array(F.collect_list(F.struct("ord", "value"))).alias("l")))
    kept = lists.select(*keys, "l", dedupe_spread_array(F.col("l.value")).alias("kept"))
    first = F.transform("kept", lambda value: F.get(F.filter("l", lambda e: e.getField("value") == value), F.lit(0)))
    return kept.select(*keys, F.inline(F.array_distinct(first)))


def _walk(rows: DataFrame, keys: tuple[str, ...]) -> tuple[Window, Window]:
    order = Window.partitionBy(*keys).orderBy(F.desc("pct"), F.asc("ord"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return order, before


def cut_top_shares(rows: DataFrame, keys: tuple[str, ...], excluded: list[str],
                   min_pct: float = 10.0, max_total: float = 80.0) -> DataFrame:
    """Walk rows by share (descending, ties by ``ord``) and keep them while the
    share is at least ``min_pct`` and the earlier shares total less than
    ``max_total``; stop before the first row failing either test. Excluded
    values are not kept but still count towards the total. Returns
    ``*keys, values`` (ordered array)."""
    order, before = _walk(rows, keys)
    prior = F.coalesce(F.sum("pct").over(before), F.lit(0.0))
    fails = (F.col("pct") < min_pct) | (prior >= max_total)
    walked = rows.select(*keys, "value", "pct", "ord", F.row_number().over(order).alias("rn"),
                         fails.alias("fails"))
    stopped = F.coalesce(F.bool_or("fails").over(Window.partitionBy(*keys).orderBy("rn")
                                                   .rowsBetween(Window.unboundedPreceding, 0)), F.lit(False))
    kept = walked.withColumn("stopped", stopped).where(~F.col("stopped") & ~F.col("value").isin(*excluded))
    return kept.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rn", "value"))), lambda e: e.getField("value"))
        .alias("values"))


def cut_spreads(rows: DataFrame, keys: tuple[str, ...], min_pct: float = 20.0, max_total: float = 80.0) -> DataFrame:
    """Keep spreads up to and including the first whose share is below
    ``min_pct`` or whose running total reaches ``max_total``, then drop near
    duplicates. Returns ``*keys, spreads``."""
    order, before = _walk(rows, keys)
    total = F.sum("pct").over(order.rowsBetween(Window.unboundedPreceding, 0))
    stop = (F.col("pct") < min_pct) | (total >= max_total)
    walked = rows.select(*keys, "value", F.row_number().over(order).alias("rn"), stop.alias("stop"))
    earlier_stop = F.coalesce(F.bool_or("stop").over(Window.partitionBy(*keys).orderBy("rn")
                                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    kept = walked.withColumn("earlier_stop", earlier_stop).where(~F.col("earlier_stop"))
    lists = kept.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rn", "value"))), lambda e: e.getField("value"))
        .alias("ordered"))
    return lists.select(*keys, dedupe_spread_array(F.col("ordered")).alias("spreads"))
