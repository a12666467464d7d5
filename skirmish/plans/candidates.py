"""Candidate sets and mega-form guesses for opponent members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.operators import assemble, candidates as cands, impute as imp
from skirmish.operators import battlestate as bs
from skirmish.operators import eventlog as el
from skirmish.plans import eventlog as eventlog_plans
from skirmish.plans.impute import _members, _random, _usage
from skirmish.plans.records import valid_feed
from skirmish.session import materialize
from skirmish.sources import dex
from skirmish.sources.tables import read_table
from skirmish.sources.usage import report_rows

EVIDENCE = ["entry", "random", "item", "ability", "known", "excluded", "compatible"]


def _join_evidence(members: DataFrame, expanded: DataFrame) -> DataFrame:
    """Join candidate sets back to members on their evidence, where null matches null."""
    renamed = expanded.select(*[F.col(c).alias(f"__e_{c}") for c in EVIDENCE],
                              *[c for c in expanded.columns if c not in EVIDENCE])
    cond = [members[c].eqNullSafe(renamed[f"__e_{c}"]) for c in EVIDENCE]
    return members.join(renamed, cond, "left").drop(*[f"__e_{c}" for c in EVIDENCE])


def _tagged_priors(usage: DataFrame, random: DataFrame) -> DataFrame:
    """Usage and random-set priors in one table, species keys tagged by source."""
    u = usage.select(F.concat(F.lit("u:"), "species").alias("species"), "kind", "value", "pct", "ord")
    r = random.select(F.concat(F.lit("r:"), "species").alias("species"), "kind", "value", "pct", "ord")
    return u.unionByName(r)


def enumerate_candidate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate set (spread, item, ability, moves) of each record member."""
    usage, _ = _usage(spark, data_dir)
    random, movesets = _random(spark, data_dir)
    moves = dex.moves(read_table(spark, data_dir, "dex_files"))
    members = _members(spark, data_dir)
    formats = valid_feed(spark, data_dir).select("feed_offset", "format")
    members = members.join(formats, "feed_offset")
    rnd = F.coalesce(F.col("format").contains("random"), F.lit(False))
    compatible = imp.compatible_moves(members.where(rnd), movesets, random).select(
        "feed_offset", "slot", F.col("moves").alias("compatible"))
    m = members.join(compatible, ["feed_offset", "slot"], "left").select(
        "feed_offset", "slot", "name",
        F.when(rnd, F.concat(F.lit("r:"), "name")).when(F.col("entry").isNotNull(), F.concat(F.lit("u:"), "entry"))
        .alias("entry"), rnd.alias("random"), "item", "ability", "known",
        F.array().cast("array<string>").alias("excluded"), "compatible")
    evidence = m.select(*EVIDENCE).distinct()
    sets_ = cands.candidate_sets(evidence, _tagged_priors(usage, random), moves)
    return _join_evidence(m, sets_).select(
        "feed_offset", "slot", "name", "spread", F.col("cand_item").alias("item"),
        F.col("cand_ability").alias("ability"), F.col("cand_moves").alias("moves"))


def _battle_context(spark: SparkSession, data_dir: str):
    frames = read_table(spark, data_dir, "frames")
    species, moves, chart, natures = eventlog_plans._dims(spark, data_dir)
    ev = eventlog_plans._lines(spark, data_dir)
    headers = el.battle_headers(ev)
    started = frames.groupBy("battle_id").agg(F.min("received_at").alias("started"))
    reports = read_table(spark, data_dir, "usage_reports")
    chosen = assemble._battle_reports(headers.join(started, "battle_id").select("battle_id", "format", "started"),
                                      reports)
    rows = report_rows(reports.join(chosen.select("report_id").distinct(), "report_id", "left_semi"))
    return ev, headers, species, moves, chart, natures, chosen, rows


def _opponent_members(spark: SparkSession, data_dir: str, ev: DataFrame, headers: DataFrame,
                      moves: DataFrame) -> DataFrame:
    opp = headers.select("battle_id", F.col("opponent_side").alias("side"), "format")
    roster = bs.roster(ev).join(opp, ["battle_id", "side"])
    beliefs = eventlog_plans.item_beliefs(spark, data_dir)
    attrs = bs.revealed_attributes(ev).select("battle_id", "side", "nickname", "ability")
    known = el.move_history(ev, moves).groupBy("battle_id", "side", "nickname").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ord", "move"))), lambda e: e.getField("move")).alias("known"))
    megas = ev.where(F.col("tag") == "-mega").select("battle_id", "side").distinct().withColumn("side_mega", F.lit(True))
    return (roster.join(beliefs, ["battle_id", "side", "nickname"], "left")
            .join(attrs, ["battle_id", "side", "nickname"], "left")
            .join(known, ["battle_id", "side", "nickname"], "left")
            .join(megas, ["battle_id", "side"], "left")
            .select("battle_id", "side", "nickname", F.col("species_key").alias("name"), "format", "item", "excluded",
                    "ability", F.coalesce("known", F.array().cast("array<string>")).alias("known"),
                    F.coalesce("side_mega", F.lit(False)).alias("side_mega"), "last_in_seq", "last_out_seq"))


def guess_mega_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent members promoted to their likely mega form where that is possible."""
    ev, headers, species, moves, chart, natures, chosen, rows = _battle_context(spark, data_dir)
    members = _opponent_members(spark, data_dir, ev, headers, moves)
    listed = chosen.join(rows.select("report_id", "species").distinct(), "report_id").select("battle_id", "species")
    return cands.guess_mega_forms(members, species, listed).select(
        "battle_id", "side", "nickname", "name", "format", "item", "mega")


def opponent_candidate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted candidate sets of every opponent member, from evidence, cuts and enumeration."""
    ev, headers, species, moves, chart, natures, chosen, rows = _battle_context(spark, data_dir)
    members = _opponent_members(spark, data_dir, ev, headers, moves)
    listed = chosen.join(rows.select("report_id", "species").distinct(), "report_id").select("battle_id", "species")
    members = materialize(cands.guess_mega_forms(members, species, listed))
    members = members.withColumn("name", F.coalesce("mega", "name"))
    random, movesets = _random(spark, data_dir)
    rnd = F.col("format").contains("random")
    # The usage entry of each standard member within its battle's report.
    order = rows.groupBy("report_id", "species").agg(F.min("block_no").alias("key_ord"))
    with_report = members.join(chosen, "battle_id", "left")
    names = with_report.select("report_id", "name").where(F.col("report_id").isNotNull()).distinct()
    entry = imp.resolve_prefix(names, order.select("report_id", F.col("species").alias("key"), "key_ord"),
                               ("report_id",)).select("report_id", "name", F.col("key").alias("u_entry"))
    m = with_report.join(entry, ["report_id", "name"], "left")
    comp_in = m.where(rnd).select(F.col("battle_id").alias("feed_offset"), F.lit(0).alias("slot"), "name", "known")
    compatible = imp.compatible_moves(comp_in.dropDuplicates(["feed_offset", "name", "known"]), movesets, random) \
        .select(F.col("feed_offset").alias("battle_id"), "name", "known", F.col("moves").alias("compatible"))
    m = m.join(compatible, ["battle_id", "name", "known"], "left")
    m = m.select("battle_id", "side", "nickname", "name", "report_id",
                 F.when(rnd, F.concat(F.lit("r:"), "name"))
                 .when(F.col("u_entry").isNotNull(), F.concat(F.lit("u:"), F.col("report_id").cast("string"),
                                                              F.lit(":"), "u_entry")).alias("entry"),
                 # A known-empty item (null in battle state) must not be guessed; "" stands for it here.
                 rnd.alias("random"), F.coalesce("item", F.lit("")).alias("item"), "ability", "known", "excluded",
                 "compatible")
    usage = rows.select(F.concat(F.col("report_id").cast("string"), F.lit(":"), "species").alias("species"),
                        "kind", "value", "pct", "ord")
    evidence = m.select(*EVIDENCE).distinct()
    sets_ = cands.candidate_sets(evidence, _tagged_priors(usage, random), moves)
    joined = _join_evidence(m, sets_)
    n = F.count(F.lit(1)).over(Window.partitionBy("battle_id", "side", "nickname"))
    return joined.select("battle_id", "side", "nickname", "name", "spread",
                         F.nullif(F.col("cand_item"), F.lit("")).alias("item"),
                         F.col("cand_ability").alias("ability"), F.col("cand_moves").alias("moves"),
                         (F.lit(1.0) / n).alias("weight"))


