"""Battle records rebuilt from protocol logs, as the bots send them when a battle ends.

One record per finished battle whose opponent had a member out: the
opponent's active member first, then its reserves (preview members never
sent out in preview order, then members by their last switch-out), with
revealed abilities, items, types and moves, hidden abilities and items
filled from the usage report of the battle's mode for the month before it
(else from random-battle set priors), ``win`` = 1.0 when the opponent won,
and padding to six members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.operators import battlestate as bs
from skirmish.operators import eventlog as el
from skirmish.operators.impute import resolve_prefix
from skirmish.operators.priors import REVEALED_ABILITIES, REVEALED_ITEMS, UNKNOWN_ITEM, mode_tier
from skirmish.operators.snapshots import opponent_teams
from skirmish.sources.records import PADDING_NAME
from skirmish.sources.usage import report_rows

TEAM_SIZE = 6


def _battle_reports(battles: DataFrame, reports: DataFrame) -> DataFrame:
    """The report of each battle's tier for the month before the battle, else two months before."""
    m1 = F.date_format(F.add_months(F.col("started"), -1), "yyyy-MM")
    m2 = F.date_format(F.add_months(F.col("started"), -2), "yyyy-MM")
    b = battles.select("battle_id", mode_tier(F.col("format")).alias("tier"), m1.alias("m1"), m2.alias("m2"))
    r = reports.select("tier", "month", "report_id")
    joined = b.join(r, (b.tier == r.tier) & ((r.month == b.m1) | (r.month == b.m2))).select(
        "battle_id", "report_id", F.when(F.col("month") == F.col("m1"), 1).otherwise(2).alias("pref"))
    return joined.groupBy("battle_id").agg(F.min_by("report_id", "pref").alias("report_id"))


def opponent_members(ev: DataFrame, headers: DataFrame) -> DataFrame:
    """Opponent members of finished battles in record order: ``battle_id, pos, nickname, name``."""
    done = headers.where(F.col("finished")).select("battle_id", F.col("opponent_side").alias("side"))
    seen = bs.roster(ev).join(done, ["battle_id", "side"])
    is_active = F.col("last_in_seq") == F.max("last_in_seq").over(Window.partitionBy("battle_id"))
    seen = seen.select("battle_id", "nickname", F.col("species_key").alias("name"), F.when(is_active, F.struct(
        F.lit(0).alias("group"), F.lit(0).cast("bigint").alias("k"))).otherwise(F.struct(
            F.lit(2).alias("group"), F.coalesce("last_out_seq", "last_in_seq").alias("k"))).alias("order"))
    unseen = opponent_teams(ev).where("nickname is null").join(done, ["battle_id", "side"]).select(
        "battle_id", "nickname", F.col("preview_form").alias("name"),
        F.struct(F.lit(1).alias("group"), F.col("slot").cast("bigint").alias("k")).alias("order"))
    pos = F.row_number().over(Window.partitionBy("battle_id").orderBy("order"))
    return seen.unionByName(unseen).select("battle_id", "nickname", "name", pos.alias("pos"))


def assemble_records(ev: DataFrame, battle_start: DataFrame, moves_dim: DataFrame, species: DataFrame,
                     reports: DataFrame, random_priors: DataFrame) -> DataFrame:
    """One record per finished battle: ``battle_id, value`` (record JSON as the bots send it)."""
    headers = el.battle_headers(ev)
    turns = el.assign_turns(ev).groupBy("battle_id").agg(F.max("turn").cast("bigint").alias("turns"))
    battles = headers.where(F.col("finished")).join(battle_start, "battle_id").join(turns, "battle_id", "left")
    members = opponent_members(ev, headers)
    attrs = bs.revealed_attributes(ev).select("battle_id", "nickname", F.col("side").alias("a_side"), "item", "ability")
    sides = battles.select("battle_id", F.col("opponent_side").alias("a_side"))
    attrs = attrs.join(sides, ["battle_id", "a_side"]).drop("a_side")
    hist = el.move_history(ev, moves_dim).join(sides.withColumnRenamed("a_side", "side"), ["battle_id", "side"])
    move_lists = hist.groupBy("battle_id", "nickname").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ord", "move"))), lambda e: e.getField("move"))
        .alias("moves"))
    m = members.join(attrs, ["battle_id", "nickname"], "left").join(move_lists, ["battle_id", "nickname"], "left")
    m = m.withColumn("item", F.when(F.col("nickname").isNull(), F.lit(UNKNOWN_ITEM)).otherwise(F.col("item")))

    chosen = _battle_reports(battles.select("battle_id", "format", "started"), reports)
    rows = report_rows(reports.join(chosen.select("report_id").distinct(), "report_id", "left_semi"))
    species_order = rows.groupBy("report_id", "species").agg(F.min("block_no").alias("key_ord"))
    m = m.join(chosen, "battle_id", "left")
    names = m.select("report_id", "name").where(F.col("report_id").isNotNull()).distinct()
    entry = resolve_prefix(names, species_order.select("report_id", F.col("species").alias("key"), "key_ord"),
                           ("report_id",)).select("report_id", "name", F.col("key").alias("entry"))
    m = m.join(entry, ["report_id", "name"], "left")
    first_ability = rows.where(F.col("kind") == "abilities").groupBy("report_id", "species").agg(
        F.min_by("value", "ord").alias("u_ability"))
    first_item = rows.where((F.col("kind") == "items") & ~F.col("value").isin(*REVEALED_ITEMS)).groupBy(
        "report_id", "species").agg(F.min_by("value", "ord").alias("u_item"))
    usage = first_ability.join(first_item, ["report_id", "species"], "full").withColumnRenamed("species", "entry")
    rnd_rank = F.struct((-F.col("pct")).alias("neg"), F.col("ord"))
    rnd_ability = random_priors.where((F.col("kind") == "abilities") & ~F.col("value").isin(*REVEALED_ABILITIES)) \
        .groupBy("species").agg(F.min_by("value", rnd_rank).alias("r_ability"))
    rnd_item = random_priors.where((F.col("kind") == "items") & ~F.col("value").isin(*REVEALED_ITEMS)) \
        .groupBy("species").agg(F.min_by("value", rnd_rank).alias("r_item"))
    rnd = rnd_ability.join(rnd_item, "species", "full").withColumnRenamed("species", "name")
    m = m.join(usage, ["report_id", "entry"], "left").join(rnd, "name", "left")
    use_usage = F.col("entry").isNotNull()
    ability = F.coalesce(F.col("ability"), F.when(use_usage, F.col("u_ability")).otherwise(F.col("r_ability")))
    item_hidden = F.col("item").isNull() | (F.col("item") == UNKNOWN_ITEM)
    item = F.when(item_hidden, F.when(use_usage, F.col("u_item")).otherwise(F.col("r_item"))).otherwise(F.col("item"))
    dim = species.select(F.col("id").alias("key"), F.col("ord").alias("key_ord"))
    types = resolve_prefix(m.select("name").distinct(), dim).join(
        species.select(F.col("id").alias("key"), "types"), "key", "left").select("name", "types")
    m = m.join(types, "name", "left")
    win = F.when(F.col("winner") == F.col("opponent"), F.lit(1.0)).otherwise(F.lit(0.0))
    team = m.join(battles.select("battle_id", "winner", "opponent"), "battle_id").select(
        "battle_id", "pos", F.struct(
            F.col("name").alias("name"), ability.alias("ability"),
            F.coalesce("types", F.array().cast("array<string>")).alias("types"), item.alias("item"),
            F.when(F.size(F.coalesce("moves", F.array())) > 0, F.col("moves"))
            .otherwise(F.array(F.lit(""))).alias("moves"), win.alias("win")).alias("member"))
    teams = team.groupBy("battle_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "member"))), lambda e: e.getField("member"))
        .alias("members"))
    header = battles.select("battle_id", F.struct(
        F.xxhash64("battle_id").alias("bid"), F.col("opponent").alias("player"), F.col("format").alias("type"),
        F.coalesce("turns", F.lit(0).cast("bigint")).alias("turns")).alias("h"))
    records = header.join(teams, "battle_id")
    pad = F.struct(*[F.lit(PADDING_NAME).alias(f) for f in ("name", "ability", "types", "item", "moves")])
    full = F.to_json(F.struct(F.array("h").alias("battle"), F.col("members").alias("pokemon")),
                     {"ignoreNullFields": "false"})
    # Padding members carry the string " " where real members carry arrays, as on the wire,
    # so they are appended to the JSON text rather than to the typed array.
    pad_json = F.to_json(pad)
    n_pad = F.greatest(F.lit(0), F.lit(TEAM_SIZE) - F.size("members"))
    return records.select("battle_id", full.alias("__json"), n_pad.alias("__n")).select(
        "battle_id", F.when(F.col("__n") == 0, F.col("__json")).otherwise(
            F.concat(F.expr("substring(__json, 1, length(__json) - 2)"), F.lit(","),
                     F.array_join(F.array_repeat(pad_json, F.col("__n")), ","), F.lit("]}"))).alias("value"))

