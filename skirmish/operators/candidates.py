"""Candidate sets of an opponent member: every combination of likely spread,
item, ability and unseen moves that the decision engine considers.

Members are first reduced to their distinct evidence (priors entry, known
item, ability and moves, excluded items); the lists are cut from the priors
and expanded once per distinct evidence, then joined back to the members.
The sets are the product of short lists within one row (the cuts bound
them); lists that do not fit together are dropped before they are multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.operators.priors import REVEALED_ABILITIES, REVEALED_ITEMS, UNKNOWN_ITEM, dedupe_spread_array

CHOICE_ITEMS = ["choicescarf", "choiceband", "choicespecs"]
# A status move that still fits a choice item.
CHOICE_FRIENDLY_STATUS_MOVES = ["trick"]
MOVE_SLOTS = 4
PRIOR_KINDS = ["spreads", "items", "abilities", "moves"]
# Stands in for the spread of a species without priors.
NEUTRAL_SPREAD = "serious:85,85,85,85,85,85"
# Generations in which mega evolution exists, and modes that allow it in any generation.
MEGA_GENERATIONS = ["gen6", "gen7"]
MEGA_MODES = ["nationaldex"]


def subsets(items: Column, k: Column) -> Column:
    """All subsets of size ``k`` of an ordered array, each in the array's order."""
    empty = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(items, empty, lambda acc, e: F.concat(
        acc, F.transform(F.filter(acc, lambda c: F.size(c) < k), lambda c: F.concat(c, F.array(e)))))
    return F.filter(grown, lambda c: F.size(c) == k)


def _prior_lists(priors: DataFrame) -> DataFrame:
    """One row per priors species (``entry``) with a list ``__<kind>`` of its values, most frequent first."""
    value = F.struct((-F.col("pct")).alias("rank"), "ord", "value", "pct")
    return priors.groupBy(F.col("species").alias("entry")).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("kind") == kind, value))).alias(f"__{kind}") for kind in PRIOR_KINDS])


def _or_else(values: Column, value: Column) -> Column:
    """The list, or one holding only ``value`` where it is null or empty."""
    return F.when(F.size(values) > 0, values).otherwise(F.array(value))


def _choice_blockers(moves: DataFrame) -> list[str]:
    """Moves that a choice item is never used with; the game's move list bounds them."""
    status = moves.where(~F.col("category").isin("physical", "special") & ~F.col("id").isin(*CHOICE_FRIENDLY_STATUS_MOVES))
    return sorted(r.id for r in status.select("id").distinct().collect())


_ITEM_CUT = """
aggregate({lst}, named_struct('total', 0.0D, 'stop', false, 'kept', CAST(array() AS array<string>)),
  (s, e) -> CASE
    WHEN s.stop THEN s
    WHEN e.pct < 10 OR s.total >= 80 THEN named_struct('total', s.total, 'stop', true, 'kept', s.kept)
    WHEN array_contains({excluded}, e.value) THEN named_struct('total', s.total + e.pct, 'stop', false, 'kept', s.kept)
    ELSE named_struct('total', s.total + e.pct, 'stop', false, 'kept', concat(s.kept, array(e.value))) END,
  s -> s.kept)
"""

_SPREAD_CUT = """
aggregate({lst}, named_struct('total', 0.0D, 'stop', false, 'kept', CAST(array() AS array<string>)),
  (s, e) -> CASE WHEN s.stop THEN s ELSE named_struct('total', s.total + e.pct,
    'stop', e.pct < 20 OR s.total + e.pct >= 80, 'kept', concat(s.kept, array(e.value))) END,
  s -> s.kept)
"""

_MOVE_CUT = """
aggregate({lst}, named_struct('free', {free}, 'expected', CAST(array() AS array<string>),
                              'chance', CAST(array() AS array<string>)),
  (s, e) -> CASE
    WHEN s.free <= 0 OR array_contains({known}, e.value) THEN s
    WHEN e.pct > 60 THEN named_struct('free', s.free - 1, 'expected', concat(s.expected, array(e.value)),
                                      'chance', s.chance)
    WHEN e.pct > 20 THEN named_struct('free', s.free, 'expected', s.expected, 'chance', concat(s.chance, array(e.value)))
    ELSE s END)
"""


def candidate_sets(evidence: DataFrame, priors: DataFrame, moves: DataFrame, join_moves: bool = False) -> DataFrame:
    """Expand distinct evidence rows into candidate sets.

    ``evidence``: ``entry, random, item, ability, known, excluded, compatible``
    where ``entry`` names the priors species (null without one), ``item`` is
    null or ``unknown_item`` when unknown, ``ability`` null when unknown,
    ``known`` the revealed moves, ``excluded`` items ruled out by evidence and
    ``compatible`` the random-battle move pool. ``priors``: ``species, kind,
    value, pct, ord``. Returns the evidence columns plus ``spread, cand_item,
    cand_ability, cand_moves``.

    The sets stay short lists in the evidence's row until the last step:
    spreads, abilities, and the pairs of item and moves that fit together. A
    row that no set fits (a choice item with a status move, or fewer likely
    moves than free slots) keeps what is known of it: its own item, ability
    and moves, and no spread. A species without priors gets one set of what is
    known and a neutral spread.
    """
    rows = evidence.join(_prior_lists(priors), "entry", "left")
    names = F.array().cast("array<string>")
    known, compatible = F.coalesce("known", names), F.coalesce("compatible", names)
    rows = rows.withColumns({
        "__known": known,
        "__excluded": F.array_union(F.coalesce("excluded", names), F.lit(REVEALED_ITEMS))})
    item_cut = F.expr(_ITEM_CUT.format(lst="__items", excluded="__excluded"))
    ability_cut = F.expr(_ITEM_CUT.format(lst="__abilities", excluded="array({})".format(
        ", ".join(f"'{a}'" for a in REVEALED_ABILITIES))))
    move_cut = F.expr(_MOVE_CUT.format(lst="__moves", free=f"{MOVE_SLOTS} - size(__known)", known="__known"))
    rows = rows.select(
        *evidence.columns, "__known", F.col("__moves").isNull().alias("__unlisted"),
        _or_else(dedupe_spread_array(F.expr(_SPREAD_CUT.format(lst="__spreads"))), F.lit(NEUTRAL_SPREAD)).alias("__spreads"),
        F.when(F.coalesce(F.col("item") != UNKNOWN_ITEM, F.lit(False)), F.array("item"))
        .otherwise(_or_else(item_cut, F.lit(UNKNOWN_ITEM))).alias("__items"),
        F.when(F.col("ability").isNotNull(), F.array("ability"))
        .otherwise(_or_else(ability_cut, F.lit(None).cast("string"))).alias("__abilities"),
        F.when(F.col("random"), names).otherwise(F.coalesce(move_cut.getField("expected"), names)).alias("__expected"),
        F.when(F.size("__known") >= MOVE_SLOTS, names).when(F.col("random"), F.array_except(compatible, F.col("__known")))
        .otherwise(F.coalesce(move_cut.getField("chance"), names)).alias("__chance"))
    free = F.greatest(F.lit(MOVE_SLOTS) - F.size("__known") - F.size("__expected"), F.lit(0))
    combos = F.array("__chance") if join_moves else subsets(F.col("__chance"), free)
    rows = rows.withColumn("__combos", F.when(F.col("__unlisted"), F.array(names)).otherwise(combos))
    move_lists = F.transform("__combos", lambda combo: F.concat("__known", "__expected", combo))
    rows = rows.withColumn("__move_lists", move_lists)
    fitting = F.col("__move_lists")
    if not join_moves:
        fitting = F.filter(fitting, lambda names: ~F.arrays_overlap(names, F.lit(_choice_blockers(moves))))

    def paired(item: Column) -> Column:
        lists = F.when(F.coalesce(item.isin(*CHOICE_ITEMS), F.lit(False)), F.col("__fitting")).otherwise(F.col("__move_lists"))
        return F.transform(lists, lambda names: F.struct(item.alias("item"), names.alias("moves")))

    rows = rows.withColumn("__fitting", fitting).withColumn("__pairs", F.flatten(F.transform("__items", paired)))
    # What is known of a member that no set fits.
    fits = F.size("__pairs") > 0
    rows = rows.select(
        *evidence.columns,
        F.when(fits, F.col("__spreads")).otherwise(F.array(F.lit(None).cast("string"))).alias("__spreads"),
        F.when(fits, F.col("__abilities")).otherwise(F.array("ability")).alias("__abilities"),
        F.when(fits, F.col("__pairs")).otherwise(F.array(F.struct("item", F.col("__known").alias("moves")))).alias("__pairs"))
    return (rows.withColumn("spread", F.explode("__spreads")).withColumn("cand_ability", F.explode("__abilities"))
            .withColumn("__pair", F.explode("__pairs"))
            .select(*evidence.columns, "spread", F.col("__pair.item").alias("cand_item"), "cand_ability",
                    F.col("__pair.moves").alias("cand_moves")))


def guess_mega_forms(members: DataFrame, species: DataFrame, usage_species: DataFrame) -> DataFrame:
    """Promote members to their mega form when their item is unknown (a null
    item is known to be none) and their side has shown no mega: ``<name>mega`` if the species table has it, else
    ``<name>megax``. Only where mega evolution exists (generations 6-7 or
    national-dex modes); standard battles also need the form in the priors.

    ``members``: ``battle_id, side, nickname, name, format, item, side_mega``;
    ``usage_species``: ``battle_id, species`` listed by the battle's priors.
    Returns the members with ``mega`` (the promoted form or null).
    """
    ids = species.select(F.col("id").alias("form"))
    allowed = (F.substring("format", 1, 4).isin(*MEGA_GENERATIONS)
               | F.exists(F.array(*[F.lit(m) for m in MEGA_MODES]), lambda m: F.col("format").contains(m)))
    cand = members.select("*", F.explode(F.array(
        F.struct(F.lit(1).alias("pref"), F.concat("name", F.lit("mega")).alias("form")),
        F.struct(F.lit(2).alias("pref"), F.concat("name", F.lit("megax")).alias("form")))).alias("c")).select(
        "*", F.col("c.pref").alias("pref"), F.col("c.form").alias("form")).drop("c")
    known = cand.join(ids, "form")
    in_sets = known.join(usage_species.select("battle_id", F.col("species").alias("form"), F.lit(True).alias("listed")),
                         ["battle_id", "form"], "left")
    ok = (F.col("format").contains("random") | F.coalesce("listed", F.lit(False)))
    chosen = in_sets.where(ok).groupBy("battle_id", "side", "nickname").agg(F.min_by("form", "pref").alias("mega_form"))
    item_unknown = F.coalesce(F.col("item") == UNKNOWN_ITEM, F.lit(False))
    out = members.join(chosen, ["battle_id", "side", "nickname"], "left")
    return out.select(*members.columns, F.when(item_unknown & ~F.coalesce("side_mega", F.lit(False)) & allowed,
                                               F.col("mega_form")).alias("mega"))

