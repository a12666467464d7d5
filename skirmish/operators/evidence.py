"""Evidence about the opponent's hidden items, read from the protocol log.

Each rule produces evidence rows independently (``battle_id, side,
nickname, seq, item, verdict``); ``resolved_beliefs`` then folds a
member's revealed items and evidence in event order. Inferred items only
land while the item is unknown, and an exclusion of choice items makes a
held choice item unknown again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.keys import to_key
from skirmish.operators import battlestate as bs
from skirmish.operators import eventlog as el
from skirmish.operators.game import BASE_COLUMNS, stat_value
from skirmish.operators.snapshots import carried, effective_speeds
from skirmish.session import stacked
from skirmish.sources.protocol import member_nick, member_side

CHOICE_ITEMS = ["choicescarf", "choiceband", "choicespecs"]
# Abilities that make a damaging move not reveal a life orb, or ignore hazards.
NO_RECOIL_ABILITIES = ["sheerforce", "magicguard"]
IMMUNE_TO_POISON_ABILITIES = ["immunity", "pastelveil"]
# Moves whose power depends on weight or speed, which the damage bounds cannot model.
WEIGHT_BASED_MOVES = ["heavyslam", "heatcrash", "lowkick", "grassknot"]
SPEED_BASED_MOVES = ["gyroball", "electroball"]
# Stats for which the tests assume the opponent's best spread, with its effort values; random battles have fixed ones.
EXTREME_STATS = ["spe", "atk", "spa"]
MOST_EVS = 252
RANDOM_EVS = 85
ABOVE_MAX_ROLL = 1.2
BELOW_MIN_ROLL = 0.8
POWER_ITEM_BOOST = 1.5


def _arg(i: int) -> Column:
    return F.get(F.col("args"), i)


def _opponent(ev: DataFrame) -> Column:
    return F.when(F.col("observer_side") == "p1", F.lit("p2")).otherwise(F.lit("p1"))


def species_abilities(ev: DataFrame, species: DataFrame) -> DataFrame:
    """Possible ability keys of each member's species: ``battle_id, side, nickname, dex_id, abilities, types``."""
    members = bs.species_for_members(bs.roster(ev), species)
    dim = species.select(F.col("id").alias("dex_id"), F.transform("abilities", lambda a: to_key(a)).alias("abilities"),
                         "types", F.col("spe").alias("base_spe"))
    return members.join(dim, "dex_id", "left").select("battle_id", "side", "nickname", "dex_id", "level", "abilities",
                                                     "types", "base_spe")


def item_exclusions(ev: DataFrame, moves: DataFrame, species: DataFrame) -> DataFrame:
    """Items ruled out for opponent members by their move choices.

    Two different moves in one stint rule out choice items; a boosting
    status move rules them out too; any status move rules out an assault
    vest; a damaging move rules out a life orb unless the species can have
    sheer force or magic guard. Returns one row per (member, item) with the
    first ruling event: ``battle_id, side, nickname, item, seq, rule``.
    """
    st = el.with_stints(ev.where(F.col("tag").isin(*el.SWITCH_TAGS, "move")))
    used = st.where((F.col("tag") == "move") & (F.col("side") == _opponent(st))
                    & ~F.coalesce(F.try_element_at("args", F.lit(-1)), F.lit("")).contains("[from]")).select(
        "battle_id", "seq", "side", member_nick(_arg(0)).alias("nickname"), to_key(_arg(1)).alias("move"),
        F.when(F.col("side") == "p1", F.col("stint_p1")).otherwise(F.col("stint_p2")).alias("stint"))
    prev = F.lag("move").over(Window.partitionBy("battle_id", "side", "stint").orderBy("seq"))
    used = used.select("*", prev.alias("prev_move"))
    mv = moves.select(F.col("id").alias("move"), "category", F.size(F.coalesce("boosts", F.create_map())).alias("nb"))
    sp = species_abilities(ev, species).select("battle_id", "side", "nickname", "abilities")
    j = used.join(mv, "move", "left").join(sp, ["battle_id", "side", "nickname"], "left")
    no_recoil = F.exists(F.coalesce("abilities", F.array().cast("array<string>")),
                         lambda a: a.isin(*NO_RECOIL_ABILITIES))

    def rule(cond: Column, items: list[str], name: str) -> Column:
        return F.when(cond, F.struct(F.array(*[F.lit(i) for i in items]).alias("items"), F.lit(name).alias("rule")))

    rules = F.array(
        rule(F.col("prev_move").isNotNull() & (F.col("prev_move") != F.col("move")), CHOICE_ITEMS, "two_moves"),
        rule((F.col("category") == "status") & (F.col("nb") > 0), CHOICE_ITEMS, "boosting_status_move"),
        rule(F.col("category") == "status", ["assaultvest"], "status_move"),
        rule(F.col("category").isin("physical", "special") & ~no_recoil, ["lifeorb"], "damaging_move"))
    fired = j.select("battle_id", "side", "nickname", "seq", F.explode(F.filter(rules, lambda r: r.isNotNull()))
                     .alias("r")).select("battle_id", "side", "nickname", "seq", F.explode("r.items").alias("item"),
                                         F.col("r.rule").alias("rule"))
    first = fired.groupBy("battle_id", "side", "nickname", "item").agg(F.min(F.struct("seq", "rule")).alias("f"))
    return first.select("battle_id", "side", "nickname", "item", F.col("f.seq").alias("seq"),
                        F.col("f.rule").alias("rule"))


def while_unknown(rows: DataFrame, ev: DataFrame) -> DataFrame:
    """The rows (``battle_id, side, nickname, seq`` and others) at which the log had not told the member's item yet."""
    told = bs.attribute_states(bs.attribute_facts(ev)).select(
        "battle_id", "side", "nickname", "seq", F.coalesce("item", F.lit("")).alias("told_item"))
    latest = carried(rows, told, ["battle_id", "side", "nickname"], ["told_item"])
    return latest.where(F.coalesce("told_item", F.lit(bs.UNKNOWN_ITEM)) == bs.UNKNOWN_ITEM).select(*rows.columns)


def extreme_states(states: DataFrame, species: DataFrame) -> DataFrame:
    """Turn states (with ``format``) whose opponent has the speed, attack and special attack of the spread that explains most.

    That is the greatest value its species can have, under trick room the least speed. Random battles have a
    fixed neutral spread. ``species`` is the species table by generation; adds the ``abilities`` a species can have.
    """
    dim = species.select("gen", F.col("id").alias("species"), *[F.col(BASE_COLUMNS[s]).alias(f"base_{s}") for s in EXTREME_STATS],
                         F.transform("abilities", lambda a: to_key(a)).alias("abilities"))
    rows = states.join(dim, ["gen", "species"], "left")
    random = F.col("format").contains("random")

    def extreme(stat: str) -> Column:
        slowest = F.col("trick_room") if stat == "spe" else F.lit(False)
        evs = F.when(random, RANDOM_EVS).when(slowest, 0).otherwise(MOST_EVS)
        return stat_value(stat, F.col(f"base_{stat}"), evs, F.col("level"), F.col("species"),
                          F.when(~random & ~slowest, stat), F.when(~random & slowest, stat))
    ours = F.col("side") == F.col("observer_side")
    return rows.withColumns({s: F.when(ours, F.col(s)).otherwise(extreme(s)) for s in EXTREME_STATS}).select(*states.columns, "abilities")


def infer_speed_item(ev: DataFrame, extremes: DataFrame, moves: DataFrame) -> DataFrame:
    """A choice scarf when the opponent moved first in a frame of exactly two
    equal-priority moves although its best-case effective speed is below ours
    (trick room reverses the test).

    ``extremes`` are the ``extreme_states`` of the same events. Skipped when the
    item is known, when the species may have prankster, and when another
    member than at the start of the turn moves.
    """
    turns = el.assign_turns(ev).select("battle_id", "seq", "turn")
    used = ev.where(F.col("tag") == "move").select(
        "battle_id", "frame_no", "seq", "side", "observer_side", member_nick(_arg(0)).alias("nickname"), to_key(_arg(1)).alias("move"))
    priorities = moves.select(F.col("id").alias("move"), "priority")
    frames = used.join(priorities, "move", "left").groupBy("battle_id", "frame_no").agg(
        F.sort_array(F.collect_list(F.struct("seq", "side", "nickname", F.coalesce("priority", F.lit(0)).alias("priority")))).alias("m"),
        F.first("observer_side").alias("observer_side"))
    first, second = F.get("m", F.lit(0)), F.get("m", F.lit(1))
    pairs = frames.where((F.size("m") == 2) & (first.side != F.col("observer_side")) & (second.side == F.col("observer_side"))
                         & (first.priority == second.priority)).select(
        "battle_id", first.seq.alias("seq"), first.side.alias("side"), first.nickname.alias("nickname"), second.nickname.alias("own_nickname"))
    speeds = extremes.select("battle_id", "turn", "side", "nickname", "trick_room", "abilities").join(
        effective_speeds(extremes).select("battle_id", "turn", "side", "speed"), ["battle_id", "turn", "side"])
    theirs = speeds.withColumnRenamed("speed", "opponent_speed")
    ours = speeds.select("battle_id", "turn", F.col("side").alias("own_side"), F.col("nickname").alias("own_nickname"), F.col("speed").alias("own_speed"))
    compared = (pairs.join(turns, ["battle_id", "seq"]).join(theirs, ["battle_id", "turn", "side", "nickname"])
                .join(ours, ["battle_id", "turn", "own_nickname"]).where("side <> own_side"))
    prankster = F.coalesce(F.array_contains("abilities", "prankster"), F.lit(False))
    outsped = F.when(F.col("trick_room"), F.col("opponent_speed") > F.col("own_speed")).otherwise(F.col("own_speed") > F.col("opponent_speed"))
    return while_unknown(compared.where(outsped & ~prankster), ev).select(
        "battle_id", "side", "nickname", "seq", F.lit("choicescarf").alias("item"), F.lit("inferred").alias("verdict"),
        "opponent_speed", "own_speed")


def moves_that_hit(ev: DataFrame, damage: DataFrame) -> DataFrame:
    """Moves that did damage in each turn, ``battle_id, turn, side, move, ord``, also those never seen before."""
    hits = damage.join(el.assign_turns(ev).select("battle_id", "seq", "turn"), ["battle_id", "seq"])
    return hits.select("battle_id", "turn", member_side(F.col("attacker")).alias("side"), to_key(F.col("move")).alias("move"),
                       F.lit(1).alias("ord")).distinct()


def infer_power_item(ev: DataFrame, damage: DataFrame, matchups: DataFrame, moves: DataFrame,
                     exclusions: DataFrame) -> DataFrame:
    """Choice band or specs from damage above 1.2 x the largest roll without
    the item; ruled out by damage below 0.8 x the smallest roll with it
    (x 1.5) when more than 1 HP is left. Skips crits, weight- and
    speed-based moves, known items and members whose choice items were excluded before.

    ``damage`` is the damage attribution (share of the defender's max HP),
    ``matchups`` the damage rolls (in HP) of the ``moves_that_hit`` for the ``extreme_states``.
    """
    turn_of = el.assign_turns(ev).select("battle_id", "seq", "turn")
    d = damage.where(~F.col("crit")).join(turn_of, ["battle_id", "seq"]).select(
        "battle_id", "seq", "turn", member_side(F.col("attacker")).alias("side"),
        member_nick(F.col("attacker")).alias("nickname"), member_nick(F.col("defender")).alias("defender"),
        to_key(F.col("move")).alias("move"), "percent_damage")
    observer = ev.select("battle_id", "observer_side").distinct()
    d = d.join(observer, "battle_id").where((F.col("side") != F.col("observer_side"))
                                            & ~F.col("move").isin(*WEIGHT_BASED_MOVES, *SPEED_BASED_MOVES))
    rolls = matchups.select("battle_id", "turn", F.col("attacker_side").alias("side"),
                            F.col("attacker").alias("nickname"), "defender", "move", "defender_max_hp",
                            F.array_min("rolls").alias("lo"), F.array_max("rolls").alias("hi"))
    j = d.join(rolls, ["battle_id", "turn", "side", "nickname", "defender", "move"])
    mv = moves.select(F.col("id").alias("move"), "category")
    excluded = exclusions.where(F.col("item").isin("choiceband", "choicespecs")).groupBy("battle_id", "side", "nickname").agg(
        F.min("seq").alias("excluded_seq"))
    j = j.join(mv, "move", "left").join(excluded, ["battle_id", "side", "nickname"], "left").where(
        (F.col("excluded_seq").isNull() | (F.col("excluded_seq") > F.col("seq"))) & F.col("category").isin("physical", "special"))
    dealt = F.col("percent_damage") * F.col("defender_max_hp")
    left = F.col("defender_max_hp") * (1 - F.col("percent_damage"))
    verdict = (F.when(dealt > F.col("hi") * ABOVE_MAX_ROLL, F.lit("inferred"))
               .when((dealt < F.col("lo") * POWER_ITEM_BOOST * BELOW_MIN_ROLL) & (left > 1), F.lit("ruled_out")))
    item = F.when(F.col("category") == "physical", F.lit("choiceband")).otherwise(F.lit("choicespecs"))
    found = j.select("battle_id", "side", "nickname", "seq", item.alias("item"), verdict.alias("verdict"))
    return while_unknown(found.where(F.col("verdict").isNotNull()), ev)


def infer_hazard_boots(ev: DataFrame, species: DataFrame) -> DataFrame:
    """Heavy-duty boots when an opponent switches in onto an entry hazard and
    the rest of the frame shows no effect of it; an effect rules them out.

    Only the first applicable hazard is tested, in the order stealth rock,
    spikes, toxic spikes, sticky web, honouring flying, levitate, poison and
    steel immunities. Skipped when the item is known or the species may have magic guard.
    """
    opp = _opponent(ev)
    sw = ev.where((F.col("tag") == "switch") & (F.col("side") == opp)).select(
        "battle_id", "frame_no", "seq", "side", member_nick(_arg(0)).alias("nickname"))
    cond = bs.condition_timeline(ev).where(F.col("scope").isin("p1", "p2") & F.col("condition").isin(
        "stealthrock", "spikes", "toxicspikes", "stickyweb")).select(
        "battle_id", F.col("scope").alias("side"), "condition", "seq", "counter")
    per = sw.select("battle_id", "side", "seq", F.explode(F.array(*[F.lit(c) for c in
                                                               ["stealthrock", "spikes", "toxicspikes", "stickyweb"]]))
                    .alias("condition"))
    # The hazards in place just before the switch line.
    before = per.withColumn("seq", F.col("seq") - 1)
    haz = carried(before, cond, ["battle_id", "side", "condition"], ["counter"]).withColumn("seq", F.col("seq") + 1)
    layers = haz.groupBy("battle_id", "side", "seq").agg(
        F.map_from_entries(F.collect_list(F.struct("condition", F.coalesce("counter", F.lit(0))))).alias("h"))
    sp = species_abilities(ev, species).select("battle_id", "side", "nickname", "abilities", "types")
    s = sw.join(layers, ["battle_id", "side", "seq"]).join(sp, ["battle_id", "side", "nickname"], "left")
    abil = F.coalesce("abilities", F.array().cast("array<string>"))
    types = F.coalesce("types", F.array().cast("array<string>"))
    flying = F.array_contains(types, "flying")
    levitate = F.array_contains(abil, "levitate")
    grounded = ~flying & ~levitate
    tox_ok = grounded & ~F.array_contains(types, "poison") & ~F.array_contains(types, "steel") & \
        ~F.exists(abil, lambda a: a.isin(*IMMUNE_TO_POISON_ABILITIES))
    h = F.col("h")
    hazard = (F.when(h.getItem("stealthrock") > 0, F.lit("stealthrock"))
              .when((h.getItem("spikes") > 0) & grounded, F.lit("spikes"))
              .when((h.getItem("toxicspikes") > 0) & tox_ok, F.lit("toxicspikes"))
              .when((h.getItem("stickyweb") > 0) & grounded, F.lit("stickyweb")))
    s = s.where(~F.array_contains(abil, "magicguard")).select("battle_id", "frame_no", "seq", "side", "nickname",
                                                             hazard.alias("hazard")).where(F.col("hazard").isNotNull())
    s = while_unknown(s, ev)
    seg_end = F.col("tag").isin(*el.SEGMENT_END_TAGS)
    later = ev.select("battle_id", "frame_no", F.col("seq").alias("e_seq"), "tag", "args", "side",
                      seg_end.alias("is_end"))
    j = s.join(later.withColumnRenamed("side", "e_side"), ["battle_id", "frame_no"]).where(
        F.col("e_seq") > F.col("seq"))
    src = F.coalesce(F.get(F.col("args"), 2), F.lit(""))
    effect = (F.when(F.col("hazard") == "stealthrock", (F.col("tag") == "-damage") & (src == "[from] Stealth Rock"))
              .when(F.col("hazard") == "spikes", (F.col("tag") == "-damage") & (src == "[from] Spikes"))
              .when(F.col("hazard") == "stickyweb", (F.col("tag") == "-activate")
                    & (F.coalesce(F.get(F.col("args"), 1), F.lit("")) == "move: Sticky Web"))
              .otherwise((F.col("tag") == "-status") & F.get(F.col("args"), 1).isin("psn", "tox")))
    # Toxic spikes act at once, so only lines before the next segment end count for them.
    first_end = F.min(F.when(F.col("is_end"), F.col("e_seq"))).over(Window.partitionBy("battle_id", "seq"))
    j = j.select("*", first_end.alias("end_seq"))
    in_scope = F.when(F.col("hazard") == "toxicspikes",
                      F.col("end_seq").isNull() | (F.col("e_seq") < F.col("end_seq"))).otherwise(F.lit(True))
    hit = j.groupBy("battle_id", "side", "nickname", "seq", "hazard").agg(
        F.bool_or(effect & in_scope & (F.col("e_side") == F.col("side"))).alias("hit"))
    return s.join(hit, ["battle_id", "side", "nickname", "seq", "hazard"], "left").select(
        "battle_id", "side", "nickname", "seq", F.lit("heavydutyboots").alias("item"),
        F.when(F.coalesce("hit", F.lit(False)), F.lit("ruled_out")).otherwise(F.lit("inferred")).alias("verdict"),
        "hazard")


_BELIEF_FOLD = """
aggregate(facts, named_struct('item', CASE WHEN size(facts) >= 0 THEN '{unknown}' ELSE CAST(NULL AS string) END,
                              'source', 'unknown', 'excluded', CAST(array() AS array<string>)),
  (s, f) -> CASE
    WHEN f.kind = 'item' THEN named_struct('item', f.value, 'source', 'revealed', 'excluded', s.excluded)
    WHEN f.kind = 'item_if_held' AND s.item IS NOT NULL
      THEN named_struct('item', f.value, 'source', 'revealed', 'excluded', s.excluded)
    WHEN f.kind = 'exclude' THEN named_struct(
      'item', CASE WHEN s.item = f.value THEN '{unknown}' ELSE s.item END,
      'source', CASE WHEN s.item = f.value THEN 'unknown' ELSE s.source END,
      'excluded', array_union(s.excluded, array(f.value)))
    WHEN f.kind = 'inferred' AND s.item = '{unknown}' AND NOT array_contains(s.excluded, f.value)
      THEN named_struct('item', f.value, 'source', 'inferred', 'excluded', s.excluded)
    WHEN f.kind = 'ruled_out' THEN named_struct('item', s.item, 'source', s.source,
                                                'excluded', array_union(s.excluded, array(f.value)))
    ELSE s END)
"""


def resolved_beliefs(ev: DataFrame, exclusions: DataFrame, inferred: list[DataFrame]) -> DataFrame:
    """Final item belief per opponent member from revealed items and all
    evidence in event order: ``battle_id, side, nickname, item, source, excluded``."""
    revealed = bs.attribute_facts(ev).where(F.col("kind").isin("item", "item_if_held")).select(
        "battle_id", "side", "nickname", "seq", "kind", "value")
    excl = exclusions.select("battle_id", "side", "nickname", "seq", F.lit("exclude").alias("kind"),
                             F.col("item").alias("value"))
    parts = [revealed, excl] + [d.select("battle_id", "side", "nickname", "seq", F.col("verdict").alias("kind"),
                                         F.col("item").alias("value")) for d in inferred]
    facts = stacked(*parts)
    opp = ev.select("battle_id", "observer_side").distinct().select(
        "battle_id", F.when(F.col("observer_side") == "p1", "p2").otherwise("p1").alias("side"))
    members = bs.roster(ev).join(opp, ["battle_id", "side"]).select("battle_id", "side", "nickname")
    folded = facts.groupBy("battle_id", "side", "nickname").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "value"))).alias("facts")).select(
        "battle_id", "side", "nickname", F.expr(_BELIEF_FOLD.format(unknown=bs.UNKNOWN_ITEM)).alias("b"))
    return members.join(folded, ["battle_id", "side", "nickname"], "left").select(
        "battle_id", "side", "nickname", F.coalesce("b.item", F.when(F.col("b").isNull(), F.lit(bs.UNKNOWN_ITEM)))
        .alias("item"), F.coalesce("b.source", F.lit("unknown")).alias("source"),
        F.coalesce("b.excluded", F.array().cast("array<string>")).alias("excluded"))
