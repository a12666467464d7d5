"""Matchup arithmetic over the snapshots of every turn: damage factors and rolls, the strongest move,
who acts first, and a position score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.keys import to_key
from skirmish.operators import eventlog as el
from skirmish.operators.snapshots import BOOSTS, effective_speeds, stage_multiplier
from skirmish.session import stacked

# Damage rolls as fractions of the maximum: the three summary rolls, or all sixteen.
ROLLS_3 = [0.85, 0.925, 1.0]
ROLLS_16 = [0.85, 0.86, 0.87, 0.88, 0.89, 0.90, 0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99, 1.0]
# Moves whose damage does not follow the formula, and the type that is immune to each.
FIXED_DAMAGE_IMMUNE = {"seismictoss": "ghost", "nightshade": "normal", "superfang": "ghost", "naturesmadness": None,
                       "finalgambit": "ghost", "endeavor": "ghost"}
# Damage factors of a move's type in each weather.
WEATHER_FACTORS = {("sunnyday", "fire"): 1.5, ("sunnyday", "water"): 0.5, ("raindance", "water"): 1.5, ("raindance", "fire"): 0.5,
                   ("desolateland", "water"): 0.0}
# The move type that each terrain strengthens for grounded attackers.
TERRAIN_TYPES = {"electricterrain": "electric", "grassyterrain": "grass", "psychicterrain": "psychic"}
# Position score weights.
ALIVE_POINTS = 75
ALIVE_POINTS_RANDOM = 30
HP_POINTS = 100
TEAM_SIZE = 6
BOOST_WEIGHTS = {"atk": 15, "def": 15, "spa": 15, "spd": 15, "spe": 25, "accuracy": 3, "evasion": 3}
# Diminishing value of a stat stage from -6 to +6.
BOOST_VALUE = {-6: -3.3, -5: -3.15, -4: -3, -3: -2.5, -2: -2, -1: -1, 0: 0, 1: 1, 2: 2, 3: 2.5, 4: 3, 5: 3.15,
               6: 3.3}
STATUS_POINTS = {"frz": -40, "slp": -25, "par": -25, "tox": -30, "psn": -10}
# A burn counts once for each physical move, up to four, and is welcome with these abilities.
BURN_POINTS = -25
BURN_LOVERS = ["guts", "marvelscale", "quickfeet"]
VOLATILE_POINTS = {"leechseed": -30, "substitute": 40, "confusion": -20}
SIDE_POINTS = {"reflect": 20, "stickyweb": -25, "lightscreen": 20, "auroraveil": 40, "safeguard": 5, "tailwind": 7}
HAZARD_POINTS = {"stealthrock": -10, "spikes": -7, "toxicspikes": -7}


def _literal_map(values: dict) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def _has(conditions: str, name: str) -> Column:
    return F.exists(conditions, lambda c: c["name"] == name)


def facing_pairs(states: DataFrame) -> DataFrame:
    """Each side's active member with the one it faces: ``battle_id, turn, side`` and structs ``own`` and ``target``."""
    rows = states.select("battle_id", "turn", "side", F.struct(*[c for c in states.columns if c not in ("battle_id", "turn", "side")]).alias("s"))
    both = rows.groupBy("battle_id", "turn").agg(F.max(F.when(F.col("side") == "p1", F.col("s"))).alias("p1"),
                                                 F.max(F.when(F.col("side") == "p2", F.col("s"))).alias("p2"))
    return both.where("p1 is not null and p2 is not null").select("battle_id", "turn", F.inline(F.array(
        F.struct(F.lit("p1").alias("side"), F.col("p1").alias("own"), F.col("p2").alias("target")),
        F.struct(F.lit("p2").alias("side"), F.col("p2").alias("own"), F.col("p1").alias("target")))))


def known_moves(states: DataFrame, history: DataFrame) -> DataFrame:
    """Moves each active member knows at each turn: ``battle_id, turn, side, move, ord``.

    The observer's are those of the request, in its order; the opponent's those used so far (``history`` from
    ``move_history``), in the order of first use.
    """
    own = states.where(F.col("side") == F.col("observer_side")).select(
        "battle_id", "turn", "side", F.posexplode(F.array_distinct("moves")).alias("ord", "move"))
    theirs = states.where(F.col("side") != F.col("observer_side")).select("battle_id", "turn", "side", "nickname", "seq").join(
        history.select("battle_id", "side", "nickname", "move", "ord", "first_seq"), ["battle_id", "side", "nickname"])
    return stacked(own.select("battle_id", "turn", "side", "move", (F.col("ord") + 1).alias("ord")),
                   theirs.where("first_seq < seq").select("battle_id", "turn", "side", "move", "ord"))


def with_effects(moves: DataFrame, chart: DataFrame) -> DataFrame:
    """Add ``effects`` to the move table: the multiplier of the move's type against each defending type."""
    effects = chart.groupBy(F.col("attack").alias("type")).agg(F.map_from_entries(F.collect_list(F.struct("defend", "mult"))).alias("effects"))
    return moves.join(effects, "type", "left").withColumnRenamed("id", "move")


def _grounded(member: str) -> Column:
    return ~(F.array_contains(F.coalesce(f"{member}.types", F.array().cast("array<string>")), "flying")
             | F.coalesce(F.col(f"{member}.ability") == "levitate", F.lit(False)) | F.coalesce(F.col(f"{member}.item") == "airballoon", F.lit(False)))


def damage_modifiers(states: DataFrame, known: DataFrame, moves: DataFrame, chart: DataFrame) -> DataFrame:
    """Factor that types, weather, terrain, screens and statuses put on each known move's damage, at every turn.

    ``moves`` is the move table by generation; moves it lacks give no row, and status moves a null factor.
    Keeps the members (``own``, ``target``) and the move's fields for further arithmetic.
    """
    pairs = facing_pairs(states).withColumn("gen", F.col("own.gen"))
    rows = pairs.join(known, ["battle_id", "turn", "side"]).join(F.broadcast(with_effects(moves, chart)), ["gen", "move"])
    physical, special, kind = F.col("category") == "physical", F.col("category") == "special", F.col("type")
    typed = F.aggregate(F.array_distinct("target.types"), F.lit(1.0), lambda acc, t: acc * F.coalesce(F.try_element_at("effects", t), F.lit(1.0)))
    stab = F.array_contains("own.types", kind)
    weather = F.coalesce(F.try_element_at(_literal_map({f"{w} {t}": x for (w, t), x in WEATHER_FACTORS.items()}),
                                          F.concat_ws(" ", "own.weather", kind)), F.lit(1.0))
    screened = (physical & _has("target.conditions", "reflect") | special & _has("target.conditions", "lightscreen"))
    open_to = F.coalesce(F.col("own.ability") != "infiltrator", F.lit(True))
    at = F.col("own.terrain")
    boosted = F.coalesce(F.try_element_at(_literal_map(TERRAIN_TYPES), F.coalesce(at, F.lit(""))) == kind, F.lit(False)) & _grounded("own")
    terrain = (F.when(boosted, F.when(F.col("gen") < 8, 1.5).otherwise(1.3))
               .when((at == "grassyterrain") & (F.col("move") == "earthquake"), 0.5)
               .when((at == "mistyterrain") & (kind == "dragon") & _grounded("target"), 0.5)
               .when((at == "psychicterrain") & (F.col("priority") > 0) & _grounded("target"), 0.0).otherwise(1.0))
    factor = typed * weather * terrain
    for holds, times in ((stab, 1.5), (physical & (F.col("own.status") == "brn"), 0.5), (screened & open_to, 0.5),
                         (_has("target.conditions", "auroraveil") & open_to, 0.5),
                         ((kind == "ground") & F.array_contains("target.volatiles", "magnetrise"), 0.0),
                         ((kind == "fire") & F.array_contains("own.volatiles", "flashfire"), 1.5),
                         ((kind == "fire") & F.array_contains("target.volatiles", "tarshot"), 2.0)):
        factor = factor * F.when(holds, times).otherwise(1.0)
    return rows.select("battle_id", "turn", "side", "move", F.when(physical | special, factor).alias("factor"),
                       "ord", "own", "target", "category", "base_power")


def _boosted(member: str, stat: str, ignored: Column) -> Column:
    stage = F.when(ignored, F.lit(0)).otherwise(F.col(f"{member}.boosts.{stat}"))
    return F.floor(F.col(f"{member}.{stat}") * stage_multiplier(stage))


def damage_matchups(modifiers: DataFrame, rolls: list[float] = ROLLS_3) -> DataFrame:
    """Damage rolls of every known move of each active member against the member it faces, at every turn.

    ``int(int((int(2L/5)+2) * power * A / D) / 50) + 2`` times the factor of ``damage_modifiers``, then each roll,
    cut to whole numbers. An unaware member ignores the other's boosts. Moves of fixed damage use their
    own amounts; status moves give null.
    """
    physical = F.col("category") == "physical"
    unaware = {m: F.coalesce(F.col(f"{m}.ability") == "unaware", F.lit(False)) for m in ("own", "target")}
    stat = lambda member, stats, ignored: F.when(physical, _boosted(member, stats[0], ignored)).otherwise(_boosted(member, stats[1], ignored))
    attack, defense = stat("own", ("atk", "spa"), unaware["target"]), stat("target", ("def", "spd"), unaware["own"])
    in_sand = ~physical & (F.col("own.weather") == "sandstorm") & F.array_contains("target.types", "rock")
    defense = F.when(in_sand, F.floor(defense * 1.5)).otherwise(defense)
    base = F.floor(F.floor((F.floor(F.col("own.level") * 2 / 5) + 2) * F.col("base_power") * attack / defense) / 50) + 2
    formula = F.transform(F.array(*[F.lit(r) for r in rolls]), lambda r: F.floor(base * F.col("factor") * r).cast("int"))
    own_hp, target_hp, move = F.col("own.hp"), F.col("target.hp"), F.col("move")
    fixed = (F.when(move.isin("seismictoss", "nightshade"), F.col("own.level").cast("double"))
             .when(move.isin("superfang", "naturesmadness"), target_hp / 2).when(move == "finalgambit", own_hp)
             .when(move == "endeavor", F.greatest(target_hp - own_hp, F.lit(0.0))))
    for name, immune in FIXED_DAMAGE_IMMUNE.items():
        if immune:
            fixed = F.when((move == name) & F.array_contains("target.types", immune), 0.0).otherwise(fixed)
    value = (F.when(F.col("factor").isNull(), F.lit(None).cast("array<int>"))
             .when(move.isin(*FIXED_DAMAGE_IMMUNE), F.array(F.floor(fixed).cast("int")))
             .when(F.col("base_power") == 0, F.array(F.lit(0))).otherwise(formula))
    return modifiers.select("battle_id", F.col("own.seq").alias("seq"), "turn", F.col("side").alias("attacker_side"),
                            F.col("own.nickname").alias("attacker"), F.col("target.nickname").alias("defender"), "move", "ord",
                            value.alias("rolls"), F.col("target.max_hp").alias("defender_max_hp"))


def strongest_move(matchups: DataFrame) -> DataFrame:
    """Per attacker, defender and turn: the move with the highest average roll
    (null counts as 0; the earlier revealed move wins ties)."""
    avg = F.coalesce(F.aggregate("rolls", F.lit(0.0), lambda acc, x: acc + x) / F.size("rolls"), F.lit(0.0))
    scored = matchups.select("*", avg.alias("avg_damage"))
    keys = ["battle_id", "seq", "turn", "attacker_side", "attacker", "defender"]
    scored = scored.drop("defender_max_hp")
    best = scored.groupBy(*keys).agg(F.max_by(F.struct("move", "avg_damage"),
                                              F.struct("avg_damage", (-F.col("ord")).alias("neg_ord"))).alias("b"))
    return best.select(*keys, F.col("b.move").alias("move"), F.col("b.avg_damage").alias("avg_damage"))


def chosen_actions(ev: DataFrame) -> DataFrame:
    """The action each side chose in a turn: ``battle_id, turn, side, act_seq, kind, move``.

    It is the side's first move or switch before the turn's upkeep. Moves that another effect calls are no
    choice, nor is the replacement of a member that has just fainted: that side had no chance to act.
    """
    turns = el.assign_turns(ev).select("battle_id", "seq", "turn")
    tag = F.col("tag")
    rows = ev.where(tag.isin("move", "switch", "faint", "upkeep")).join(turns, ["battle_id", "seq"]).where("turn > 0")
    w = Window.partitionBy("battle_id", "turn").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    called = F.coalesce(F.try_element_at("args", F.lit(-1)), F.lit("")).contains("[from]") & (tag == "move")
    over = F.coalesce(F.bool_or(tag == "upkeep").over(w), F.lit(False))
    rows = rows.select("battle_id", "turn", "side", "seq", "tag", "args", over.alias("over")).where(
        F.col("side").isNotNull() & ~F.col("over") & ~called)
    first = rows.groupBy("battle_id", "turn", "side").agg(F.min(F.struct("seq", "tag", to_key(F.get("args", F.lit(1))).alias("move"))).alias("a"))
    return first.where("a.tag <> 'faint'").select("battle_id", "turn", "side", F.col("a.seq").alias("act_seq"), F.col("a.tag").alias("kind"),
                                                  F.when(F.col("a.tag") == "move", F.col("a.move")).alias("move"))


def speed_order(ev: DataFrame, states: DataFrame, moves: DataFrame) -> DataFrame:
    """Which side acts first in each turn, from the actions both sides chose, against which side did.

    A switch goes first unless the other side uses pursuit; then the higher priority, with what prankster,
    gale wings, triage and grassy glide add to it; then speed (``effective_speeds``). ``moves`` is the move
    table by generation with the moves' ``flags``.
    """
    speeds = effective_speeds(states).select("battle_id", "turn", "side", "speed", "moves_first")
    rows = states.join(speeds, ["battle_id", "turn", "side"]).join(chosen_actions(ev), ["battle_id", "turn", "side"])
    rows = rows.drop("moves").join(moves.withColumnRenamed("id", "move"), ["gen", "move"], "left")
    ability, move = F.col("ability"), F.col("move")
    extra = (F.when((ability == "prankster") & (F.col("category") == "status"), 1)
             .when((ability == "galewings") & (F.col("hp") == F.col("max_hp")) & (F.col("type") == "flying"), 1)
             .when((ability == "triage") & F.map_contains_key("flags", "heal"), 3)
             .when((F.col("terrain") == "grassyterrain") & (move == "grassyglide"), 1).otherwise(0))
    fields = {"kind": F.col("kind"), "move": move, "prio": F.coalesce("priority", F.lit(0)) + extra, "speed": F.col("speed"), "act_seq": F.col("act_seq"),
              "side": F.col("side"), "faster": F.col("moves_first")}
    rows = rows.select("battle_id", "turn", (F.col("side") == F.col("observer_side")).alias("is_own"),
                       F.struct(*[c.alias(n) for n, c in fields.items()]).alias("a"))
    both = rows.groupBy("battle_id", "turn").agg(F.max(F.when(F.col("is_own"), F.col("a"))).alias("own"),
                                                 F.max(F.when(~F.col("is_own"), F.col("a"))).alias("opp")).where("own is not null and opp is not null")
    own_switch, opp_switch = F.col("own.kind") == "switch", F.col("opp.kind") == "switch"
    own_first = (F.when(own_switch & opp_switch, F.col("own.speed") > F.col("opp.speed"))
                 .when(own_switch, F.col("opp.move") != "pursuit").when(opp_switch, F.col("own.move") == "pursuit")
                 .when(F.col("own.prio") != F.col("opp.prio"), F.col("own.prio") > F.col("opp.prio")).otherwise(F.col("own.faster")))
    of = lambda side, field: F.when(F.col("own.side") == side, F.col(f"own.{field}")).otherwise(F.col(f"opp.{field}"))
    return both.select("battle_id", "turn", *[F.concat_ws(" ", of(s, "kind"), of(s, "move")).alias(f"{s}_action") for s in ("p1", "p2")],
                       *[of(s, "speed").alias(f"{s}_speed") for s in ("p1", "p2")],
                       F.when(own_first, F.col("own.side")).when(~own_first, F.col("opp.side")).alias("first_side"),
                       F.when(F.col("own.act_seq") < F.col("opp.act_seq"), F.col("own.side")).otherwise(F.col("opp.side")).alias("actual_first"))


def _points(weights: dict, key: Column) -> Column:
    return F.coalesce(F.try_element_at(_literal_map({k: float(v) for k, v in weights.items()}), key), F.lit(0.0))


def position_advantage(teams: DataFrame, states: DataFrame, known: DataFrame, moves: DataFrame, random: DataFrame) -> DataFrame:
    """The observer's position score minus the opponent's at every turn, reserves included.

    Each living member scores 75 (30 in random battles) plus 100 x its share of HP and its status; the active
    one also its boosts and volatile statuses. Side conditions add their weight, hazards once for each living
    reserve; opponents not yet known count as alive. ``terminal`` is -1 when the observer has no living
    member, +1 when all six opponents are out, else 0. ``random`` tells for each battle whether sets are random.
    """
    physical = known.join(moves.where(F.col("category") == "physical").select("gen", F.col("id").alias("move")), "move").join(
        states.select("battle_id", "turn", "side", "gen"), ["battle_id", "turn", "side", "gen"]).groupBy("battle_id", "turn", "side").agg(
        F.count("*").alias("n_physical"))
    extras = states.select("battle_id", "turn", "side", "boosts", "volatiles", "conditions", "atk", "spa").join(
        physical, ["battle_id", "turn", "side"], "left")
    rows = teams.join(extras, ["battle_id", "turn", "side"], "left").join(random, "battle_id")
    on_field = F.col("active")
    boosts = sum((_points(BOOST_VALUE, F.col(f"boosts.{s}")) * BOOST_WEIGHTS[s] for s in BOOSTS), F.lit(0.0))
    volatile = F.aggregate("volatiles", F.lit(0.0), lambda acc, v: acc + _points(VOLATILE_POINTS, v))
    n = F.least(F.lit(4), F.coalesce("n_physical", F.lit(0)))
    burn = F.when(F.col("ability").isin(*BURN_LOVERS), -2).when(on_field & (F.col("spa") > F.col("atk")), F.floor(n / 2)).when(on_field, n).otherwise(1)
    status = F.when(F.col("status") == "brn", burn * BURN_POINTS).otherwise(_points(STATUS_POINTS, F.coalesce("status", F.lit(""))))
    alive = F.coalesce("hp", F.lit(1.0)) > 0
    score = F.when(F.col("random"), ALIVE_POINTS_RANDOM).otherwise(ALIVE_POINTS) + status + HP_POINTS * F.coalesce(
        F.try_divide("hp", "max_hp"), F.lit(1.0)) + F.when(on_field, F.coalesce(boosts + volatile, F.lit(0.0))).otherwise(0.0)
    sides = rows.withColumn("alive", alive).groupBy("battle_id", "turn", "side", "observer_side", "seq").agg(
        F.sum(F.when(alive, F.rint(score)).otherwise(0.0)).alias("score"), F.count("*").alias("members"),
        F.count_if("alive").alias("alive"), F.count_if(F.col("alive") & ~on_field).alias("reserves"), F.first("conditions").alias("conditions"))
    own = F.col("side") == F.col("observer_side")
    unknown = F.when(own, 0).otherwise(F.greatest(F.lit(0), TEAM_SIZE - F.col("members")))
    conditions = F.aggregate(F.coalesce("conditions", F.expr("CAST(array() AS array<struct<name:string,count:int>>)")), F.lit(0.0), lambda acc, c: acc + c["count"] * (
        _points(SIDE_POINTS, c["name"]) + _points(HAZARD_POINTS, c["name"]) * F.col("standing")))
    sides = sides.withColumn("left", F.col("alive") + unknown).withColumn("standing", F.col("reserves") + unknown).withColumn(
        "total", F.col("score") + conditions)
    return sides.groupBy("battle_id", "seq", "turn").agg(
        F.sum(F.when(own, F.col("total")).otherwise(-F.col("total"))).alias("advantage"),
        F.when(F.max(F.when(own, F.col("left"))) == 0, -1).when(F.max(F.when(~own, F.col("left"))) == 0, 1).otherwise(0).alias("terminal"))
