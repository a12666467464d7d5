"""Battle state from the protocol log, as windows and folds per battle.

The bots mutate one battle object line by line; here the same state is a
running window over ``seq`` within a battle (or a member, or a stint), so
many battles are processed in parallel and no battle leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.keys import to_key
from skirmish.session import stacked
from skirmish.sources.protocol import (details_level, details_species, member_nick, member_side,
                                       parse_condition)

SWITCH_TAGS = ["switch", "drag"]
HP_TAGS = ["switch", "drag", "-damage", "-heal"]
BOOST_TAGS = ["-boost", "-unboost", "-clearallboost", "-clearnegativeboost"]
SEGMENT_END_TAGS = ["move", "switch", "upkeep", ""]
STAGE_LIMIT = 6
# PP multiplier once all PP-ups are applied.
PP_UP = 1.6


def _arg(i: int) -> Column:
    return F.get(F.col("args"), i)


def by_battle() -> Window:
    return Window.partitionBy("battle_id").orderBy("seq")


def decode_fields(ev: DataFrame) -> DataFrame:
    """Species, level, HP, max HP and status of switch, drag, -damage and -heal events."""
    hp_ev = ev.where(F.col("tag").isin(*HP_TAGS))
    is_switch = F.col("tag").isin(*SWITCH_TAGS)
    cond = F.when(is_switch, _arg(2)).otherwise(_arg(1))
    hp, max_hp, status = parse_condition(cond)
    return hp_ev.select("battle_id", "frame_no", "line_no", "seq", "tag", "side", "args",
                        F.when(is_switch, details_species(_arg(1))).alias("species"),
                        F.when(is_switch, details_level(_arg(1))).alias("level"),
                        hp.alias("hp"), max_hp.alias("max_hp"), status.alias("status"))


def assign_turns(ev: DataFrame) -> DataFrame:
    """The current turn on every event: the latest integer ``turn`` argument, 0 before the first."""
    turn = F.when(F.col("tag") == "turn", _arg(0).try_cast("int"))
    running = F.last(turn, ignorenulls=True).over(by_battle().rowsBetween(Window.unboundedPreceding, 0))
    return ev.select("battle_id", "seq", "tag", F.coalesce(running, F.lit(0)).cast("int").alias("turn"))


def battle_headers(ev: DataFrame) -> DataFrame:
    """One row per battle: observer, opponent, generation, random flag, preview roster, result and format."""
    opp_side = F.when(F.col("observer_side") == "p1", F.lit("p2")).otherwise(F.lit("p1"))
    staged = ev.select("battle_id", "seq", "tag", "args", "observer", "observer_side", "format",
                       opp_side.alias("opponent_side"))
    is_opp = F.get(F.col("args"), 0) == F.col("opponent_side")
    player = F.when((F.col("tag") == "player") & is_opp, F.struct("seq", _arg(1).alias("v")))
    poke = F.when((F.col("tag") == "poke") & is_opp, F.struct("seq", details_species(_arg(1)).alias("v")))
    win = F.when(F.col("tag") == "win", F.struct("seq", _arg(0).alias("v")))
    agg = staged.groupBy("battle_id").agg(
        F.first("observer").alias("observer"), F.first("observer_side").alias("observer_side"),
        F.first("opponent_side").alias("opponent_side"), F.first("format").alias("format"),
        F.min(player).alias("player"), F.sort_array(F.collect_list(poke)).alias("preview"),
        F.min(win).alias("win"), F.bool_or(F.col("tag") == "tie").alias("tie"))
    return agg.select(
        "battle_id", "observer", "observer_side", F.col("player.v").alias("opponent"), "opponent_side",
        F.substring("format", 1, 4).alias("gen"), F.col("format").contains("random").alias("random"),
        F.transform("preview", lambda p: p.getField("v")).alias("preview"),
        F.col("win.v").alias("winner"), F.coalesce("tie", F.lit(False)).alias("tie"),
        F.col("win.v").isNotNull().alias("finished"), "format")


HEADER_COLUMNS = ["battle_id", "observer", "observer_side", "opponent", "opponent_side", "gen", "random", "preview",
                  "winner", "tie", "finished"]


def player_tally(headers: DataFrame) -> DataFrame:
    """Battles, wins and losses of each observing account over battles that ended in a win or tie."""
    done = headers.where(F.col("finished") | F.col("tie"))
    agg = done.groupBy("observer").agg(F.count(F.lit(1)).alias("battles"),
                                       F.count_if(F.col("winner") == F.col("observer")).alias("wins"))
    return agg.select("observer", "battles", "wins", (F.col("battles") - F.col("wins")).alias("losses"))


def move_history(ev: DataFrame, moves: DataFrame) -> DataFrame:
    """Revealed moves per member in first-use order with uses and remaining PP.

    Lines whose last field holds ``[from]`` are not the member's own choice;
    keys missing from the move table are not revealed.
    """
    used = ev.where((F.col("tag") == "move") & ~F.coalesce(F.try_element_at("args", F.lit(-1)), F.lit("")).contains("[from]"))
    used = used.select("battle_id", "seq", member_side(_arg(0)).alias("side"), member_nick(_arg(0)).alias("nickname"),
                       to_key(_arg(1)).alias("move"))
    known = used.join(moves.select(F.col("id").alias("move"), "pp"), "move")
    agg = known.groupBy("battle_id", "side", "nickname", "move").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("uses"), F.first("pp").alias("pp"))
    ord_ = F.row_number().over(Window.partitionBy("battle_id", "side", "nickname").orderBy("first_seq"))
    return agg.select("battle_id", "side", "nickname", "move", "first_seq", ord_.cast("int").alias("ord"), "uses",
                      (F.floor(F.col("pp") * PP_UP) - F.col("uses")).cast("int").alias("pp_left"))


def with_stints(ev: DataFrame) -> DataFrame:
    """Add ``stint_p1`` and ``stint_p2``: the number of switch-ins of each side so far."""
    w = by_battle().rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.sum(F.when(F.col("tag").isin(*SWITCH_TAGS) & (F.col("side") == s), 1).otherwise(0)).over(w)
            .alias(f"stint_{s}") for s in ("p1", "p2")]
    return ev.select("*", *cols)


_BOOST_FOLD = """
aggregate(ops, named_struct('stage', 0, 'out', CAST(array() AS array<struct<seq:bigint,stage:int>>)),
  (acc, op) -> CASE
    WHEN op.kind = 'delta' THEN named_struct(
      'stage', least(greatest(acc.stage + op.amount, -{lim}), {lim}),
      'out', concat(acc.out, array(named_struct('seq', op.seq,
                     'stage', least(greatest(acc.stage + op.amount, -{lim}), {lim})))))
    WHEN op.kind = 'clear' THEN named_struct('stage', 0,
      'out', concat(acc.out, array(named_struct('seq', op.seq, 'stage', 0))))
    WHEN op.kind = 'clearneg' AND acc.stage < 0 THEN named_struct('stage', 0,
      'out', concat(acc.out, array(named_struct('seq', op.seq, 'stage', 0))))
    ELSE acc END,
  acc -> acc.out)
""".format(lim=STAGE_LIMIT)


def boost_timeline(ev: DataFrame) -> DataFrame:
    """Stat stage of each side's active member after every boost change or reset.

    Per stint and stat the ordered changes are folded with a clamp to
    [-6, 6] at every step (+4, +4, -2 gives 4). ``-clearallboost`` zeroes the
    stats both active members have touched in their stints, and
    ``-clearnegativeboost`` the negative ones of its side.
    """
    st = with_stints(ev.where(F.col("tag").isin(*SWITCH_TAGS, *BOOST_TAGS)))
    side_stint = F.when(F.col("side") == "p1", F.col("stint_p1")).otherwise(F.col("stint_p2"))
    amount = _arg(2).try_cast("int")
    deltas = st.where(F.col("tag").isin("-boost", "-unboost") & F.col("side").isNotNull() & amount.isNotNull()).select(
        "battle_id", "side", side_stint.alias("stint"), _arg(1).alias("stat"), "seq", F.lit("delta").alias("kind"),
        F.when(F.col("tag") == "-boost", amount).otherwise(-amount).alias("amount"))
    touched = deltas.groupBy("battle_id", "side", "stint", "stat").agg(F.min("seq").alias("first_seq"))
    clear_all = st.where(F.col("tag") == "-clearallboost").select(
        "battle_id", "seq", F.inline(F.array(F.struct(F.lit("p1").alias("side"), F.col("stint_p1").alias("stint")),
                                             F.struct(F.lit("p2").alias("side"), F.col("stint_p2").alias("stint")))),
        F.lit("clear").alias("kind"))
    clear_neg = st.where((F.col("tag") == "-clearnegativeboost") & F.col("side").isNotNull()).select(
        "battle_id", "seq", "side", side_stint.alias("stint"), F.lit("clearneg").alias("kind"))
    resets = stacked(clear_all, clear_neg).join(touched, ["battle_id", "side", "stint"]).where(
        F.col("first_seq") < F.col("seq")).select("battle_id", "side", "stint", "stat", "seq", "kind",
                                                   F.lit(0).alias("amount"))
    ops = stacked(deltas, resets)
    folded = ops.groupBy("battle_id", "side", "stint", "stat").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "amount"))).alias("ops"))
    out = folded.select("battle_id", "side", "stat", F.explode(F.expr(_BOOST_FOLD)).alias("o"))
    return out.select("battle_id", F.col("o.seq").alias("seq"), "side", "stat", F.col("o.stage").alias("stage"))


def attribute_damage(ev: DataFrame) -> DataFrame:
    """Link each targeted move to the first damage on its target before the next
    move, switch, upkeep or empty-tag event in the frame.

    Returns ``battle_id, seq, attacker, defender, move, percent_damage, crit, hp_left``
    where the damage is the drop in the target's HP fraction (previous
    fraction from its latest earlier HP-bearing event, else 1).
    """
    seg_w = Window.partitionBy("battle_id", "frame_no").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    seg = F.sum(F.when(F.col("tag").isin(*SEGMENT_END_TAGS), 1).otherwise(0)).over(seg_w)
    staged = ev.select("battle_id", "frame_no", "seq", "tag", "args", seg.alias("seg"))
    who = F.when(F.col("tag") == "move", _arg(2)).otherwise(_arg(0))
    staged = staged.select("*", member_side(who).alias("m_side"), member_nick(who).alias("m_nick"))

    hp_rows = decode_fields(ev).select(
        "battle_id", "seq", "tag", member_side(_arg(0)).alias("m_side"), member_nick(_arg(0)).alias("m_nick"),
        F.when(F.col("max_hp") > 0, F.col("hp") / F.col("max_hp")).when(F.col("hp") == 0, F.lit(0.0)).alias("frac"))
    prev = F.lag("frac").over(Window.partitionBy("battle_id", "m_side", "m_nick").orderBy("seq"))
    damage = (hp_rows.select("*", F.coalesce(prev, F.lit(1.0)).alias("prev")).where(F.col("tag") == "-damage")
              .select("battle_id", "seq", "m_side", "m_nick", "frac", "prev"))

    moves = staged.where((F.col("tag") == "move") & F.col("m_nick").isNotNull()).select(
        "battle_id", "frame_no", "seg", "seq", "m_side", "m_nick", _arg(0).alias("attacker"),
        _arg(2).alias("defender"), _arg(1).alias("move"))
    seg_events = staged.where(F.col("tag").isin("-damage", "-crit")).select(
        "battle_id", "frame_no", "seg", "m_side", "m_nick", F.col("seq").alias("e_seq"), F.col("tag").alias("e_tag"))
    keys = ["battle_id", "frame_no", "seg", "m_side", "m_nick"]
    linked = moves.join(seg_events, keys)
    per_move = linked.groupBy("battle_id", "seq", "attacker", "defender", "move").agg(
        F.min(F.when(F.col("e_tag") == "-damage", F.col("e_seq"))).alias("hit_seq"),
        F.collect_list(F.when(F.col("e_tag") == "-crit", F.col("e_seq"))).alias("crits"))
    hits = per_move.where(F.col("hit_seq").isNotNull())
    joined = hits.join(damage.select("battle_id", F.col("seq").alias("hit_seq"), "frac", "prev"),
                       ["battle_id", "hit_seq"])
    return joined.select("battle_id", "seq", "attacker", "defender", "move",
                         F.round(F.col("prev") - F.col("frac"), 4).alias("percent_damage"),
                         F.exists("crits", lambda c: c < F.col("hit_seq")).alias("crit"), F.col("frac").alias("hp_left"))


REQUEST_TYPE = """struct<rqid:bigint, wait:boolean,
  side:struct<name:string, id:string,
    pokemon:array<struct<ident:string, details:string, condition:string, active:boolean,
      stats:map<string,int>, moves:array<string>, baseAbility:string, ability:string, item:string>>>>"""


def request_snapshots(ev: DataFrame) -> DataFrame:
    """One row per own team member of every request that parses and is not a wait.

    The JSON is the rest of the line after ``|request|`` (it may itself hold
    ``|``). ``force_switch`` is true when ``forceSwitch`` holds any true value.
    """
    req = ev.where(F.col("tag") == "request").select(
        "battle_id", "frame_no", "seq", F.col("observer_side").alias("side"), F.array_join("args", "|").alias("json"))
    v = F.try_parse_json("json")
    staged = req.select("battle_id", "frame_no", "seq", "side", F.from_json("json", REQUEST_TYPE).alias("r"), v.alias("v"))
    force_arr = F.expr("try_variant_get(v, '$.forceSwitch', 'array<boolean>')")
    force_one = F.expr("try_variant_get(v, '$.forceSwitch', 'boolean')")
    force = F.coalesce(F.exists(force_arr, lambda x: F.coalesce(x, F.lit(False))), force_one, F.lit(False))
    # A filter on the parsed columns would move below them and parse every request again, so the rest get no members instead.
    kept = F.col("v").isNotNull() & ~F.coalesce(F.col("r.wait"), F.lit(False))
    members = staged.select("battle_id", "frame_no", "seq", "side", F.col("r.rqid").alias("rqid"), force.alias("force_switch"),
                            F.posexplode(F.when(kept, F.col("r.side.pokemon"))).alias("pos", "m"))
    hp, max_hp, status = parse_condition(F.col("m.condition"))
    return members.select(
        "battle_id", "frame_no", "rqid", (F.col("pos") + 1).cast("int").alias("slot"),
        details_species(F.col("m.details")).alias("species"), hp.alias("hp"), max_hp.alias("max_hp"),
        status.alias("status"), F.col("m.active").alias("active"), F.nullif(F.col("m.item"), F.lit("")).alias("item"),
        F.col("m.baseAbility").alias("ability"), F.col("m.moves").alias("moves"), "force_switch",
        member_nick(F.col("m.ident")).alias("nickname"), F.col("m.stats").alias("stats"), "seq", "side")


def move_keys(frames: DataFrame) -> DataFrame:
    """Distinct ``(gen, raw)`` move names of the logs with their id key; hidden
    power gains its power suffix (70 in generations 3 to 5, else 60)."""
    lines = frames.select(F.regexp_extract("format", r"gen(\d)", 1).try_cast("int").alias("gen"),
                          F.explode(F.split("text", "\n")).alias("line"))
    f = F.split("line", r"\|", -1)
    moves = lines.select("gen", f.alias("f")).where((F.size("f") >= 4) & (F.get(F.col("f"), 1) == "move"))
    distinct = moves.select("gen", F.get(F.col("f"), 3).alias("raw")).distinct()
    key = to_key(F.col("raw"))
    suffix = F.when(F.col("gen").isin(3, 4, 5), F.lit("70")).otherwise(F.lit("60"))
    return distinct.select("gen", "raw", F.when(key.startswith("hiddenpower"), F.concat(key, suffix))
                           .otherwise(key).alias("key"))
