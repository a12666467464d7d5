"""Per-member and per-side battle state from the protocol log.

A member is identified by ``(battle_id, side, nickname)``: the server's
``p1a: Nick`` reference is stable across switches and form changes, so no
name matching is needed to follow a member. Rules that depend on earlier
state (an item consumed stays consumed, counters that tick down at each
upkeep, volatile statuses cleared at switch-out) are ordered folds
(``aggregate``) over one member's, one stint's or one side condition's few
facts; everything else is a running window per battle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.keys import to_key
from skirmish.operators.eventlog import HP_TAGS, SWITCH_TAGS, by_battle
from skirmish.operators.impute import resolve_prefix
from skirmish.session import stacked
from skirmish.sources.protocol import details_level, details_species, member_nick, member_side, parse_condition

UNKNOWN_ITEM = "unknown_item"
# Moves whose single-turn effect is a protection that the upkeep counts down.
PROTECT_MOVES = ["protect", "banefulbunker", "spikyshield"]
PROTECT_TURNS = 2
WISH_TURNS = 2
# Events that may tell a member's item or ability.
ATTRIBUTE_TAGS = ["-item", "-enditem", "-zpower", "-damage", "-heal", "-status", "-ability", "-weather", "-immune", "detailschange",
                  "-formechange", "replace"]
# Default EVs assumed for an opponent's unseen spread when computing max HP.
DEFAULT_EV = 85


def _arg(i: int) -> Column:
    return F.get(F.col("args"), i)


def _fact(side: Column, nick: Column, kind: str, value: Column) -> Column:
    return F.struct(side.alias("side"), nick.alias("nickname"), F.lit(kind).alias("kind"),
                    value.cast("string").alias("value"))


def _op(scope: Column, condition: Column, kind: str, n: int) -> Column:
    return F.struct(scope.alias("scope"), condition.alias("condition"), F.lit(kind).alias("kind"),
                    F.lit(n).alias("n"))


def _after_colon(c: Column) -> Column:
    return F.trim(F.try_element_at(F.split(c, ":"), F.lit(-1)))


def with_active(ev: DataFrame) -> DataFrame:
    """Add ``active_p1`` and ``active_p2``: the nickname of each side's active member after the event."""
    w = by_battle().rowsBetween(Window.unboundedPreceding, 0)
    is_switch = F.col("tag").isin(*SWITCH_TAGS)
    cols = [F.last(F.when(is_switch & (F.col("side") == s), member_nick(_arg(0))), ignorenulls=True).over(w)
            .alias(f"active_{s}") for s in ("p1", "p2")]
    return ev.select("*", *cols)


def active_of(side: Column) -> Column:
    return F.when(side == "p1", F.col("active_p1")).when(side == "p2", F.col("active_p2"))


def track_roster(ev: DataFrame) -> DataFrame:
    """Stints: each switch-in of a side starts one, lasting until that side's next switch.

    Returns ``battle_id, side, stint, nickname, species, species_key, level, start_seq, end_seq``
    (``end_seq`` exclusive, null for the last stint).
    """
    sw = ev.where(F.col("tag").isin(*SWITCH_TAGS) & F.col("side").isNotNull()).select(
        "battle_id", "side", "seq", member_nick(_arg(0)).alias("nickname"),
        details_species(_arg(1)).alias("species"), details_level(_arg(1)).alias("level"))
    w = Window.partitionBy("battle_id", "side").orderBy("seq")
    return sw.select("battle_id", "side", F.row_number().over(w).cast("int").alias("stint"), "nickname", "species",
                     to_key(F.col("species")).alias("species_key"), "level", F.col("seq").alias("start_seq"),
                     F.lead("seq").over(w).alias("end_seq"))


def roster(ev: DataFrame) -> DataFrame:
    """Members seen per side: ``battle_id, side, nickname, species, species_key, level, first_seq,
    last_in_seq, last_out_seq`` (latest species and level; ``last_out_seq`` null while active)."""
    stints = track_roster(ev)
    return stints.groupBy("battle_id", "side", "nickname").agg(
        F.max_by("species", "start_seq").alias("species"), F.max_by("species_key", "start_seq").alias("species_key"),
        F.max_by("level", "start_seq").alias("level"), F.min("start_seq").alias("first_seq"),
        F.max("start_seq").alias("last_in_seq"), F.max_by("end_seq", "start_seq").alias("last_out_seq"))


def species_for_members(members: DataFrame, species: DataFrame) -> DataFrame:
    """Resolve ``species_key`` of each member to a species row (exact, else first prefix in file order)."""
    names = members.select(F.col("species_key").alias("name")).distinct()
    keys = species.select(F.col("id").alias("key"), F.col("ord").alias("key_ord"))
    resolved = resolve_prefix(names, keys).select(F.col("name").alias("species_key"), F.col("key").alias("dex_id"))
    return members.join(F.broadcast(resolved), "species_key", "left")


def hp_stat(base: Column, level: Column, species_id: Column, ev: int = DEFAULT_EV) -> Column:
    """HP stat with IV 31 and ``ev`` effort values; a one-HP species always has 1."""
    core = F.floor((base * 2 + 31 + F.floor(F.lit(ev) / 4)) * level / 100)
    return F.when(species_id == "shedinja", F.lit(1)).otherwise(core + level + 10).cast("int")


def hp_timeline(ev: DataFrame, species: DataFrame) -> DataFrame:
    """HP and max HP of a member after every HP-bearing event.

    The observer's own side reports absolute HP; the opponent's is a
    percentage, converted with the member's computed max HP (base stat,
    level, default spread). Fainting sets HP to 0. Returns ``battle_id, seq,
    side, nickname, hp, max_hp``.
    """
    rows = ev.where(F.col("tag").isin(*HP_TAGS, "faint")).select(
        "battle_id", "seq", "tag", "observer_side", member_side(_arg(0)).alias("side"),
        member_nick(_arg(0)).alias("nickname"),
        F.when(F.col("tag").isin(*SWITCH_TAGS), _arg(2)).when(F.col("tag") == "faint", F.lit("0 fnt"))
        .otherwise(_arg(1)).alias("cond"))
    hp, max_hp, _ = parse_condition(F.col("cond"))
    rows = rows.select("*", hp.alias("hp_raw"), max_hp.alias("max_raw")).where(F.col("nickname").isNotNull())
    members = species_for_members(roster(ev), species)
    dim = species.select(F.col("id").alias("dex_id"), F.col("hp").alias("base_hp"))
    members = members.join(dim, "dex_id", "left").select(
        "battle_id", "side", "nickname", hp_stat(F.col("base_hp"), F.col("level"), F.col("dex_id")).alias("computed"))
    joined = rows.join(members, ["battle_id", "side", "nickname"], "left")
    own = F.col("side") == F.col("observer_side")
    fainted = F.col("cond").contains("fnt")
    max_hp_out = F.when(own & ~fainted, F.col("max_raw")).when(own, F.lit(None)).otherwise(F.col("computed"))
    pct = F.try_divide(F.col("hp_raw").cast("double"), F.col("max_raw").cast("double"))
    hp_out = F.when(fainted, F.lit(0.0)).when(own, F.col("hp_raw").cast("double")).otherwise(pct * F.col("computed"))
    # A fainted own member keeps the max HP it last reported.
    last_max = F.last(F.when(own & ~fainted, F.col("max_raw")), ignorenulls=True).over(
        Window.partitionBy("battle_id", "side", "nickname").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select("battle_id", "seq", "side", "nickname", hp_out.alias("hp"),
                         F.coalesce(max_hp_out, last_max).cast("int").alias("max_hp"))


# Item and ability after every fact, in order.
_ATTR_STATES = f"""
aggregate(facts, named_struct('item', '{UNKNOWN_ITEM}', 'ability', CAST(NULL AS string),
                              'out', CAST(array() AS array<struct<seq:bigint,item:string,ability:string>>)),
  (s, f) -> named_struct('item', {{item}}, 'ability', {{ability}},
    'out', concat(s.out, array(named_struct('seq', f.seq, 'item', {{item}}, 'ability', {{ability}})))), s -> s.out)
""".format(item="CASE WHEN f.kind = 'item' OR f.kind = 'item_if_held' AND s.item IS NOT NULL THEN f.value ELSE s.item END",
           ability="CASE f.kind WHEN 'ability' THEN f.value WHEN 'forget_ability' THEN CAST(NULL AS string) ELSE s.ability END")


def _attribute_history(facts: DataFrame) -> DataFrame:
    ordered = facts.groupBy("battle_id", "side", "nickname").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "value"))).alias("facts"))
    return ordered.select("battle_id", "side", "nickname", F.expr(_ATTR_STATES).alias("states"))


def attribute_states(facts: DataFrame) -> DataFrame:
    """``battle_id, side, nickname, seq, item, ability`` after every fact of ``attribute_facts``."""
    return _attribute_history(facts).select("battle_id", "side", "nickname", F.inline("states"))


def attribute_facts(ev: DataFrame) -> DataFrame:
    """Item and ability facts ``battle_id, side, nickname, seq, kind, value`` read from the log.

    ``-item``/``-enditem``/``-zpower`` set or clear the holder's item; damage
    or heal ``[from] item:`` with an ``[of]`` member credits that member,
    without one the affected member (only while its item is not known to be
    gone); ``[from] ability:`` damage credits the ``[of]`` member, an ability
    heal the healed member; ``-ability``, ``-weather`` (side named by
    ``[of]``) and ``-immune`` reveal abilities; a form change forgets the ability.
    """
    # Columns of their own, so that each line is searched once, however many rules look at the result.
    src = F.coalesce(_arg(2), F.lit(""))
    of_ref = F.regexp_extract(F.array_join("args", "|"), r"\[of\] (p[12][a-z]?: [^|]*)", 1)
    lines = ev.where(F.col("tag").isin(*ATTRIBUTE_TAGS)).select(
        "battle_id", "seq", "tag", "args", src.alias("src"), of_ref.alias("of_ref"), member_side(_arg(0)).alias("a0_side"),
        member_nick(_arg(0)).alias("a0_nick"), to_key(F.regexp_extract(src, r"\[from\] item: (.*)$", 1)).alias("item_from"),
        to_key(F.regexp_extract(src, r"\[from\] ability: (.*)$", 1)).alias("ability_from"))
    tag, src, of_ref, a0_side, a0_nick, item_from, ability_from = (
        F.col(c) for c in ("tag", "src", "of_ref", "a0_side", "a0_nick", "item_from", "ability_from"))
    of_side, of_nick = member_side(of_ref), member_nick(of_ref)
    none = F.lit(None).cast("string")
    facts = F.array(
        F.when(tag == "-item", _fact(a0_side, a0_nick, "item", to_key(_arg(1)))),
        F.when(tag.isin("-enditem", "-zpower"), _fact(a0_side, a0_nick, "item", none)),
        F.when(tag.isin("-damage", "-heal") & (item_from != "") & (of_ref != ""),
               _fact(of_side, of_nick, "item", item_from)),
        F.when(tag.isin("-damage", "-heal") & (item_from != "") & (of_ref == ""),
               _fact(a0_side, a0_nick, "item_if_held", item_from)),
        F.when((tag == "-status") & F.coalesce(_arg(2), F.lit("")).contains("item: "),
               _fact(a0_side, a0_nick, "item", to_key(_after_colon(_arg(2))))),
        F.when((tag == "-damage") & (ability_from != "") & (of_ref != ""),
               _fact(of_side, of_nick, "ability", ability_from)),
        F.when((tag == "-heal") & src.contains("ability") & (of_ref != ""),
               _fact(a0_side, a0_nick, "ability", to_key(_after_colon(src)))),
        F.when(tag == "-ability", _fact(a0_side, a0_nick, "ability", to_key(_arg(1)))),
        F.when((tag == "-weather") & (of_ref != "") & F.coalesce(_arg(1), F.lit("")).contains("ability:"),
               _fact(of_side, of_nick, "ability", to_key(_after_colon(_arg(1))))),
        F.when((tag == "-immune") & F.coalesce(_arg(1), F.lit("")).contains("ability:"),
               _fact(a0_side, a0_nick, "ability", to_key(_after_colon(_arg(1))))),
        F.when(tag.isin("detailschange", "-formechange", "replace"), _fact(a0_side, a0_nick, "forget_ability", none)),
    )
    exploded = lines.select("battle_id", "seq", F.explode(F.filter(facts, lambda x: x.isNotNull())).alias("f"))
    return exploded.select("battle_id", F.col("f.side").alias("side"), F.col("f.nickname").alias("nickname"),
                           "seq", F.col("f.kind").alias("kind"), F.col("f.value").alias("value")).where(
        F.col("side").isNotNull() & F.col("nickname").isNotNull())


def revealed_attributes(ev: DataFrame) -> DataFrame:
    """Latest item and ability of every member seen: ``item`` is ``unknown_item``
    until revealed, null once known to be gone; ``ability`` null until revealed."""
    folded = _attribute_history(attribute_facts(ev)).select(
        "battle_id", "side", "nickname", F.element_at("states", -1).alias("s"))
    members = roster(ev).select("battle_id", "side", "nickname", "species")
    return members.join(folded, ["battle_id", "side", "nickname"], "left").select(
        "battle_id", "side", "nickname", "species",
        F.when(F.col("s").isNull(), F.lit(UNKNOWN_ITEM)).otherwise(F.col("s.item")).alias("item"),
        F.col("s.ability").alias("ability"),
        F.when(F.col("s").isNull() | (F.col("s.item") == UNKNOWN_ITEM), F.lit("unknown"))
        .when(F.col("s.item").isNull(), F.lit("none")).otherwise(F.lit("held")).alias("item_state"))


_VOLATILE_FOLD = """
aggregate(ops, named_struct('v', CAST(array() AS array<string>), 'out', CAST(array() AS array<struct<seq:bigint,v:array<string>>>)),
  (s, o) -> named_struct('v',
      CASE WHEN o.kind = 'start' THEN array_sort(array_union(s.v, array(o.name))) ELSE array_remove(s.v, o.name) END,
    'out', concat(s.out, array(named_struct('seq', o.seq, 'v',
      CASE WHEN o.kind = 'start' THEN array_sort(array_union(s.v, array(o.name))) ELSE array_remove(s.v, o.name) END)))),
  s -> s.out)
"""


def status_timeline(ev: DataFrame) -> DataFrame:
    """Major and volatile status changes per member.

    ``-status`` sets the major status; ``-curestatus`` cures the named member
    (the side's active member when the name is unknown); ``-cureteam`` cures
    every member of the side seen so far. Volatile statuses (``-start`` /
    ``-end``) form a set per stint, cleared by the switch. Returns
    ``battle_id, seq, side, nickname, kind, status, volatiles``.
    """
    act = with_active(ev.where(F.col("tag").isin(*SWITCH_TAGS, "-status", "-curestatus", "-cureteam")))
    seen = roster(ev).select("battle_id", "side", "nickname", "first_seq")
    named = F.coalesce(member_nick(_arg(0)), F.lit(""))
    major = act.where(F.col("tag").isin("-status", "-curestatus")).select(
        "battle_id", "seq", member_side(_arg(0)).alias("side"), named.alias("nick"), "active_p1", "active_p2",
        F.when(F.col("tag") == "-status", _arg(1)).alias("status"))
    known = seen.select("battle_id", "side", F.col("nickname").alias("nick"), F.lit(True).alias("known"))
    major = major.join(known, ["battle_id", "side", "nick"], "left").select(
        "battle_id", "seq", "side",
        F.when(F.col("known"), F.col("nick")).otherwise(active_of(F.col("side"))).alias("nickname"), "status")
    team = act.where(F.col("tag") == "-cureteam").select("battle_id", F.col("seq").alias("cure_seq"),
                                                          member_side(_arg(0)).alias("side"))
    team = team.join(seen, ["battle_id", "side"]).where(F.col("first_seq") <= F.col("cure_seq")).select(
        "battle_id", F.col("cure_seq").alias("seq"), "side", "nickname", F.lit(None).cast("string").alias("status"))
    majors = stacked(major, team).select("*", F.lit("major").alias("kind"),
                                            F.lit(None).cast("array<string>").alias("volatiles"))
    stints = track_roster(ev).select("battle_id", "side", "nickname", "stint", "start_seq", "end_seq")
    vol = ev.where(F.col("tag").isin("-start", "-end")).select(
        "battle_id", "seq", member_side(_arg(0)).alias("side"), member_nick(_arg(0)).alias("nickname"),
        F.when(F.col("tag") == "-start", "start").otherwise("end").alias("kind"), to_key(_after_colon(_arg(1))).alias("name"))
    vol = vol.join(stints, ["battle_id", "side", "nickname"]).where(
        (F.col("seq") > F.col("start_seq")) & (F.col("end_seq").isNull() | (F.col("seq") < F.col("end_seq"))))
    folded = vol.groupBy("battle_id", "side", "nickname", "stint").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "name"))).alias("ops"))
    vols = folded.select("battle_id", "side", "nickname", F.explode(F.expr(_VOLATILE_FOLD)).alias("o")).select(
        "battle_id", F.col("o.seq").alias("seq"), "side", "nickname", F.lit(None).cast("string").alias("status"),
        F.lit("volatile").alias("kind"), F.col("o.v").alias("volatiles"))
    return stacked(majors, vols).select("battle_id", "seq", "side", "nickname", "kind", "status", "volatiles")


_COUNTER_FOLD = """
aggregate(ops, named_struct('n', 0, 'out', CAST(array() AS array<struct<seq:bigint,n:int>>)),
  (s, o) -> named_struct('n',
      CASE o.kind WHEN 'set' THEN o.n WHEN 'inc' THEN s.n + 1 WHEN 'tick' THEN greatest(s.n - 1, 0) ELSE 0 END,
    'out', CASE WHEN (CASE o.kind WHEN 'set' THEN o.n WHEN 'inc' THEN s.n + 1
                                  WHEN 'tick' THEN greatest(s.n - 1, 0) ELSE 0 END) = s.n AND o.kind = 'tick'
                THEN s.out
                ELSE concat(s.out, array(named_struct('seq', o.seq, 'n',
                     CASE o.kind WHEN 'set' THEN o.n WHEN 'inc' THEN s.n + 1
                                 WHEN 'tick' THEN greatest(s.n - 1, 0) ELSE 0 END))) END),
  s -> s.out)
"""


def condition_timeline(ev: DataFrame) -> DataFrame:
    """Field and side conditions after each event that changes them.

    Weather and terrain are the latest named value (``none`` clears
    weather); trick room toggles. Side conditions count up per
    ``-sidestart`` and reset at ``-sideend``. Protection and wish start at 2
    and tick down at each upkeep; the toxic counter rises per poison tick
    and resets when the side switches. Returns
    ``battle_id, seq, scope, condition, value, counter``.
    """
    tag = F.col("tag")
    field_name = to_key(_after_colon(_arg(0)))
    field_rows = ev.where(tag.isin("-weather", "-fieldstart", "-fieldend")).select(
        "battle_id", "seq", F.lit("field").alias("scope"),
        F.when(tag == "-weather", F.lit("weather")).when(field_name == "trickroom", F.lit("trickroom"))
        .otherwise(F.lit("terrain")).alias("condition"),
        F.when(tag == "-weather", F.when(field_name == "none", F.lit(None)).otherwise(field_name))
        .when(field_name == "trickroom", F.when(tag == "-fieldstart", F.lit("true")).otherwise(F.lit("false")))
        .when(tag == "-fieldstart", field_name).alias("value"),
        F.lit(None).cast("int").alias("counter"))
    side_of = member_side(_arg(0))
    ops = F.array(
        F.when(tag == "-sidestart", _op(side_of, to_key(_after_colon(_arg(1))), "inc", 0)),
        F.when(tag == "-sideend", _op(side_of, to_key(_after_colon(_arg(1))), "reset", 0)),
        F.when((tag == "-singleturn") & to_key(_after_colon(_arg(1))).isin(*PROTECT_MOVES),
               _op(side_of, F.lit("protect"), "set", PROTECT_TURNS)),
        F.when((tag == "move") & (to_key(_arg(1)) == "wish") & ~F.coalesce(_arg(3), F.lit("")).contains("still"),
               _op(side_of, F.lit("wish"), "set", WISH_TURNS)),
        F.when((tag == "-damage") & F.coalesce(_arg(2), F.lit("")).contains("[from] psn")
               & F.coalesce(_arg(1), F.lit("")).contains("tox"), _op(side_of, F.lit("toxiccount"), "inc", 0)),
        F.when(tag.isin(*SWITCH_TAGS), _op(side_of, F.lit("toxiccount"), "reset", 0)),
    )
    side_ops = ev.select("battle_id", "seq", F.explode(F.filter(ops, lambda x: x.isNotNull())).alias("o")).select(
        "battle_id", "seq", "o.*").where(F.col("scope").isNotNull())
    ticked = side_ops.where(F.col("condition").isin("protect", "wish")).select(
        "battle_id", "scope", "condition").distinct()
    upkeeps = ev.where(tag == "upkeep").select("battle_id", "seq")
    ticks = upkeeps.join(ticked, "battle_id").select("battle_id", "seq", "scope", "condition",
                                                     F.lit("tick").alias("kind"), F.lit(0).alias("n"))
    all_ops = stacked(side_ops, ticks)
    folded = all_ops.groupBy("battle_id", "scope", "condition").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "n"))).alias("ops"))
    counters = folded.select("battle_id", "scope", "condition", F.explode(F.expr(_COUNTER_FOLD)).alias("o")).select(
        "battle_id", F.col("o.seq").alias("seq"), "scope", "condition", F.lit(None).cast("string").alias("value"),
        F.col("o.n").alias("counter"))
    return stacked(field_rows, counters)


def form_timeline(ev: DataFrame, species: DataFrame) -> DataFrame:
    """Form changes, transforms, type changes and mega evolution per member.

    A form change gives the member a new species (and so new types) and
    forgets its ability; a transform copies the target's species, types and
    ability until switch-out; ``-start typechange`` sets new types until
    switch-out; ``-mega`` sets the mega flag. Returns ``battle_id, seq, side,
    nickname, change, species, types, until_seq``.
    """
    tag = F.col("tag")
    st = track_roster(ev).select("battle_id", "side", "nickname", "start_seq", "end_seq")
    rows = ev.where(tag.isin("detailschange", "-formechange", "replace", "-transform", "-mega")
                    | ((tag == "-start") & F.lower(F.coalesce(_arg(1), F.lit(""))).contains("typechange"))).select(
        "battle_id", "seq", member_side(_arg(0)).alias("side"), member_nick(_arg(0)).alias("nickname"),
        F.when(tag.isin("detailschange", "-formechange", "replace"), F.lit("form"))
        .when(tag == "-transform", F.lit("transform")).when(tag == "-mega", F.lit("mega"))
        .otherwise(F.lit("typechange")).alias("change"),
        F.when(tag.isin("detailschange", "-formechange", "replace"), to_key(details_species(_arg(1))))
        .when(tag == "-transform", F.lit(None).cast("string")).alias("form_key"),
        member_nick(_arg(1)).alias("target_nick"), member_side(_arg(1)).alias("target_side"),
        F.when((tag == "-start"), F.array(to_key(_arg(2)))).alias("new_types"))
    # The transform target's species is its latest switch-in species at that point.
    targets = track_roster(ev).select("battle_id", F.col("side").alias("target_side"),
                                      F.col("nickname").alias("target_nick"), F.col("species_key").alias("t_key"),
                                      F.col("start_seq").alias("t_start"))
    rows = rows.join(targets, ["battle_id", "target_side", "target_nick"], "left").where(
        F.col("t_start").isNull() | (F.col("t_start") < F.col("seq")))
    rows = rows.groupBy("battle_id", "seq", "side", "nickname", "change", "form_key", "new_types").agg(
        F.max_by("t_key", "t_start").alias("t_key"))
    key = F.coalesce("form_key", "t_key")
    dim = species.select(F.col("id").alias("key"), F.col("types").alias("dim_types"))
    joined = rows.withColumn("key", key).join(dim, "key", "left")
    scoped = joined.join(st, ["battle_id", "side", "nickname"], "left").where(
        F.col("start_seq").isNull() | ((F.col("start_seq") < F.col("seq"))
                                       & (F.col("end_seq").isNull() | (F.col("seq") < F.col("end_seq")))))
    until = F.when(F.col("change").isin("transform", "typechange"), F.col("end_seq"))
    return scoped.select("battle_id", "seq", "side", "nickname", "change", F.col("key").alias("species"),
                         F.coalesce("new_types", "dim_types").alias("types"), until.alias("until_seq"))
