"""Battle state at every turn: the active members, the whole teams, and effective speeds.

A turn's snapshot is the state at its first ``turn`` line, after all earlier events. Every fact of the log
(a switch, a damaged member, a request with the observer's own team) becomes a row with the columns it
sets; ``carried`` brings the latest value of each column to the snapshots with one window per key, so no
range join is needed and a battle costs one sort. Species follow the generation of the battle's format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.keys import to_key
from skirmish.operators import battlestate as bs
from skirmish.operators import eventlog as el
from skirmish.operators.game import BASE_COLUMNS, NEWEST_GEN, OLDEST_GEN, STATS, stat_value
from skirmish.operators.impute import resolve_prefix
from skirmish.session import stacked
from skirmish.sources.protocol import details_level, details_species, member_nick, member_side, parse_condition

BOOSTS = ["atk", "def", "spa", "spd", "spe", "accuracy", "evasion"]
# Speed-doubling abilities and the weather or terrain that triggers them.
SPEED_ABILITIES = {"chlorophyll": "sunnyday", "swiftswim": "raindance", "sandrush": "sandstorm",
                   "slushrush": "hail", "surgesurfer": "electricterrain"}
NO_NAMES = "CAST(array() AS array<string>)"


def _arg(i: int) -> Column:
    return F.get(F.col("args"), i)


def carried(marks: DataFrame, facts: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``marks`` (``*keys, seq`` and others) with the latest value of each of ``values`` that is not
    null in ``facts`` (``*keys, seq, *values``) at or before the mark. Facts state "none" as an empty value."""
    rest = [c for c in marks.columns if c not in (*keys, "seq")]
    both = stacked(facts.select(*keys, "seq", *values), marks.select(*keys, "seq", F.struct(F.lit(True).alias("__mark"), *rest).alias("__at")))
    w = (Window.partitionBy(*keys).orderBy("seq", F.col("__at").isNotNull())
         .rowsBetween(Window.unboundedPreceding, 0))
    latest = both.select(*keys, "seq", "__at", *[F.last(v, ignorenulls=True).over(w).alias(v) for v in values])
    return latest.where("__at is not null").select(*keys, "seq", *[F.col("__at")[c].alias(c) for c in rest], *values)


def started(ops: DataFrame) -> DataFrame:
    """``battle_id, side, seq, names`` after every change: ``ops`` hold ``battle_id, side, seq, kind, name``
    with kind ``start``, ``end`` (of all starts of that name) or ``clear`` (of everything)."""
    grouped = ops.groupBy("battle_id", "side").agg(F.sort_array(F.collect_list(F.struct("seq", "kind", "name"))).alias("ops"))
    states = F.expr("""
        aggregate(ops, CAST(array() AS array<struct<seq:bigint,names:array<string>>>), (out, o) -> concat(out, array(named_struct(
          'seq', o.seq, 'names', CASE o.kind
             WHEN 'start' THEN concat(coalesce(try_element_at(out, -1).names, array()), array(o.name))
             WHEN 'end' THEN filter(coalesce(try_element_at(out, -1).names, array()), x -> x <> o.name)
             ELSE CAST(array() AS array<string>) END))))""")
    return grouped.select("battle_id", "side", F.inline(states))


def battle_gen(fmt: str = "format") -> Column:
    """Generation of a format name, within those the species and move tables cover."""
    gen = F.coalesce(F.regexp_extract(fmt, r"gen(\d)", 1).try_cast("int"), F.lit(NEWEST_GEN))
    return F.greatest(F.lit(OLDEST_GEN), F.least(F.lit(NEWEST_GEN), gen))


def turn_marks(ev: DataFrame) -> DataFrame:
    """The first ``turn`` line of every turn number: ``battle_id, turn, seq, observer_side, gen``."""
    turns = ev.where(F.col("tag") == "turn").select(
        "battle_id", _arg(0).try_cast("int").alias("turn"), "seq", "observer_side", battle_gen().alias("gen"))
    first = turns.where("turn is not null").groupBy("battle_id", "turn").agg(
        F.min(F.struct("seq", "observer_side", "gen")).alias("m"))
    return first.select("battle_id", "turn", "m.*")


def own_teams(ev: DataFrame) -> DataFrame:
    """Members of the observer's team in every request: ``battle_id, side, seq, slot, nickname, member, ...``.

    ``member`` is the nickname for the first slot that has it. Further slots of the same nickname get their
    rank added: log lines cannot name them, so only requests tell about them.
    """
    rows = el.request_snapshots(ev)
    rank = F.row_number().over(Window.partitionBy("battle_id", "seq", "nickname").orderBy("slot"))
    return rows.select("*", F.when(rank == 1, F.col("nickname")).otherwise(F.concat_ws("\n", "nickname", rank)).alias("member"))


def member_facts(ev: DataFrame, own: DataFrame) -> DataFrame:
    """What the log tells about single members, one row per fact; columns it says nothing about are null.

    ``hp``/``max_hp`` are as reported (a percentage for the opponent) with ``hp_seq``; ``known_max`` also
    takes requests. ``status``, ``item`` and ``ability`` are empty for none; ``form``/``level`` come from
    details that outlast a switch; ``stats`` and the moves in it are those of the request.
    """
    keys = ["battle_id", "side", "seq"]
    is_entry = F.col("tag").isin(*el.SWITCH_TAGS)
    hp, max_hp, _ = parse_condition(F.when(is_entry, _arg(2)).when(F.col("tag") == "faint", F.lit("0 fnt")).otherwise(_arg(1)))
    alive_max = F.when(max_hp > 0, max_hp)
    named = is_entry | (F.col("tag") == "detailschange")
    events = ev.where(F.col("tag").isin(*el.HP_TAGS, "faint", "detailschange")).select(
        *keys, member_nick(_arg(0)).alias("member"),
        *[F.when(F.col("tag") != "detailschange", c).alias(n) for c, n in
          ((hp, "hp"), (alive_max, "max_hp"), (alive_max, "known_max"), (F.when(hp.isNotNull(), F.col("seq")), "hp_seq"))],
        F.when(named, to_key(details_species(_arg(1)))).alias("form"), F.when(named, details_level(_arg(1))).alias("level"))
    requests = own.select(*keys, "member", F.when(F.col("max_hp") > 0, F.col("max_hp")).alias("known_max"), "status",
                          F.struct(*[F.col("stats")[s].alias(s) for s in STATS[1:]], "moves").alias("stats"))
    statuses = bs.status_timeline(ev).where(F.col("kind") == "major").select(
        *keys, F.col("nickname").alias("member"), F.coalesce("status", F.lit("")).alias("status"))
    shown = own.select("battle_id", "side", F.col("member").alias("nickname"), "seq", F.inline(F.array(
        F.struct(F.lit("item").alias("kind"), F.col("item").alias("value")),
        F.struct(F.lit("ability").alias("kind"), F.col("ability").alias("value")))))
    attributes = bs.attribute_states(stacked(bs.attribute_facts(ev), shown)).select(
        *keys, F.col("nickname").alias("member"), F.coalesce("item", F.lit("")).alias("item"),
        F.coalesce("ability", F.lit("")).alias("ability"))
    return stacked(events, requests, statuses, attributes)


MEMBER_VALUES = ["hp", "max_hp", "hp_seq", "known_max", "form", "level", "status", "item", "ability", "stats"]


def stint_facts(ev: DataFrame) -> DataFrame:
    """What holds for a side's active member until its next switch: nickname, form, changed types, boosts, volatiles."""
    tag, keys = F.col("tag"), ["battle_id", "side", "seq"]
    sided = ev.where(F.col("side").isNotNull())
    none = F.expr(NO_NAMES)
    entries = sided.where(tag.isin(*el.SWITCH_TAGS)).select(
        *keys, member_nick(_arg(0)).alias("nickname"), to_key(details_species(_arg(1))).alias("stint_form"), none.alias("new_types"),
        *[F.lit(0).alias(s) for s in BOOSTS], none.alias("volatiles"))
    forms = sided.where(tag.isin("detailschange", "-formechange")).select(
        *keys, to_key(details_species(_arg(1))).alias("stint_form"))
    # A transformed member takes the form that its target has at that moment.
    copies = sided.where(tag == "-transform").select(
        "battle_id", member_side(_arg(1)).alias("side"), "seq", F.col("side").alias("copier"))
    copied = carried(copies, stacked(entries.select(*keys, "stint_form"), forms), ["battle_id", "side"], ["stint_form"])
    copied = copied.select("battle_id", F.col("copier").alias("side"), "seq", "stint_form")
    types = sided.where((tag == "-start") & (to_key(_arg(1)) == "typechange")).select(
        *keys, F.transform(F.split(_arg(2), "/"), to_key).alias("new_types"))
    kind = F.when(tag == "-start", "start").when(tag == "-end", "end").otherwise("clear")
    volatile = started(sided.where(tag.isin("-start", "-end", *el.SWITCH_TAGS)).select(
        *keys, kind.alias("kind"), F.when(kind != "clear", _condition(_arg(1))).alias("name")))
    volatile = volatile.select(*keys, F.array_sort(F.array_distinct("names")).alias("volatiles"))
    boosts = el.boost_timeline(ev).select(*keys, *[F.when(F.col("stat") == s, F.col("stage")).alias(s) for s in BOOSTS])
    return stacked(entries, forms, copied, types, volatile, boosts)


STINT_VALUES = ["nickname", "stint_form", "new_types", *BOOSTS, "volatiles"]


def _condition(name: Column) -> Column:
    """Id of a condition's name, without what it comes from (``move: Stealth Rock``)."""
    return to_key(F.regexp_replace(name, r"^[a-z]+: ", ""))


def field_facts(ev: DataFrame) -> DataFrame:
    """Weather, terrain and trick room: ``battle_id, seq`` and the columns an event sets, empty once ended."""
    name, tag = _condition(_arg(0)), F.col("tag")
    on = tag == "-fieldstart"
    return ev.where(tag.isin("-weather", "-fieldstart", "-fieldend")).select(
        "battle_id", "seq", F.when(tag == "-weather", F.when(name == "none", "").otherwise(name)).alias("weather"),
        F.when((tag != "-weather") & name.endswith("terrain"), F.when(on, name).otherwise("")).alias("terrain"),
        F.when((tag != "-weather") & (name == "trickroom"), on).alias("trick_room"))


def with_species(rows: DataFrame, species: DataFrame, key: str, names: DataFrame) -> DataFrame:
    """Resolve the name key in column ``key`` to a species (exact, else first prefix in file order) of the
    row's ``gen``; adds ``species``, ``form_types`` and ``base_<stat>``. ``names`` (``name``) holds at least
    the keys in ``rows``; the game has some 1,300 species, so both lists are broadcast."""
    keys = species.where(F.col("gen") == NEWEST_GEN).select(F.col("id").alias("key"), F.col("ord").alias("key_ord"))
    names = names.where("name is not null").distinct()
    resolved = resolve_prefix(names, keys).select(F.col("name").alias(key), F.col("key").alias("species"))
    dim = species.select("gen", F.col("id").alias("species"), F.col("types").alias("form_types"),
                         *[F.col(BASE_COLUMNS[s]).alias(f"base_{s}") for s in STATS])
    return rows.join(F.broadcast(resolved), key, "left").join(F.broadcast(dim), ["gen", "species"], "left")


def computed_stat(stat: str) -> Column:
    """A stat with the spread assumed for unseen opponents: 85 effort values everywhere and a neutral nature."""
    none = F.lit(None).cast("string")
    return stat_value(stat, F.col(f"base_{stat}"), F.lit(bs.DEFAULT_EV), F.col("level"), F.col("species"), none, none)


def turn_states(ev: DataFrame, species: DataFrame, stints: DataFrame | None = None, members: DataFrame | None = None) -> DataFrame:
    """Both sides' active members at every turn, with the field and their side's conditions.

    ``species`` is the species table by generation. The observer's member has the stats of the latest
    request, null before the first; the opponent's are computed. An item is ``unknown_item`` until revealed
    and null once known to be gone. Redelivered and late frames change nothing, as events are ordered by frame.
    ``stints`` and ``members`` are the ``stint_facts`` and ``member_facts`` of the events, where they are stored.
    """
    stints = stint_facts(ev) if stints is None else stints
    members = member_facts(ev, own_teams(ev)) if members is None else members
    sides = turn_marks(ev).withColumn("side", F.explode(F.array(F.lit("p1"), F.lit("p2"))))
    rows = carried(sides, stints, ["battle_id", "side"], STINT_VALUES).where("nickname is not null")
    conditions = ev.where(F.col("tag").isin("-sidestart", "-sideend") & F.col("side").isNotNull()).select(
        "battle_id", "side", "seq", F.when(F.col("tag") == "-sidestart", "start").otherwise("end").alias("kind"),
        _condition(_arg(1)).alias("name"))
    rows = carried(rows, started(conditions), ["battle_id", "side"], ["names"])
    rows = carried(rows, field_facts(ev), ["battle_id"], ["weather", "terrain", "trick_room"])
    rows = carried(rows.withColumn("member", F.col("nickname")), members, ["battle_id", "side", "member"], MEMBER_VALUES)
    rows = with_species(rows, species, "stint_form", stints.select(F.col("stint_form").alias("name")))
    is_own = F.col("side") == F.col("observer_side")
    max_hp = F.when(is_own, F.col("max_hp")).otherwise(computed_stat("hp"))
    hp = F.when(is_own | (F.col("hp") == 0), F.col("hp").cast("double")).otherwise(F.col("hp") / F.col("max_hp") * computed_stat("hp"))
    names = F.coalesce("names", F.expr(NO_NAMES))
    counted = F.transform(F.array_sort(F.array_distinct(names)), lambda name: F.struct(
        name.alias("name"), F.size(F.filter(names, lambda other: other == name)).alias("count")))
    blank = lambda c: F.nullif(F.col(c), F.lit(""))
    return rows.select(
        "battle_id", "turn", "side", "nickname", "species", "level",
        F.when(F.size("new_types") > 0, F.col("new_types")).otherwise(F.col("form_types")).alias("types"),
        hp.alias("hp"), max_hp.cast("double").alias("max_hp"),
        *[F.when(is_own, F.col("stats")[s]).otherwise(computed_stat(s)).alias(s) for s in STATS[1:]],
        F.struct(*BOOSTS).alias("boosts"), F.when(F.col("hp") > 0, blank("status")).alias("status"),
        F.when(F.col("item").isNull(), bs.UNKNOWN_ITEM).otherwise(blank("item")).alias("item"), blank("ability").alias("ability"),
        "volatiles", counted.alias("conditions"), blank("weather").alias("weather"), blank("terrain").alias("terrain"),
        F.coalesce("trick_room", F.lit(False)).alias("trick_room"), "seq", "observer_side", "gen",
        F.when(is_own, F.col("stats.moves")).alias("moves"))


TURN_STATE_COLUMNS = ["battle_id", "turn", "side", "nickname", "species", "level", "types", "hp", "max_hp", "atk", "def", "spa", "spd",
                      "spe", "boosts", "status", "item", "ability", "volatiles", "conditions", "weather", "terrain", "trick_room"]


def opponent_teams(ev: DataFrame) -> DataFrame:
    """The opponent's members: ``battle_id, side, slot, nickname, first_seq, preview_form, preview_level``.

    Previewed members come first, in preview order, then others by first appearance. Each nickname takes one
    previewed member of its species that no earlier one has taken, an exact name before one that merely
    begins alike. As a preview names the whole team, nicknames left over take the members left over, so a
    team never outgrows its preview. Members never sent out have no nickname.
    """
    theirs = ev.where(F.col("side") != F.col("observer_side"))
    preview = theirs.where(F.col("tag") == "poke").groupBy("battle_id", "side").agg(F.sort_array(F.collect_list(F.struct(
        "seq", to_key(details_species(_arg(1))).alias("form"), details_level(_arg(1)).alias("level")))).alias("preview"))
    seen = theirs.where(F.col("tag").isin(*el.SWITCH_TAGS)).groupBy("battle_id", "side", member_nick(_arg(0)).alias("nickname")).agg(
        F.min(F.struct("seq", to_key(details_species(_arg(1))).alias("form"))).alias("first"))
    seen = seen.groupBy("battle_id", "side").agg(F.collect_list(F.struct("first.seq", "nickname", "first.form")).alias("seen"))
    # Spark forgets after a full join where the rows of a battle lie; after a union by battle it does not.
    both = stacked(preview, seen).groupBy("battle_id", "side").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("preview", "seen")]).select(
        "battle_id", "side", F.expr("coalesce(preview, array())").alias("preview"), F.expr("coalesce(seen, array())").alias("seen"))
    # ``taken`` lists the preview place of each seen member in turn, 0 for none; exact names choose first.
    matched = both.withColumn("seen", F.expr("""
        array_sort(transform(seen, s -> named_struct('other', NOT exists(preview, p -> p.form = s.form),
                                                     'seq', s.seq, 'nickname', s.nickname, 'form', s.form)))"""))
    matched = matched.withColumn("taken", F.expr("""
        aggregate(seen, CAST(array() AS array<int>), (taken, s) -> concat(taken, array(coalesce(array_min(filter(
          transform(preview, (p, i) -> CASE
            WHEN array_contains(taken, i + 1) THEN NULL WHEN p.form = s.form THEN i + 1
            WHEN s.other AND (startswith(s.form, p.form) OR startswith(p.form, s.form)) THEN i + 1 END),
          place -> place IS NOT NULL)), 0))))"""))
    matched = matched.withColumn("free", F.expr("filter(transform(preview, (p, i) -> i + 1), place -> NOT array_contains(taken, place))"))
    matched = matched.withColumn("taken", F.expr("""
        transform(taken, (place, i) -> CASE WHEN place > 0 THEN place ELSE coalesce(get(free, size(filter(
          arrays_zip(seen, taken), z -> z.taken = 0 AND z.seen.seq < seen[i].seq))), 0) END)"""))
    previewed = matched.select("battle_id", "side", F.posexplode("preview").alias("i", "p"), "seen", "taken")
    previewed = previewed.withColumn("at", F.array_position("taken", F.col("i") + 1).cast("int")).select(
        "battle_id", "side", (F.col("i") + 1).alias("slot"), F.expr("get(seen, at - 1)").alias("s"), F.col("p.form").alias("preview_form"),
        F.col("p.level").alias("preview_level"))
    others = matched.select("battle_id", "side", F.size("preview").alias("n"), F.posexplode(F.expr(
        "array_sort(transform(filter(arrays_zip(seen, taken), z -> z.taken = 0), z -> named_struct('seq', z.seen.seq, 'nickname', z.seen.nickname)))"))
        .alias("i", "s")).select("battle_id", "side", (F.col("n") + F.col("i") + 1).alias("slot"), "s")
    columns = ["battle_id", "side", "slot", F.col("s.nickname").alias("nickname"), F.col("s.seq").alias("first_seq")]
    return stacked(previewed.select(*columns, "preview_form", "preview_level"), others.select(*columns))


def team_snapshots(ev: DataFrame, species: DataFrame, states: DataFrame, own: DataFrame, members: DataFrame) -> DataFrame:
    """Every member of both teams at every turn: the observer's from its latest request, the opponent's as known by then.

    ``states``, ``own`` and ``members`` are the ``turn_states``, ``own_teams`` and ``member_facts`` of the same
    events; active members take their values from the states. A fainted member has 0 HP, its last known
    maximum and no status.
    """
    marks = turn_marks(ev)
    requests = own.groupBy("battle_id", "seq").agg(F.collect_list(F.struct(
        "slot", "nickname", "member", to_key("species").alias("team_form"), F.col("hp").alias("r_hp"), "seq")).alias("team"))
    mine = carried(marks, requests, ["battle_id"], ["team"]).withColumn("side", F.col("observer_side"))
    mine = mine.select(*marks.columns, "side", F.explode("team").alias("m")).select(
        *marks.columns, "side", "m.slot", "m.nickname", "m.member", "m.team_form", "m.r_hp", F.col("m.seq").alias("r_seq"))
    # One list per battle and a left join keep the rows where they are by battle, so that ``carried`` needs no shuffle.
    lists = opponent_teams(ev).groupBy("battle_id").agg(F.collect_list(F.struct(
        "side", "slot", "preview_form", "preview_level", "first_seq", "nickname")).alias("team"))
    known = F.filter("team", lambda m: m["preview_form"].isNotNull() | (m["first_seq"] < F.col("seq")))
    theirs = marks.join(lists, "battle_id", "left").select(*marks.columns, F.explode(known).alias("m"))
    theirs = theirs.select(*marks.columns, "m.side", "m.slot", "m.preview_form", "m.preview_level",
                           F.when(F.col("m.first_seq") < F.col("seq"), F.col("m.nickname")).alias("nickname")).withColumn("member", F.col("nickname"))
    rows = carried(stacked(mine, theirs), members, ["battle_id", "side", "member"], MEMBER_VALUES)
    # Members never sent out share the null nickname, for which the log holds no facts.
    rows = rows.withColumn("form", F.coalesce("team_form", "form", "preview_form")).withColumn("level", F.coalesce("level", "preview_level"))
    previewed = ev.where(F.col("tag") == "poke").select(to_key(details_species(_arg(1))).alias("name"))
    names = own.select(to_key("species").alias("name")).union(members.select("form")).union(previewed)
    rows = with_species(rows, species, "form", names)
    is_own = F.col("side") == F.col("observer_side")
    own_hp = F.when(F.col("hp_seq") > F.col("r_seq"), F.col("hp")).otherwise(F.col("r_hp")).cast("double")
    full = computed_stat("hp")
    hp = F.when(is_own, own_hp).when(F.col("hp") == 0, 0.0).otherwise(F.coalesce(F.col("hp") / F.col("max_hp"), F.lit(1.0)) * full)
    blank = lambda c: F.nullif(F.col(c), F.lit(""))
    rows = rows.select(
        "battle_id", "turn", "side", "slot", "nickname", "member", "species", hp.alias("hp"),
        F.when(is_own, F.col("known_max")).otherwise(full).cast("double").alias("max_hp"), F.when(hp > 0, blank("status")).alias("status"),
        F.when(F.col("item").isNull(), bs.UNKNOWN_ITEM).otherwise(blank("item")).alias("item"), blank("ability").alias("ability"),
        "observer_side", "gen", "seq")
    values = ["species", "hp", "max_hp", "status", "item", "ability"]
    active = states.select("battle_id", "turn", "side", F.col("nickname").alias("member"), F.struct(*values).alias("active_values"))
    rows = rows.join(active, ["battle_id", "turn", "side", "member"], "left")
    on_field = F.col("active_values").isNotNull()
    return rows.select("battle_id", "turn", "side", "slot", on_field.alias("active"), *[
        F.when(on_field, F.col("active_values")[v]).otherwise(F.col(v)).alias(v) for v in values], "nickname", "observer_side", "gen", "seq")


TEAM_COLUMNS = ["battle_id", "turn", "side", "slot", "species", "active", "hp", "max_hp", "status", "item", "ability"]


def stage_multiplier(stage: Column) -> Column:
    """Stat multiplier of a boost stage: (2 + n) / 2 upward, 2 / (2 - n) downward."""
    n = F.coalesce(stage, F.lit(0))
    return F.when(n >= 0, (n + 2) / 2.0).otherwise(2.0 / (2 - n))


def has_condition(name: str) -> Column:
    return F.exists("conditions", lambda c: c["name"] == name)


def effective_speeds(states: DataFrame) -> DataFrame:
    """Speed of the active members with boosts, ability, item, status and tailwind, and who acts first at equal priority.

    All factors multiply and the result is cut to a whole number once. A tie goes to the opponent, under trick
    room to the observer. Without an active member or a known speed on either side nobody is said to be first.
    """
    ability, factor = F.col("ability"), stage_multiplier(F.col("boosts.spe"))
    triggered = F.lit(False)
    for name, condition in SPEED_ABILITIES.items():
        triggered = triggered | ((ability == name) & ((F.col("weather") == condition) | (F.col("terrain") == condition)))
    quick, hurt = F.coalesce(ability == "quickfeet", F.lit(False)), F.col("status").isNotNull()
    for holds, times in ((triggered, 2.0), ((ability == "unburden") & F.col("item").isNull(), 2.0), (has_condition("tailwind"), 2.0),
                         (quick & hurt, 1.5), (F.col("item") == "choicescarf", 1.5), ((F.col("status") == "par") & ~quick, 0.5)):
        factor = factor * F.when(holds, times).otherwise(1.0)
    rows = states.withColumn("speed", (F.col("spe") * factor).cast("int"))
    own = F.col("side") == F.col("observer_side")
    both = Window.partitionBy("battle_id", "turn")
    ours, others = (F.max(F.when(which, F.col("speed"))).over(both) for which in (own, ~own))
    first = F.when(F.col("trick_room"), ~(ours > others)).otherwise(ours > others)
    return rows.select("battle_id", "turn", "side", "speed", F.when(own, first).otherwise(~first).alias("moves_first"))
