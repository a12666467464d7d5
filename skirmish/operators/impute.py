"""Filling in hidden details of opponent members from priors.

Members are reduced to their distinct evidence first (a name, or a name
with its known moves) so the per-species work runs once per combination and
is joined back by key, never once per battle. Prefix matching expands each
distinct name into its prefixes and equi-joins them with the species list,
so no nested-loop join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.operators.priors import DEFAULT_SPREAD, REVEALED_ABILITIES, REVEALED_ITEMS, UNKNOWN_ITEM
from skirmish.sources.records import PADDING_NAME

EV_COLUMNS = ["ev_hp", "ev_atk", "ev_def", "ev_spa", "ev_spd", "ev_spe"]
MAX_IMPUTED_MOVES = 6
MOVE_SLOTS = 4
EXPECTED_PCT = 60.0
CHANCE_PCT = 20.0


def record_members(records: DataFrame) -> DataFrame:
    """Real members of valid records: ``feed_offset, slot, name, ability, item, moves, known``
    where ``known`` is the move list without empty strings."""
    m = records.select("feed_offset", F.posexplode("members").alias("pos", "m"))
    m = m.where(F.col("m.name") != PADDING_NAME)
    return m.select("feed_offset", (F.col("pos") + 1).cast("int").alias("slot"), F.col("m.name").alias("name"),
                    F.col("m.ability").alias("ability"), F.col("m.item").alias("item"),
                    F.col("m.moves").alias("moves"),
                    F.coalesce(F.filter("m.moves", lambda x: x != ""), F.array().cast("array<string>")).alias("known"))


def resolve_prefix(names: DataFrame, keys: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Match each distinct ``name`` to ``keys(key, key_ord)``: the key equal to the
    name, else the first key (by ``key_ord``) that is a prefix of it, else null.
    ``group`` columns, present on both sides, restrict matches to the same group.
    Returns ``*group, name, key, key_ord``."""
    prefixes = names.select(*group, "name", F.explode(F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1))))
                            .alias("n")).select(*group, "name", F.substring("name", 1, F.col("n")).alias("key"))
    hits = prefixes.join(keys, [*group, "key"])
    best = hits.groupBy(*group, "name").agg(F.min(F.struct((F.col("key") != F.col("name")).alias("inexact"),
                                                           F.col("key_ord"), F.col("key"))).alias("b"))
    return names.join(best, [*group, "name"], "left").select(*group, "name", F.col("b.key").alias("key"),
                                                             F.col("b.key_ord").alias("key_ord"))


def with_entry(members: DataFrame, species: DataFrame) -> DataFrame:
    """Add ``entry``: the priors species each member's name resolves to (exact or first prefix)."""
    names = members.select("name").distinct()
    keys = species.select(F.col("species").alias("key"), F.col("species_ord").alias("key_ord"))
    resolved = resolve_prefix(names, keys).select("name", F.col("key").alias("entry"))
    return members.join(resolved, "name", "left")


def _first_by_ord(priors: DataFrame, kind: str, excluded: list[str] | None = None) -> DataFrame:
    rows = priors.where(F.col("kind") == kind)
    if excluded:
        rows = rows.where(~F.col("value").isin(*excluded))
    return rows.groupBy("species").agg(F.min_by("value", "ord").alias("value"))


def _best_by_pct(priors: DataFrame, kind: str, excluded: list[str]) -> DataFrame:
    rows = priors.where((F.col("kind") == kind) & ~F.col("value").isin(*excluded))
    return rows.groupBy("species").agg(
        F.min_by("value", F.struct((-F.col("pct")).alias("neg"), F.col("ord"))).alias("value"))


def _fill(members: DataFrame, known: Column, usage: DataFrame, random: DataFrame, out: str) -> DataFrame:
    u = usage.select(F.col("species").alias("entry"), F.col("value").alias("u"))
    r = random.select(F.col("species").alias("name"), F.col("value").alias("r"))
    j = members.join(u, "entry", "left").join(r, "name", "left")
    value = (F.when(known.isNotNull(), known).when(F.col("entry").isNotNull(), F.col("u"))
             .otherwise(F.col("r")))
    source = (F.when(known.isNotNull(), "known").when(F.col("entry").isNotNull() & F.col("u").isNotNull(), "usage")
              .when(F.col("entry").isNull() & F.col("r").isNotNull(), "random").otherwise("none"))
    return j.select("feed_offset", "slot", "name", value.alias(out), source.alias("source"))


def impute_ability(members: DataFrame, usage: DataFrame, random: DataFrame) -> DataFrame:
    """Known ability, else the usage entry's first ability, else the random-set
    priors' most common ability that does not announce itself."""
    return _fill(members, F.col("ability"), _first_by_ord(usage, "abilities"),
                 _best_by_pct(random, "abilities", REVEALED_ABILITIES), "ability")


def impute_item(members: DataFrame, usage: DataFrame, random: DataFrame) -> DataFrame:
    """Known item (not null or unknown), else the usage entry's first item that
    does not reveal itself, else the random-set priors' most common such item."""
    known = F.when(F.col("item").isNotNull() & (F.col("item") != UNKNOWN_ITEM), F.col("item"))
    return _fill(members, known, _first_by_ord(usage, "items", REVEALED_ITEMS),
                 _best_by_pct(random, "items", REVEALED_ITEMS), "item")


def impute_spread(members: DataFrame, usage: DataFrame) -> DataFrame:
    """The usage entry's first spread, else the neutral default, as nature and six EVs."""
    first = _first_by_ord(usage, "spreads").select(F.col("species").alias("entry"), F.col("value").alias("s"))
    j = members.join(first, "entry", "left")
    spread = F.when(F.col("entry").isNotNull(), F.col("s"))
    spread = F.coalesce(spread, F.lit(DEFAULT_SPREAD))
    evs = F.split(F.split_part(spread, F.lit(":"), F.lit(2)), ",")
    return j.select("feed_offset", "slot", F.split_part(spread, F.lit(":"), F.lit(1)).alias("nature"),
                    *[F.get(evs, i).try_cast("int").alias(c) for i, c in enumerate(EV_COLUMNS)])


def compatible_moves(members: DataFrame, movesets: DataFrame, random: DataFrame) -> DataFrame:
    """Moves a random-battle member could still have: the unseen moves of every
    sampled combination holding all its known moves (combination order), else
    all unseen moves of its species; ``[]`` for a species without samples.
    Computed once per distinct (species, known-move set)."""
    evidence = members.select("name", F.array_sort(F.array_distinct("known")).alias("kset")).distinct()
    combos = movesets.select(F.col("species").alias("name"), F.col("ord").alias("c_ord"), F.col("moves").alias("c"))
    fits = evidence.join(combos, "name").where(F.forall("kset", lambda k: F.array_contains(F.col("c"), k)))
    from_combos = fits.groupBy("name", "kset").agg(
        F.array_distinct(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("c_ord", "c"))),
                                               lambda e: e.getField("c")))).alias("pool"))
    r_moves = random.where(F.col("kind") == "moves").groupBy("species").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ord", "value"))), lambda e: e.getField("value"))
        .alias("all_moves"))
    r_moves = r_moves.select(F.col("species").alias("name"), "all_moves")
    per = evidence.join(from_combos, ["name", "kset"], "left").join(r_moves, "name", "left")
    unseen_pool = F.array_except(F.coalesce("pool", F.array().cast("array<string>")), F.col("kset"))
    unseen_all = F.array_except(F.coalesce("all_moves", F.array().cast("array<string>")), F.col("kset"))
    per = per.select("name", "kset", F.when(F.size(unseen_pool) > 0, unseen_pool).otherwise(unseen_all)
                     .alias("compatible"))
    keyed = members.select("feed_offset", "slot", "name", "known",
                           F.array_sort(F.array_distinct("known")).alias("kset"))
    return keyed.join(per, ["name", "kset"], "left").select(
        "feed_offset", "slot", "name", "known", F.coalesce("compatible", F.array().cast("array<string>"))
        .alias("moves"))


def impute_moves(members: DataFrame, usage: DataFrame, compatible: DataFrame) -> DataFrame:
    """Known moves completed to six with the usage entry's unseen moves (in
    ``ord`` order) when fewer than four are known; members without an entry get
    the compatible random-set moves appended, uncapped."""
    u = usage.where(F.col("kind") == "moves").groupBy(F.col("species").alias("entry")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ord", "value"))), lambda e: e.getField("value"))
        .alias("u_moves"))
    comp = compatible.select("feed_offset", "slot", F.col("moves").alias("compatible"))
    j = members.join(u, "entry", "left").join(comp, ["feed_offset", "slot"], "left")
    extra = F.filter(F.coalesce("u_moves", F.array().cast("array<string>")),
                     lambda m: ~F.array_contains(F.col("known"), m))
    from_usage = F.when(F.size("known") >= MOVE_SLOTS, F.col("known")).otherwise(
        F.slice(F.concat("known", extra), 1, F.greatest(F.size("known"), F.lit(MAX_IMPUTED_MOVES))))
    moves = F.when(F.col("entry").isNotNull(), from_usage).otherwise(
        F.concat("known", F.coalesce("compatible", F.array().cast("array<string>"))))
    return j.select("feed_offset", "slot", moves.alias("moves"))


_LIKELY_FOLD = """
aggregate(cands, named_struct('free', free, 'stop', free <= 0,
                              'expected', CAST(array() AS array<string>), 'chance', CAST(array() AS array<string>)),
  (acc, c) -> CASE
    WHEN acc.stop THEN acc
    WHEN c.pct > {exp} THEN named_struct('free', acc.free - 1, 'stop', acc.free - 1 <= 0,
                                         'expected', concat(acc.expected, array(c.value)), 'chance', acc.chance)
    WHEN c.pct > {chance} THEN named_struct('free', acc.free, 'stop', false,
                                            'expected', acc.expected, 'chance', concat(acc.chance, array(c.value)))
    ELSE acc END)
""".format(exp=EXPECTED_PCT, chance=CHANCE_PCT)


def likely_moves(members: DataFrame, usage: DataFrame) -> DataFrame:
    """Expected (share > 60, taking a free slot) and chance (share > 20) unseen
    moves by share, stopping once the four slots are full. Computed once per
    distinct (entry, known moves)."""
    cands_all = usage.where(F.col("kind") == "moves").groupBy(F.col("species").alias("entry")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct((-F.col("pct")).alias("neg"), F.col("ord"), F.col("value"),
                                                         F.col("pct")))),
                    lambda e: F.struct(e.getField("value").alias("value"), e.getField("pct").alias("pct")))
        .alias("ranked"))
    evidence = members.where(F.col("entry").isNotNull()).select("entry", "known").distinct()
    per = evidence.join(cands_all, "entry", "left").select(
        "entry", "known", (F.lit(MOVE_SLOTS) - F.size("known")).alias("free"),
        F.filter(F.coalesce("ranked", F.array().cast("array<struct<value:string,pct:double>>")),
                 lambda c: ~F.array_contains(F.col("known"), c.getField("value"))).alias("cands"))
    per = per.select("entry", "known", F.expr(_LIKELY_FOLD).alias("r"))
    empty = F.array().cast("array<string>")
    return members.join(per, ["entry", "known"], "left").select(
        "feed_offset", "slot", F.coalesce("r.expected", empty).alias("expected"),
        F.coalesce("r.chance", empty).alias("chance"))


def resolve_species(names: DataFrame, species: DataFrame) -> DataFrame:
    """Each distinct name matched to a species id (exact, else first prefix in
    file order) with its order, types and base stats."""
    keys = species.select(F.col("id").alias("key"), F.col("ord").alias("key_ord"))
    resolved = resolve_prefix(names, keys)
    dim = species.select(F.col("id").alias("key"), "types", "hp", "attack", "defense", "spa", "spd", "spe")
    return resolved.join(dim, "key", "left").select(
        "name", F.col("key").alias("dex_id"), F.col("key_ord").cast("int").alias("ord"), "types",
        "hp", "attack", "defense", "spa", "spd", "spe")


