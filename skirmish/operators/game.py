"""Game arithmetic over dimension tables: stats, type multipliers and
per-generation move tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Damage types that were physical before moves had their own category (generation 3).
GEN3_PHYSICAL_TYPES = ["normal", "fighting", "flying", "poison", "ground", "rock", "bug", "ghost", "steel"]
MOVE_FIELDS = {"type": "string", "category": "string", "basePower": "int", "priority": "int", "pp": "int"}
OLDEST_GEN, NEWEST_GEN = 3, 8
DEFAULT_IV = 31
# Species whose HP stat is always 1.
ONE_HP_SPECIES = ["shedinja"]
STATS = ["hp", "atk", "def", "spa", "spd", "spe"]
# Base-stat columns of the species table for each battle stat.
BASE_COLUMNS = {"hp": "hp", "atk": "attack", "def": "defense", "spa": "spa", "spd": "spd", "spe": "spe"}


def moves_as_of(moves: DataFrame, patches: DataFrame, gens: tuple[int, int] = (OLDEST_GEN, NEWEST_GEN)) -> DataFrame:
    """The move table as of each generation in ``gens`` (inclusive range).

    For every move and field, the patch of the lowest generation at or above
    the target that sets the field wins, else the base value; patches for
    moves missing from the base are ignored. Each patch row is fanned out to
    the targets it can affect (at most six) rather than joined by range.
    In generation 3 a damaging move's category follows its type.
    """
    lo, hi = gens
    fanned = patches.where(F.col("field").isin(*MOVE_FIELDS)).select(
        F.explode(F.sequence(F.lit(lo), F.least(F.col("gen"), F.lit(hi)))).alias("g"), "gen", "id", "field", "value")
    winning = fanned.groupBy("g", "id", "field").agg(F.min_by("value", "gen").alias("value"))
    wide = winning.groupBy("g", "id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"p_{f}") for f in MOVE_FIELDS])
    base = moves.select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("g"), "id", "type", "category",
                        F.col("base_power").alias("basePower"), "priority", "pp")
    joined = base.join(wide, ["g", "id"], "left")
    resolved = {f: F.coalesce(F.col(f"p_{f}").try_cast(t), F.col(f).cast(t)) for f, t in MOVE_FIELDS.items()}
    category = F.when((F.col("g") == 3) & (resolved["basePower"] > 0),
                      F.when(resolved["type"].isin(*GEN3_PHYSICAL_TYPES), F.lit("physical"))
                      .otherwise(F.lit("special"))).otherwise(resolved["category"])
    return joined.select(F.col("g").cast("int").alias("gen"), "id", resolved["type"].alias("type"),
                         category.alias("category"), resolved["basePower"].alias("base_power"),
                         resolved["priority"].alias("priority"), resolved["pp"].alias("pp"))


def type_effectiveness(species: DataFrame, chart: DataFrame, attack_types: list[str]) -> DataFrame:
    """Multiplier of each attacking type against each species: the product of
    chart entries over the species' distinct types (a missing entry counts 1),
    labelled ``immune``, ``super``, ``resisted`` or ``neutral``.

    ``attack_types`` are the chart's keys, a fixed list of about twenty.
    """
    pairs = species.select(F.col("id").alias("species"),
                           F.explode(F.array(*[F.lit(a) for a in attack_types])).alias("attack"),
                           F.explode_outer(F.array_distinct("types")).alias("defend"))
    hits = pairs.join(chart, ["attack", "defend"], "left")
    mult = hits.groupBy("attack", "species").agg(F.product(F.coalesce("mult", F.lit(1.0))).alias("mult"))
    label = (F.when(F.col("mult") == 0, "immune").when(F.col("mult") > 1, "super")
             .when(F.col("mult") < 1, "resisted").otherwise("neutral"))
    return mult.select("attack", "species", "mult", label.alias("label"))


def stat_value(stat: str, base: Column, ev: Column, level: Column, species_id: Column,
               plus: Column, minus: Column) -> Column:
    """One battle stat from base stat, EVs, level and nature (IV 31)."""
    core = F.floor((base * 2 + DEFAULT_IV + F.floor(ev / 4)) * level / 100)
    if stat == "hp":
        return F.when(species_id.isin(*ONE_HP_SPECIES), F.lit(1)).otherwise(core + level + 10).cast("int")
    value = (core + 5).cast("double")
    value = F.when(plus == stat, value * 1.1).otherwise(value)
    value = F.when(minus == stat, value / 1.1).otherwise(value)
    return value.cast("int")


def with_stats(members: DataFrame, species: DataFrame, natures: DataFrame,
               keep: tuple[str, ...] = ("team_id", "slot")) -> DataFrame:
    """Six battle stats per member; null stats for species missing from the table."""
    dim = species.select(F.col("id").alias("species"), *[F.col(c).alias(f"base_{c}") for c in set(BASE_COLUMNS.values())])
    nat = natures.select("nature", "plus", "minus")
    joined = members.join(dim, "species", "left").join(nat, "nature", "left")
    stats = [stat_value(s, F.col(f"base_{BASE_COLUMNS[s]}"), F.col(f"ev_{s}"), F.col("level"), F.col("species"),
                        F.col("plus"), F.col("minus")).alias(s) for s in STATS]
    return joined.select(*keep, "species", *stats)


# Species fields that per-generation patches replace, with their JSON types.
SPECIES_PATCH_FIELDS = {"types": "array<string>", "baseStats": "map<string,bigint>",
                        "abilities": "map<string,string>", "most_likely_ability": "string"}


def species_as_of(entries: DataFrame, patches: DataFrame, gens: tuple[int, int] = (OLDEST_GEN, NEWEST_GEN)) -> DataFrame:
    """The species table as of each generation in ``gens`` (inclusive range): ``gen, id, ord`` and the fields.

    ``entries``: ``id, ord, entry`` (JSON text); ``patches``: ``gen, id, field, value`` (JSON text, strings
    without quotes). For each field the patch of the lowest generation at or above the target replaces the
    whole value; generation 3 takes no species patches; patches of ids missing from the entries are ignored.
    """
    lo, hi = gens
    parsed = lambda text, kind: text if kind == "string" else F.from_json(text, kind)
    fanned = patches.where(F.col("gen").between(4, hi) & F.col("field").isin(*SPECIES_PATCH_FIELDS)).select(
        F.explode(F.sequence(F.lit(4), "gen")).alias("g"), "gen", "id", "field", "value")
    winning = fanned.groupBy("g", "id", "field").agg(F.min_by("value", "gen").alias("value"))
    wide = winning.groupBy("g", "id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"p_{f}") for f in SPECIES_PATCH_FIELDS])
    base = entries.select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("g"), "id", "ord", "entry")
    return base.join(wide, ["g", "id"], "left").select(F.col("g").cast("int").alias("gen"), "id", "ord", *[
        F.coalesce(parsed(F.col(f"p_{f}"), kind), parsed(F.get_json_object("entry", f"$.{f}"), kind)).alias(f)
        for f, kind in SPECIES_PATCH_FIELDS.items()])
