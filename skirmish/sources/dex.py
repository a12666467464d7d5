"""Game dimension files: id-keyed JSON objects stored as text (``dex_files``).

Key order is meaningful (prefix matching takes the first key in file
order), so entries are exploded with their 1-based position. The files are
fixed-size dimensions, small enough for the adaptive planner to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skirmish.operators.game import species_as_of

POKEDEX = "data/pokedex.json"
MOVES = "data/moves.json"
TYPECHART = "data/typechart.json"
NATURES = "data/natures.json"

STAT_FIELDS = [("hp", "hp"), ("attack", "attack"), ("defense", "defense"),
               ("spa", "special-attack"), ("spd", "special-defense"), ("spe", "speed")]

SPECIES_ENTRY = T.StructType([
    T.StructField("num", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("baseStats", T.MapType(T.StringType(), T.LongType())),
    T.StructField("abilities", T.MapType(T.StringType(), T.StringType())),
    T.StructField("weightkg", T.DoubleType()),
    T.StructField("most_likely_ability", T.StringType()),
])

MOVE_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("basePower", T.LongType()),
    T.StructField("priority", T.LongType()),
    T.StructField("pp", T.LongType()),
    T.StructField("flags", T.MapType(T.StringType(), T.LongType())),
    T.StructField("boosts", T.MapType(T.StringType(), T.LongType())),
])


def file_entries(dex_files: DataFrame, path: str | None = None, path_like: str | None = None) -> DataFrame:
    """Top-level entries of the chosen file(s) as ``file_path, gen, ord, id, entry`` (raw JSON text)."""
    files = dex_files
    if path is not None:
        files = files.where(F.col("file_path") == path)
    if path_like is not None:
        files = files.where(F.col("file_path").like(path_like))
    entries = files.select("file_path", "gen", F.posexplode(F.from_json("body", "map<string,string>")))
    return entries.select("file_path", "gen", (F.col("pos") + 1).cast("int").alias("ord"),
                          F.col("key").alias("id"), F.col("value").alias("entry"))


def species(dex_files: DataFrame) -> DataFrame:
    """The species file as ``id, ord, name, types, hp..spe, abilities, most_likely_ability, weightkg``."""
    e = file_entries(dex_files, POKEDEX).select("id", "ord", F.from_json("entry", SPECIES_ENTRY).alias("e"))
    stats = [F.try_element_at(F.col("e.baseStats"), F.lit(src)).cast("int").alias(dst) for dst, src in STAT_FIELDS]
    return e.select("id", "ord", F.col("e.name").alias("name"), F.col("e.types").alias("types"), *stats,
                    F.map_values("e.abilities").alias("abilities"),
                    F.col("e.most_likely_ability").alias("most_likely_ability"),
                    F.col("e.weightkg").alias("weightkg"))


def moves(dex_files: DataFrame) -> DataFrame:
    """The move file as ``id, ord, name, type, category, base_power, priority, pp, flags, boosts``."""
    e = file_entries(dex_files, MOVES).select("id", "ord", F.from_json("entry", MOVE_ENTRY).alias("e"))
    return e.select("id", "ord", "e.name", "e.type", "e.category",
                    F.col("e.basePower").cast("int").alias("base_power"),
                    F.col("e.priority").cast("int").alias("priority"), F.col("e.pp").cast("int").alias("pp"),
                    F.col("e.flags").alias("flags"), F.col("e.boosts").alias("boosts"))


def type_chart(dex_files: DataFrame) -> DataFrame:
    """Attack-by-defend multipliers as ``attack, defend, mult``."""
    e = file_entries(dex_files, TYPECHART).select(F.col("id").alias("attack"), "ord", "entry")
    return e.select("attack", F.explode(F.from_json("entry", "map<string,double>")).alias("defend", "mult"))


def natures(dex_files: DataFrame) -> DataFrame:
    """Nature effects as ``nature, plus, minus`` (null for a neutral nature)."""
    e = file_entries(dex_files, NATURES)
    n = F.from_json("entry", "plus string, minus string")
    return e.select(F.col("id").alias("nature"), n.getField("plus").alias("plus"), n.getField("minus").alias("minus"))


def move_patches(dex_files: DataFrame) -> DataFrame:
    """Per-generation move patches in long form: ``gen, id, field, value`` (value as JSON text)."""
    e = file_entries(dex_files, path_like="data/mods/gen%_move_mods.json")
    return e.select("gen", "id", F.explode(F.from_json("entry", "map<string,string>")).alias("field", "value"))


def species_by_generation(dex_files: DataFrame) -> DataFrame:
    """The species file as it stood in each generation: ``gen, id, ord, types, hp..spe, abilities, most_likely_ability``."""
    patches = file_entries(dex_files, path_like="data/mods/gen%_pokedex_mods.json").select(
        "gen", "id", F.explode(F.from_json("entry", "map<string,string>")).alias("field", "value"))
    rows = species_as_of(file_entries(dex_files, POKEDEX), patches)
    stats = [F.try_element_at("baseStats", F.lit(src)).cast("int").alias(dst) for dst, src in STAT_FIELDS]
    return rows.select("gen", "id", "ord", "types", *stats, F.map_values("abilities").alias("abilities"), "most_likely_ability")
