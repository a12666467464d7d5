"""Random-battle set samples: battle forms and per-species usage shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.keys import to_key
from skirmish.operators.priors import DEFAULT_SPREAD

# Samples of this species are obsolete and dropped.
DROPPED_SPECIES = ["ditto"]


def mega_suffix(item: Column) -> Column:
    """Form suffix a held mega stone implies: ``mega``, ``megax`` or ``megay``."""
    return (F.when(item.endswith("ite") & (item != "eviolite"), F.lit("mega"))
            .when(item.endswith("itex"), F.lit("megax"))
            .when(item.endswith("itey"), F.lit("megay")))


def canonicalize(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Map samples to battle forms: a mega stone renames the species and sets
    that form's most likely ability; ``return`` becomes ``return102``; samples
    of dropped or unknown species are removed (inner join with the species table)."""
    suffix = mega_suffix(F.col("item"))
    staged = samples.select("*", suffix.alias("suffix")).withColumn(
        "form", F.when(F.col("suffix").isNotNull(), F.concat("species", "suffix")).otherwise(F.col("species")))
    dim = species.select(F.col("id").alias("form"), "most_likely_ability")
    joined = staged.join(dim, "form").where(~F.col("form").isin(*DROPPED_SPECIES))
    return joined.select(
        "line_no", F.col("form").alias("species"), "level",
        F.transform("moves", lambda m: F.when(m == "return", F.lit("return102")).otherwise(m)).alias("moves"),
        F.when(F.col("suffix").isNotNull(), to_key("most_likely_ability")).otherwise(F.col("ability")).alias("ability"),
        "item")


def share(count: Column, total: Column) -> Column:
    """``round(100 * count / total, 3)`` rounded half away from zero, in decimal arithmetic."""
    return F.round(count.cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 3).cast("double")


def random_set_priors(canon: DataFrame) -> DataFrame:
    """Per species, the share of lines with each move, item and ability (a
    line's repeated moves count once) plus the constant spread at 100%.
    ``ord`` is first-seen order: first line, then position in the line."""
    lines = canon.groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    moves = canon.select("species", "line_no", F.posexplode(F.array_distinct("moves")).alias("pos", "value")).select(
        "species", F.lit("moves").alias("kind"), "value", "line_no", "pos")
    items = canon.select("species", F.lit("items").alias("kind"), F.col("item").alias("value"), "line_no",
                         F.lit(0).alias("pos"))
    abilities = canon.select("species", F.lit("abilities").alias("kind"), F.col("ability").alias("value"),
                             "line_no", F.lit(0).alias("pos"))
    facts = moves.unionByName(items).unionByName(abilities)
    counted = facts.groupBy("species", "kind", "value").agg(
        F.count(F.lit(1)).alias("c"), F.min(F.struct("line_no", "pos")).alias("first"))
    ranked = counted.join(lines, "species").select(
        "species", "kind", "value", share(F.col("c"), F.col("n")).alias("pct"),
        F.row_number().over(Window.partitionBy("species", "kind").orderBy("first")).cast("int").alias("ord"))
    spreads = lines.select("species", F.lit("spreads").alias("kind"), F.lit(DEFAULT_SPREAD).alias("value"),
                           F.lit(100.0).alias("pct"), F.lit(1).alias("ord"))
    return ranked.unionByName(spreads)


def moveset_priors(canon: DataFrame) -> DataFrame:
    """Share of each order-insensitive move combination per species, with
    ``ord`` the rank of its first line."""
    lines = canon.groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    combos = canon.groupBy("species", F.array_sort("moves").alias("moves")).agg(
        F.count(F.lit(1)).alias("c"), F.min("line_no").alias("first"))
    return combos.join(lines, "species").select(
        "species", "moves", share(F.col("c"), F.col("n")).alias("pct"),
        F.row_number().over(Window.partitionBy("species").orderBy("first")).cast("int").alias("ord"))
