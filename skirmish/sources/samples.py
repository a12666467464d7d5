"""Sampled random-battle sets, one ``species|level|m1|m2|m3|m4|ability|item`` line each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.functions.casts import try_cast

# Species whose sample lines carry one move, with ability and item shifted left.
ONE_MOVE_SPECIES = ["unown", "ditto"]


def set_samples(samples: DataFrame) -> DataFrame:
    """Typed rows ``line_no, species, level, moves, ability, item``; lines without
    exactly 8 fields (after trimming white space) are skipped."""
    f = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\|", -1)
    rows = samples.select("line_no", f.alias("f")).where(F.size("f") == 8)
    one = F.get("f", 0).isin(*ONE_MOVE_SPECIES)
    return rows.select(
        "line_no",
        F.get("f", 0).alias("species"),
        try_cast(F.get("f", 1), "int").alias("level"),
        F.when(one, F.array(F.get("f", 2))).otherwise(F.slice("f", 3, 4)).alias("moves"),
        F.when(one, F.get("f", 3)).otherwise(F.get("f", 6)).alias("ability"),
        F.when(one, F.get("f", 4)).otherwise(F.get("f", 7)).alias("item"),
    )
