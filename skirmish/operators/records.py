"""Projections of parsed battle records: training rows, wide slot rows and term arrays.

All are single ``select``s over the parsed member array, so they run inside
one whole-stage-codegen span and work the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.sources.records import PADDING_NAME, first_win, real_members, team_sentence

SLOTS = range(1, 7)


def training_rows(records: DataFrame, keep: tuple[str, ...] = ("feed_offset",)) -> DataFrame:
    """Team sentence (six names joined by spaces, padding kept) and the opponent's result."""
    return records.select(*keep, team_sentence(F.col("members")).alias("pokemon"),
                          first_win(F.col("members")).alias("win"))


def _slot_value(member: Column, field: str) -> Column:
    if field == "type":
        value = F.get(member.getField("types"), 0)
    else:
        value = member.getField(field)
    return F.when(member.getField("name") != F.lit(PADDING_NAME), value)


def slot_columns(members: Column) -> list[Column]:
    """``p1, ability1, item1, type1 .. p6, ..., type6``; null for padding slots."""
    cols = []
    for j in SLOTS:
        m = F.get(members, j - 1)
        cols += [_slot_value(m, "name").alias(f"p{j}"), _slot_value(m, "ability").alias(f"ability{j}"),
                 _slot_value(m, "item").alias(f"item{j}"), _slot_value(m, "type").alias(f"type{j}")]
    return cols


def flatten_slots(records: DataFrame, keep: tuple[str, ...] = ("feed_offset",)) -> DataFrame:
    """One wide row per record: opponent, turns (0 when not an integer) and per-slot fields."""
    return records.select(*keep, F.col("player").alias("opponent"),
                          F.coalesce(F.col("turns"), F.lit(0).cast("bigint")).alias("turns"),
                          *slot_columns(F.col("members")))


def term_columns(members: Column) -> list[Column]:
    """Arrays ``poke, abilities, items, types`` over real members in slot order, nulls left out."""
    real = real_members(members)

    def pick(fn) -> Column:
        return F.filter(F.transform(real, fn), lambda v: v.isNotNull())

    return [pick(lambda m: m.getField("name")).alias("poke"),
            pick(lambda m: m.getField("ability")).alias("abilities"),
            pick(lambda m: m.getField("item")).alias("items"),
            pick(lambda m: F.get(m.getField("types"), 0)).alias("types")]


def term_arrays(records: DataFrame, keep: tuple[str, ...] = ("feed_offset",)) -> DataFrame:
    """The multi-valued term arrays that usage panels count."""
    return records.select(*keep, *term_columns(F.col("members")))


def distinct_records(parsed: DataFrame) -> DataFrame:
    """One row per distinct valid message text with its first offset, copy count and first arrival.

    Redeliveries are byte-equal texts; partial aggregation folds local copies
    before the shuffle on the text.
    """
    return (parsed.where("valid")
            .groupBy("value")
            .agg(F.min("feed_offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"),
                 F.min("arrived_at").alias("first_arrived"))
            .select("first_offset", "copies", "first_arrived", "value"))


def stamp(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``timestamp`` (processing time truncated to the second, UTC) and its ``date``.

    ``clock`` replaces the current time, for replays and tests.
    """
    now = F.current_timestamp() if clock is None else clock
    return df.withColumn("timestamp", F.date_trunc("second", now)).withColumn("date", F.to_date("timestamp"))


def append_training(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union of the training history and new rows; nothing is de-duplicated."""
    return history.unionByName(batch, allowMissingColumns=True)
