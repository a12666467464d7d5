"""Protocol frames as the bots received them, split into ordered events.

Frames are repartitioned once by ``battle_id``; de-duplication of redelivered
frames and the per-battle ``seq`` numbering then reuse that partitioning, so
the whole ingest costs one shuffle. A battle's log is bounded by the game's
turn limit, so a battle never outgrows one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRAME_COLS = ["battle_id", "frame_no", "observer", "observer_side", "format"]


def events(frames: DataFrame) -> DataFrame:
    """One row per protocol line: ``battle_id, frame_no, line_no, seq, tag, side,
    args, observer, observer_side, format``.

    A frame redelivered with the same ``(battle_id, frame_no)`` is read once
    (smallest ``frame_id``). Lines with fewer than two ``|`` fields are
    skipped; ``side`` is ``p1``/``p2`` when the first argument starts with it.
    """
    by_battle = frames.select("frame_id", "text", *FRAME_COLS).repartition("battle_id")
    first = (by_battle.groupBy("battle_id", "frame_no")
             .agg(F.min_by(F.struct("text", "observer", "observer_side", "format"), "frame_id").alias("f"))
             .select("battle_id", "frame_no", "f.*"))
    lines = first.select(*FRAME_COLS, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    fields = F.split("line", r"\|", -1)
    parsed = lines.select(*FRAME_COLS, F.col("line_no").cast("int").alias("line_no"), fields.alias("f"))
    parsed = parsed.where(F.size("f") >= 2)
    first_arg = F.get(F.col("f"), 2)
    side = F.when(first_arg.startswith("p1"), F.lit("p1")).when(first_arg.startswith("p2"), F.lit("p2"))
    seq = F.row_number().over(Window.partitionBy("battle_id").orderBy("frame_no", "line_no"))
    return parsed.select("battle_id", "frame_no", "line_no", seq.cast("bigint").alias("seq"),
                         F.get(F.col("f"), 1).alias("tag"), side.alias("side"),
                         F.slice("f", 3, F.greatest(F.size("f") - 2, F.lit(0))).alias("args"),
                         "observer", "observer_side", "format")


def member_side(ref: Column) -> Column:
    """``p1``/``p2`` of a member reference such as ``p1a: Nick``."""
    return F.when(ref.rlike("^p[12]"), F.substring(ref, 1, 2))


def member_nick(ref: Column) -> Column:
    """The nickname after ``: `` in a member reference; null when there is none."""
    pos = F.locate(": ", ref)
    return F.when(pos > 0, F.substr(ref, pos + 2))


def parse_condition(cond: Column) -> tuple[Column, Column, Column]:
    """``hp/max status?`` as ``(hp, max_hp, status)``; anything with ``fnt`` is ``(0, 0, null)``."""
    fnt = cond.contains("fnt")
    hp = F.regexp_extract(cond, r"^(\d+)/\d+", 1).try_cast("int")
    max_hp = F.regexp_extract(cond, r"^\d+/(\d+)", 1).try_cast("int")
    status = F.nullif(F.regexp_extract(cond, r"^\S+\s+(\S+)", 1), F.lit(""))
    return (F.when(fnt, F.lit(0)).otherwise(hp), F.when(fnt, F.lit(0)).otherwise(max_hp),
            F.when(fnt, F.lit(None).cast("string")).otherwise(status))


def details_species(details: Column) -> Column:
    """Species of a details string ``Species, L81, M``: the text before the first comma."""
    return F.split_part(details, F.lit(","), F.lit(1))


def details_level(details: Column) -> Column:
    """Level from an ``L<n>`` part after the first comma, else 100."""
    lvl = F.regexp_extract(details, r",\s*L(\d+)\s*(?:,|$)", 1).try_cast("int")
    return F.coalesce(lvl, F.lit(100))
