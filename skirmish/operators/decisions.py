"""Decision rules over one-turn games: expected payoffs, informative replies,
the maximin (safest) action and a blend of mixed strategies.

The games themselves are inputs (outcome and strategy tables); these operators
only reduce them, with hash aggregates keyed by game so each game's small
matrix is reduced in one place after map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["game_id", "scenario", "action", "reply"]


def _ordered_sum(value: Column, *order: str) -> Column:
    """Sum of the known values of a small group in a fixed order, so that equal groups give bit-equal sums."""
    rows = F.array_sort(F.collect_list(F.when(value.isNotNull(), F.struct(*order, value.alias("value")))))
    return F.when(F.size(rows) > 0, F.aggregate(rows, F.lit(0.0), lambda total, row: total + row["value"]))


def expected_payoffs(outcomes: DataFrame) -> DataFrame:
    """Expected score per cell ``(game_id, scenario, action, reply)``.

    Outcomes that share a ``state_key`` are first merged into one outcome
    whose probability is the sum of theirs, so equal cells give bit-equal
    expectations (the informative-reply test compares them exactly). Both
    steps add in a fixed order, by ``outcome_id`` if the table has it and then by
    ``state_key``; a cell has few outcomes. A NaN score anywhere in the cell makes the
    cell NaN.
    """
    listed = [name for name in ("outcome_id",) if name in outcomes.columns]
    merged = (outcomes.groupBy(*CELL, "state_key")
              .agg(F.min("action_ord").alias("action_ord"), F.min("reply_ord").alias("reply_ord"),
                   _ordered_sum(F.col("probability"), *listed).alias("p"), F.min("score").alias("s"),
                   F.bool_or(F.isnan("score")).alias("nan")))
    return (merged.groupBy(*CELL)
            .agg(F.min("action_ord").alias("action_ord"), F.min("reply_ord").alias("reply_ord"),
                 F.when(F.bool_or("nan"), F.lit(float("nan")))
                 .otherwise(_ordered_sum(F.col("p") * F.col("s"), "state_key")).alias("score"))
            .select(*CELL, "action_ord", "reply_ord", "score"))


def mark_informative(cells: DataFrame) -> DataFrame:
    """Add ``informative``: the reply's column holds a non-NaN score that differs
    from its first score (smallest ``action_ord``), or the matrix has only one
    action or one reply. A NaN first score differs from any number."""
    col_w = Window.partitionBy("game_id", "scenario", "reply")
    mat_w = Window.partitionBy("game_id", "scenario")
    # The first known score of the column; a null score is missing data.
    first = F.min_by("score", F.when(F.col("score").isNotNull(), F.col("action_ord"))).over(col_w)
    differs = F.bool_or(~F.isnan("score") & (F.isnan(first) | (F.col("score") != first))).over(col_w)
    narrow = (F.size(F.collect_set("action").over(mat_w)) <= 1) | (F.size(F.collect_set("reply").over(mat_w)) <= 1)
    return cells.withColumn("informative", narrow | differs)


def informative_replies(cells: DataFrame) -> DataFrame:
    """Cells of the replies that can change the choice."""
    return mark_informative(cells).where("informative").drop("informative")


def maximin(cells: DataFrame) -> DataFrame:
    """Each game's safest action: the largest worst-case score over pooled
    ``(scenario, reply)`` replies.

    Uses the informative cells, or all cells of a scenario whose matrix loses
    every reply. NaN and null scores are ignored; ties go to the lowest
    ``(scenario, reply_ord)`` for the worst case and to the smallest
    ``action_ord`` for the choice.
    """
    marked = mark_informative(cells)
    keep_all = ~F.bool_or("informative").over(Window.partitionBy("game_id", "scenario"))
    usable = (marked.withColumn("keep_all", keep_all)
              .where((F.col("informative") | F.col("keep_all")) & F.col("score").isNotNull() & ~F.isnan("score")))
    worst = (usable.groupBy("game_id", "action", "action_ord")
             .agg(F.min(F.struct("score", "scenario", "reply_ord", "reply")).alias("w"))
             .select("game_id", "action", "action_ord", F.col("w.score").alias("score"),
                     F.col("w.scenario").alias("scenario"), F.col("w.reply").alias("reply")))
    choice = F.struct("action", "scenario", "reply", "score")
    order = F.struct((-F.col("score")).alias("neg"), F.col("action_ord"))
    best = worst.groupBy("game_id").agg(F.min_by(choice, order).alias("b"))
    return best.select("game_id", "b.action", "b.scenario", "b.reply", "b.score")


def blend_strategies(strategies: DataFrame) -> DataFrame:
    """One action distribution per game from per-scenario mixed strategies.

    An action's mean probability counts a scenario that lacks it as 0; the
    means are then normalized, which reduces to each action's probability
    sum over the game's total.
    """
    sums = strategies.groupBy("game_id", "action").agg(F.sum("probability").alias("s"))
    total = F.sum("s").over(Window.partitionBy("game_id"))
    return sums.select("game_id", "action", F.try_divide(F.col("s"), total).alias("weight"))
