"""Decision jobs over stored one-turn games (``turn_outcomes``, ``mixed_strategies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skirmish.operators import decisions as dec
from skirmish.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.expected_payoffs(read_table(spark, data_dir, "turn_outcomes"))


def expected_payoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected score of each action and reply, merging identical outcomes."""
    return _cells(spark, data_dir)


def informative_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of replies whose payoff depends on our action."""
    return dec.informative_replies(_cells(spark, data_dir)).select("game_id", "scenario", "action", "reply", "score")


def maximin_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's safest action with the reply and scenario of its worst case."""
    return dec.maximin(_cells(spark, data_dir))


def blend_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scenario mixed strategies blended into one distribution per game."""
    return dec.blend_strategies(read_table(spark, data_dir, "mixed_strategies"))


# Expected results as DuckDB SQL.
EXPECTED_PAYOFFS_SQL = """
WITH o AS (SELECT game_id, scenario, action, reply, state_key,
                  min(action_ord) AS action_ord, min(reply_ord) AS reply_ord,
                  sum(probability ORDER BY outcome_id) AS p, min(score) AS s, bool_or(isnan(score)) AS has_nan
           FROM turn_outcomes GROUP BY ALL)
SELECT game_id, scenario, action, reply, min(action_ord) AS action_ord, min(reply_ord) AS reply_ord,
       CASE WHEN bool_or(has_nan) THEN 'NaN'::DOUBLE ELSE sum(p * s ORDER BY state_key) END AS score
FROM o GROUP BY game_id, scenario, action, reply
"""

_MARKED = f"""
c AS ({EXPECTED_PAYOFFS_SQL}),
m AS (SELECT game_id, scenario, count(DISTINCT action) <= 1 OR count(DISTINCT reply) <= 1 AS narrow
      FROM c GROUP BY ALL),
f AS (SELECT game_id, scenario, reply, arg_min(score, action_ord) AS first FROM c GROUP BY ALL),
k AS (SELECT c.game_id, c.scenario, c.reply,
             bool_or(NOT isnan(c.score) AND (isnan(f.first) OR c.score <> f.first)) AS differs
      FROM c JOIN f USING (game_id, scenario, reply) GROUP BY ALL),
marked AS (SELECT c.*, m.narrow OR k.differs AS informative
           FROM c JOIN m USING (game_id, scenario) JOIN k USING (game_id, scenario, reply))
"""

INFORMATIVE_REPLIES_SQL = f"""
WITH {_MARKED}
SELECT game_id, scenario, action, reply, score FROM marked WHERE informative
"""

MAXIMIN_CHOICE_SQL = f"""
WITH {_MARKED},
a AS (SELECT game_id, scenario, bool_or(informative) AS any_kept FROM marked GROUP BY ALL),
u AS (SELECT marked.* FROM marked JOIN a USING (game_id, scenario)
      WHERE (informative OR NOT any_kept) AND NOT isnan(score)),
w AS (SELECT game_id, action, action_ord,
             arg_min(struct_pack(score := score, scenario := scenario, reply := reply),
                     (score, scenario, reply_ord)) AS w
      FROM u GROUP BY ALL)
SELECT game_id, b.action, b.w.scenario AS scenario, b.w.reply AS reply, b.w.score AS score
FROM (SELECT game_id, arg_min(struct_pack(action := action, w := w), (-w.score, action_ord)) AS b
      FROM w GROUP BY game_id)
"""

BLEND_STRATEGIES_SQL = """
WITH n AS (SELECT game_id, count(DISTINCT scenario) AS n FROM mixed_strategies GROUP BY ALL),
s AS (SELECT game_id, action, sum(probability) / n AS mean FROM mixed_strategies JOIN n USING (game_id)
      GROUP BY game_id, action, n)
SELECT game_id, action, mean / sum(mean) OVER (PARTITION BY game_id) AS weight FROM s
"""
