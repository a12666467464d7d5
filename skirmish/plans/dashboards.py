"""The saved dashboard panels, computed over the served documents (``scored_docs``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import dashboard as dash
from skirmish.sources.tables import read_table

DEFAULT_WEEK_OF = dt.datetime(2026, 4, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


def _docs(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_docs").select(*cols)


def ability_usage_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 abilities found in the most battles, plus an ``Other`` bucket."""
    return dash.terms(_docs(spark, data_dir, "abilities"), "abilities", 15, "count", other=True)


def type_usage_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battle counts of the first 18 first-types in ascending key order."""
    panel = dash.terms(_docs(spark, data_dir, "types"), "types", 18, "key_asc", other=False)
    return panel.select("term", "battles")


def item_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items picked in descending key order, plus ``Other``, with shares of the shown counts."""
    panel = dash.terms(_docs(spark, data_dir, "items"), "items", 10, "key_desc", other=True)
    return dash.with_share(panel).select("term", "battles", "share")


def species_usage_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 species found in the most battles."""
    return dash.terms(_docs(spark, data_dir, "poke"), "poke", 100, "count", other=False)


def top_cooccurring_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ability and each type, the term most often seen in the same battles."""
    docs = _docs(spark, data_dir, "abilities", "types")
    parts = [dash.cooccurrence_leaders(docs, field).select(F.lit(field).alias("field"), "*")
             for field in ("abilities", "types")]
    return parts[0].unionByName(parts[1])


def outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battles by actual outcome, then by whether the prediction was right (six rows)."""
    return dash.outcome_breakdown(_docs(spark, data_dir, "win", "prediction"))


def weekly_outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome panel for every UTC calendar week that has documents."""
    docs = (_docs(spark, data_dir, "win", "prediction", "timestamp")
            .withColumn("week_start", dash.week_start("timestamp"))
            .where(F.col("week_start").isNotNull()))
    return dash.outcome_breakdown(docs, ("week_start",))


def average_turns_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean battle length in turns and its gauge band."""
    return dash.average_turns(_docs(spark, data_dir, "turns"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions against actual outcomes."""
    return dash.confusion(_docs(spark, data_dir, "win", "prediction"))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of served documents whose prediction matches the outcome."""
    return dash.accuracy(_docs(spark, data_dir, "win", "prediction"))


def current_week_docs(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_WEEK_OF) -> DataFrame:
    """Documents of the calendar week (Monday 00:00 UTC onward) holding ``now``."""
    return dash.in_week(_docs(spark, data_dir, "doc_id", "timestamp"), now)


# Expected results as DuckDB SQL, one statement per panel, used by the tests.
_TERM_SETS = "SELECT list_distinct(list_filter({f}, lambda t: t <> '')) AS terms FROM scored_docs"

ABILITY_USAGE_PANEL_SQL = f"""
WITH d AS ({_TERM_SETS.format(f='abilities')}),
c AS (SELECT t AS term, count(*) AS battles FROM (SELECT unnest(terms) AS t FROM d) GROUP BY t),
top AS (SELECT term, battles, row_number() OVER (ORDER BY battles DESC, term) AS rank FROM c QUALIFY rank <= 15)
SELECT CAST(rank AS INTEGER) AS rank, term, CAST(battles AS BIGINT) AS battles FROM top
UNION ALL
SELECT 16, 'Other', CAST(count(*) AS BIGINT) FROM d
WHERE len(terms) > 0 AND NOT list_has_any(terms, (SELECT coalesce(list(term), []) FROM top))
"""

TYPE_USAGE_PANEL_SQL = f"""
WITH d AS ({_TERM_SETS.format(f='types')})
SELECT t AS term, CAST(count(*) AS BIGINT) AS battles FROM (SELECT unnest(terms) AS t FROM d)
GROUP BY t ORDER BY t LIMIT 18
"""

ITEM_SHARE_TABLE_SQL = f"""
WITH d AS ({_TERM_SETS.format(f='items')}),
c AS (SELECT t AS term, count(*) AS battles FROM (SELECT unnest(terms) AS t FROM d) GROUP BY t),
top AS (SELECT term, battles FROM c ORDER BY term DESC LIMIT 10),
p AS (SELECT term, battles FROM top
      UNION ALL
      SELECT 'Other', count(*) FROM d
      WHERE len(terms) > 0 AND NOT list_has_any(terms, (SELECT coalesce(list(term), []) FROM top)))
SELECT term, CAST(battles AS BIGINT) AS battles, battles * 100.0 / sum(battles) OVER () AS share FROM p
"""

SPECIES_USAGE_TOP100_SQL = f"""
WITH d AS ({_TERM_SETS.format(f='poke')}),
c AS (SELECT t AS term, count(*) AS battles FROM (SELECT unnest(terms) AS t FROM d) GROUP BY t)
SELECT CAST(row_number() OVER (ORDER BY battles DESC, term) AS INTEGER) AS rank, term,
       CAST(battles AS BIGINT) AS battles
FROM c QUALIFY rank <= 100
"""

TOP_COOCCURRING_TERM_SQL = """
WITH d AS (SELECT 'abilities' AS field, list_distinct(list_filter(abilities, lambda t: t <> '')) AS terms FROM scored_docs
           UNION ALL
           SELECT 'types', list_distinct(list_filter(types, lambda t: t <> '')) FROM scored_docs),
o AS (SELECT field, unnest(terms) AS outer_term, terms FROM d),
p AS (SELECT field, outer_term, unnest(terms) AS inner_term FROM o),
c AS (SELECT field, outer_term, inner_term, count(*) AS n FROM p GROUP BY ALL)
SELECT field, outer_term AS outer,
       CAST(max(n) FILTER (WHERE inner_term = outer_term) AS BIGINT) AS outer_battles,
       arg_min(inner_term, (-n, inner_term)) AS inner,
       CAST(max(n) AS BIGINT) AS battles
FROM c GROUP BY field, outer_term
"""

_VERDICT_ROWS = """
SELECT 'Wins' AS outcome, NULL AS verdict, c11 + c10 AS battles{g} FROM cells
UNION ALL SELECT 'Wins', 'Correct Win Prediction', c11{g} FROM cells
UNION ALL SELECT 'Wins', 'Wrong Win Prediction', c10{g} FROM cells
UNION ALL SELECT 'Losses', NULL, c00 + c01{g} FROM cells
UNION ALL SELECT 'Losses', 'Correct Lose Prediction', c00{g} FROM cells
UNION ALL SELECT 'Losses', 'Wrong Lose Prediction', c01{g} FROM cells
"""

_CELLS = """count(*) FILTER (WHERE win = 1 AND prediction = 1) AS c11,
       count(*) FILTER (WHERE win = 1 AND prediction = 0) AS c10,
       count(*) FILTER (WHERE win = 0 AND prediction = 0) AS c00,
       count(*) FILTER (WHERE win = 0 AND prediction = 1) AS c01"""

OUTCOME_BREAKDOWN_SQL = f"""
WITH cells AS (SELECT {_CELLS} FROM scored_docs WHERE win IN (0, 1) AND prediction IN (0, 1)),
r AS ({_VERDICT_ROWS.format(g='')})
SELECT outcome, verdict, CAST(battles AS BIGINT) AS battles FROM r
"""

WEEKLY_OUTCOME_BREAKDOWN_SQL = f"""
WITH t AS (SELECT win, prediction, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM scored_docs),
cells AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, {_CELLS}
          FROM t WHERE ts IS NOT NULL AND win IN (0, 1) AND prediction IN (0, 1) GROUP BY 1),
r AS ({_VERDICT_ROWS.format(g=', week_start')})
SELECT week_start, outcome, verdict, CAST(battles AS BIGINT) AS battles FROM r
"""

AVERAGE_TURNS_GAUGE_SQL = """
WITH a AS (SELECT avg(turns) AS avg_turns, count(turns) AS n FROM scored_docs)
SELECT CAST(avg_turns AS DOUBLE) AS avg_turns, CAST(n AS BIGINT) AS n,
       CASE WHEN avg_turns >= 0 AND avg_turns < 20 THEN '0-20'
            WHEN avg_turns >= 30 AND avg_turns < 40 THEN '30-40'
            WHEN avg_turns >= 50 AND avg_turns < 60 THEN '50-60' END AS band
FROM a
"""

CONFUSION_MATRIX_SQL = """
WITH d AS (SELECT win, prediction FROM scored_docs WHERE win IN (0, 1) AND prediction IN (0, 1))
SELECT w AS win,
       CAST((SELECT count(*) FROM d WHERE d.win = w AND d.prediction = 0) AS BIGINT) AS pred0,
       CAST((SELECT count(*) FROM d WHERE d.win = w AND d.prediction = 1) AS BIGINT) AS pred1
FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) v(w)
"""

PREDICTION_ACCURACY_SQL = """
WITH d AS (SELECT win, prediction FROM scored_docs WHERE win IS NOT NULL AND prediction IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE prediction = win) AS BIGINT) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = win) / count(*) END AS accuracy
FROM d
"""

CURRENT_WEEK_DOCS_SQL = """
SELECT doc_id, ts FROM (
  SELECT doc_id, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM scored_docs)
WHERE ts >= TIMESTAMP '2026-04-13 00:00:00' AND ts < TIMESTAMP '2026-04-20 00:00:00'
"""
