"""Jobs that turn usage reports and set samples into priors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import priors as pri
from skirmish.operators import sets
from skirmish.session import published_path
from skirmish.sources import dex
from skirmish.sources.samples import set_samples
from skirmish.sources.tables import read_table
from skirmish.sources.usage import report_entries

# The report the imputation jobs use by default: standard singles, March 2026.
DEFAULT_TIER, DEFAULT_MONTH = "gen8ou", "2026-03"
DEFAULT_AS_OF = dt.date(2026, 4, 10)
DEFAULT_MODES = ["gen8randombattle", "gen8ou", "gen7ou", "gen8ubers", "gen8oublitz", "gen8nationaldex"]
DEFAULT_MODE = "gen8oublitz"


def ingest_usage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report as ordered per-species rows of ability, item, spread and move shares."""
    return report_entries(read_table(spark, data_dir, "usage_reports"))


def report_priors(spark: SparkSession, data_dir: str, tier: str = DEFAULT_TIER, month: str = DEFAULT_MONTH) -> DataFrame:
    """Priors ``species, kind, value, pct, ord`` of one tier's report for one month."""
    reports = read_table(spark, data_dir, "usage_reports").where((F.col("tier") == tier) & (F.col("month") == month))
    return report_entries(reports)


def select_report_month(spark: SparkSession, data_dir: str, modes: list[str] | None = None,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The report (tier, month, id) feeding each battle mode on ``as_of``."""
    modes_df = spark.createDataFrame([(m,) for m in (modes or DEFAULT_MODES)], "mode string")
    reports = read_table(spark, data_dir, "usage_reports").select("tier", "month", "report_id")
    return pri.choose_reports(reports, modes_df, as_of)


def load_usage_priors(spark: SparkSession, data_dir: str, mode: str = DEFAULT_MODE,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Priors for a battle mode as of a date: its own report, or else each species'
    entry from the lowest gen8 tier that lists it (each tier by the same month rule)."""
    reports = read_table(spark, data_dir, "usage_reports")
    tiers = [mode] + [f"gen8{t}" for t in pri.TIER_ORDER]
    modes_df = spark.createDataFrame([(t,) for t in tiers], "mode string")
    chosen = pri.choose_reports(reports.select("tier", "month", "report_id"), modes_df, as_of)
    own = chosen.where((F.col("mode") == mode) & F.col("report_id").isNotNull()).select("report_id")
    fallback = chosen.where((F.col("mode") != mode) & F.col("report_id").isNotNull()).select("report_id")
    entries = report_entries(reports.join(chosen.select("report_id").distinct(), "report_id", "left_semi"))
    own_rows = entries.join(own, "report_id", "left_semi")
    merged = pri.merge_tiers(entries.join(fallback, "report_id", "left_semi"), pri.tier_rank(F.col("tier")))
    has_own = own.limit(1).count() > 0
    result = own_rows if has_own else merged
    return result.select("tier", "month", "species", "kind", "value", "pct", "ord")


def merge_tier_priors(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """For each species, all its rows from the lowest gen8 tier whose report of ``month`` lists it."""
    reports = read_table(spark, data_dir, "usage_reports").where(F.col("month") == month)
    entries = report_entries(reports)
    merged = pri.merge_tiers(entries.where(pri.tier_rank(F.col("tier")).isNotNull()), pri.tier_rank(F.col("tier")))
    return merged.select("species", "tier", "kind", "value", "pct", "ord")


def distinct_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's spread lists with near-duplicate spreads removed."""
    spreads = ingest_usage_reports(spark, data_dir).where(F.col("kind") == "spreads")
    return pri.distinct_spreads(spreads).select("report_id", "species", "ord", "value")


def _default_priors(spark: SparkSession, data_dir: str, kind: str) -> tuple[DataFrame, DataFrame]:
    p = report_priors(spark, data_dir)
    return p.select("species").distinct(), p.where(F.col("kind") == kind)


def likely_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate items per species of the default report; ``[unknown_item]`` when none survive."""
    species, rows = _default_priors(spark, data_dir, "items")
    cut = pri.cut_top_shares(rows, ("species",), pri.REVEALED_ITEMS)
    return species.join(cut, "species", "left").select(
        "species", F.coalesce("values", F.array(F.lit(pri.UNKNOWN_ITEM))).alias("items"))


def likely_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate abilities per species of the default report; ``[null]`` when none survive."""
    species, rows = _default_priors(spark, data_dir, "abilities")
    cut = pri.cut_top_shares(rows, ("species",), pri.REVEALED_ABILITIES)
    return species.join(cut, "species", "left").select(
        "species", F.coalesce("values", F.array(F.lit(None).cast("string"))).alias("abilities"))


def likely_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate spreads per species of the default report, near duplicates removed."""
    _, rows = _default_priors(spark, data_dir, "spreads")
    return pri.cut_spreads(rows, ("species",))


def _canon(spark: SparkSession, data_dir: str) -> DataFrame:
    species = dex.species(read_table(spark, data_dir, "dex_files"))
    return sets.canonicalize(set_samples(read_table(spark, data_dir, "set_samples")), species)


def ingest_set_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled set lines as typed rows; lines of the wrong shape are skipped."""
    return set_samples(read_table(spark, data_dir, "set_samples"))


def canonicalize_set_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled sets mapped to their battle forms; obsolete samples dropped."""
    return _canon(spark, data_dir)


def build_random_set_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-species shares of moves, items, abilities and the constant spread from sampled sets,
    published as a Parquet table (replacing the previous one) for the imputation jobs."""
    from skirmish.plans.impute import _random
    random, _ = _random(spark, data_dir)
    path = published_path(spark, "random_set_priors")
    random.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_moveset_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-species shares of order-insensitive move combinations."""
    return sets.moveset_priors(_canon(spark, data_dir))


# Expected results as DuckDB SQL. Keys: lowercase, drop space - . ' % * :, drop non-ASCII, trim.
_KEY = "trim(regexp_replace(regexp_replace(lower({x}), '[ .''%*:-]', '', 'g'), '[^\\x00-\\x7F]', '', 'g'))"

INGEST_SET_SAMPLES_SQL = """
WITH t AS (SELECT line_no, string_split(trim(line, ' \t\r\n'), '|') AS f FROM set_samples)
SELECT line_no, f[1] AS species, TRY_CAST(f[2] AS INTEGER) AS level,
       CASE WHEN f[1] IN ('unown', 'ditto') THEN [f[3]] ELSE f[3:6] END AS moves,
       CASE WHEN f[1] IN ('unown', 'ditto') THEN f[4] ELSE f[7] END AS ability,
       CASE WHEN f[1] IN ('unown', 'ditto') THEN f[5] ELSE f[8] END AS item
FROM t WHERE len(f) = 8
"""

_CANON = f"""
s AS ({INGEST_SET_SAMPLES_SQL}),
dex AS (SELECT unnest(json_keys(body)) AS id, body FROM dex_files WHERE file_path = 'data/pokedex.json'),
m AS (SELECT s.*, CASE WHEN item LIKE '%ite' AND item <> 'eviolite' THEN 'mega'
                       WHEN item LIKE '%itex' THEN 'megax' WHEN item LIKE '%itey' THEN 'megay' END AS suffix
      FROM s),
c AS (SELECT line_no, species || coalesce(suffix, '') AS species, level,
             list_transform(moves, lambda x: CASE WHEN x = 'return' THEN 'return102' ELSE x END) AS moves,
             CASE WHEN suffix IS NOT NULL
                  THEN {_KEY.format(x="json_extract_string(dex.body, '$.\"' || (m.species || suffix) || '\".most_likely_ability')")}
                  ELSE ability END AS ability,
             item
      FROM m JOIN dex ON dex.id = m.species || coalesce(suffix, '')
      WHERE m.species || coalesce(suffix, '') <> 'ditto')
"""

CANONICALIZE_SET_SAMPLES_SQL = f"""
WITH {_CANON}
SELECT line_no, species, level, moves, ability, item FROM c
"""

BUILD_MOVESET_PRIORS_SQL = f"""
WITH {_CANON},
n AS (SELECT species, count(*) AS n FROM c GROUP BY species),
k AS (SELECT species, list_sort(moves) AS moves, count(*) AS cnt, min(line_no) AS first FROM c GROUP BY ALL)
SELECT k.species, k.moves, CAST(round(CAST(cnt AS DECIMAL(20, 0)) * 100 / n, 3) AS DOUBLE) AS pct,
       CAST(row_number() OVER (PARTITION BY k.species ORDER BY first) AS INTEGER) AS ord
FROM k JOIN n USING (species)
"""

BUILD_RANDOM_SET_PRIORS_SQL = f"""
WITH {_CANON},
n AS (SELECT species, count(*) AS n FROM c GROUP BY species),
mv AS (SELECT species, line_no, unnest(list_distinct_ordered) AS value,
              generate_subscripts(list_distinct_ordered, 1) AS pos
       FROM (SELECT species, line_no,
                    list_filter(moves, lambda x, i: list_position(moves, x) = i) AS list_distinct_ordered FROM c)),
f AS (SELECT species, 'moves' AS kind, value, line_no, pos FROM mv
      UNION ALL SELECT species, 'items', item, line_no, 0 FROM c
      UNION ALL SELECT species, 'abilities', ability, line_no, 0 FROM c),
g AS (SELECT species, kind, value, count(*) AS cnt, min((line_no, pos)) AS first FROM f GROUP BY ALL)
SELECT g.species, kind, value, CAST(round(CAST(cnt AS DECIMAL(20, 0)) * 100 / n, 3) AS DOUBLE) AS pct,
       CAST(row_number() OVER (PARTITION BY g.species, kind ORDER BY first) AS INTEGER) AS ord
FROM g JOIN n USING (species)
UNION ALL
SELECT species, 'spreads', 'serious:85,85,85,85,85,85', 100.0, 1 FROM n
"""

SELECT_REPORT_MONTH_SQL = """
WITH modes AS (SELECT unnest(['gen8randombattle', 'gen8ou', 'gen7ou', 'gen8ubers', 'gen8oublitz',
                              'gen8nationaldex']) AS mode),
w AS (SELECT mode, regexp_replace(mode, 'blitz$', '') AS tier FROM modes),
c AS (SELECT w.mode, w.tier, r.month, r.report_id, CASE WHEN r.month = '2026-03' THEN 1 ELSE 2 END AS pref
      FROM w LEFT JOIN usage_reports r ON r.tier = w.tier AND r.month IN ('2026-03', '2026-02'))
SELECT mode, tier, arg_min(month, (pref, report_id)) AS month, arg_min(report_id, (pref, report_id)) AS report_id
FROM c GROUP BY mode, tier
"""

REPORT_ENTRIES_SQL = f"""
WITH l AS (SELECT report_id, tier, month,
                  unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
                  generate_subscripts(string_split(replace(text, chr(13), ''), chr(10)), 1) AS n
           FROM usage_reports),
c AS (SELECT *, regexp_matches(line, '^\\s*\\+-+\\+\\s*$') AS is_rule,
             CASE WHEN regexp_matches(line, '^\\s*\\|.*\\|\\s*$')
                  THEN trim(regexp_extract(line, '^\\s*\\|(.*)\\|\\s*$', 1)) END AS content
      FROM l),
b0 AS (SELECT *, is_rule AND coalesce(lag(is_rule) OVER (PARTITION BY report_id ORDER BY n), false) AS starts FROM c),
b AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END)
                  OVER (PARTITION BY report_id ORDER BY n ROWS UNBOUNDED PRECEDING) AS block_no FROM b0),
s AS (SELECT *,
             last_value(CASE WHEN is_rule THEN '' WHEN content IN ('Abilities', 'Items', 'Spreads', 'Moves')
                             THEN lower(content) END IGNORE NULLS)
               OVER (PARTITION BY report_id, block_no ORDER BY n ROWS UNBOUNDED PRECEDING) AS section,
             arg_min(content, n) FILTER (WHERE content IS NOT NULL)
               OVER (PARTITION BY report_id, block_no) AS title
      FROM b WHERE block_no > 0),
e AS (SELECT report_id, tier, month, block_no, n, section AS kind, content,
             {_KEY.format(x="title")} AS species,
             regexp_extract(content, '^(\\S+)', 1) AS tok,
             {_KEY.format(x="trim(regexp_extract(content, '^(.*?)(\\d+(?:\\.\\d+)?)%', 1))")} AS k,
             CAST(regexp_extract(content, '(\\d+(?:\\.\\d+)?)%', 1) AS DOUBLE) AS pct
      FROM s
      WHERE section IN ('abilities', 'items', 'spreads', 'moves') AND regexp_matches(content, '\\d+(?:\\.\\d+)?%')
        AND content NOT IN ('Abilities', 'Items', 'Spreads', 'Moves')),
v AS (SELECT *, CASE WHEN kind = 'spreads'
                     THEN {_KEY.format(x="split_part(tok, ':', 1)")} || ':' || replace(split_part(tok, ':', 2), '/', ',')
                     WHEN kind = 'moves' AND contains(k, 'hiddenpower') THEN k || '60'
                     ELSE k END AS value
      FROM e WHERE kind <> 'spreads' OR contains(tok, ':'))
SELECT report_id, tier, month, species, kind, value, pct,
       CAST(row_number() OVER (PARTITION BY report_id, species, kind ORDER BY block_no, n) AS INTEGER) AS ord,
       block_no
FROM v WHERE value <> 'other'
"""

INGEST_USAGE_REPORTS_SQL = f"""
SELECT report_id, tier, month, species, kind, value, pct, ord FROM ({REPORT_ENTRIES_SQL})
"""

MERGE_TIER_PRIORS_SQL = f"""
WITH e AS ({REPORT_ENTRIES_SQL}),
r AS (SELECT *, list_position(['gen8lc', 'gen8pu', 'gen8nu', 'gen8ru', 'gen8uu', 'gen8ou', 'gen8ubers'], tier)
              AS tier_rank
      FROM e WHERE month = '2026-03'),
f AS (SELECT species, min(tier_rank) AS best FROM r WHERE tier_rank IS NOT NULL GROUP BY species)
SELECT r.species, tier, kind, value, pct, ord FROM r JOIN f ON r.species = f.species AND r.tier_rank = f.best
"""

_DEFAULT_P = f"""
p AS (SELECT * FROM ({REPORT_ENTRIES_SQL}) WHERE tier = 'gen8ou' AND month = '2026-03')
"""

_CUT = """
w AS (SELECT species, value, pct, row_number() OVER (PARTITION BY species ORDER BY pct DESC, ord) AS rn,
             coalesce(sum(pct) OVER (PARTITION BY species ORDER BY pct DESC, ord
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_total
      FROM p WHERE kind = '{kind}'),
x AS (SELECT *, bool_or(pct < 10 OR prior_total >= 80)
                  OVER (PARTITION BY species ORDER BY rn ROWS UNBOUNDED PRECEDING) AS stopped FROM w),
kept AS (SELECT species, list(value ORDER BY rn) AS vals FROM x
         WHERE NOT stopped AND value NOT IN ({excluded}) GROUP BY species),
sp AS (SELECT DISTINCT species FROM p)
"""

LIKELY_ITEMS_SQL = f"""
WITH {_DEFAULT_P}, {_CUT.format(kind='items', excluded="'leftovers', 'focussash', 'blacksludge', 'airballoon'")}
SELECT sp.species, coalesce(vals, ['unknown_item']) AS items FROM sp LEFT JOIN kept USING (species)
"""

LIKELY_ABILITIES_SQL = f"""
WITH {_DEFAULT_P}, {_CUT.format(kind='abilities', excluded="'moldbreaker', 'pressure', 'trace', 'download'")}
SELECT sp.species, coalesce(vals, [NULL::VARCHAR]) AS abilities FROM sp LEFT JOIN kept USING (species)
"""

# Greedy near-duplicate removal: keep a spread unless a kept one has its nature and all EVs within 24.
_DEDUPE = """list_reduce({lst}, lambda kept, s: CASE WHEN list_bool_or(list_transform(kept, lambda k:
    split_part(k, ':', 1) = split_part(s, ':', 1) AND
    list_bool_and(list_transform(range(1, 7), lambda i:
        abs(CAST(string_split(split_part(k, ':', 2), ',')[i] AS INTEGER)
            - CAST(string_split(split_part(s, ':', 2), ',')[i] AS INTEGER)) < 24))))
  THEN kept ELSE list_append(kept, s) END, []::VARCHAR[])"""

DISTINCT_SPREADS_SQL = f"""
WITH e AS ({REPORT_ENTRIES_SQL}),
s AS (SELECT report_id, species, ord, value FROM e WHERE kind = 'spreads'),
l AS (SELECT report_id, species, {_DEDUPE.format(lst="list(value ORDER BY ord)")} AS kept FROM s GROUP BY ALL)
SELECT s.report_id, s.species, s.ord, s.value FROM s JOIN l USING (report_id, species)
WHERE list_contains(l.kept, s.value)
"""

LIKELY_SPREADS_SQL = f"""
WITH {_DEFAULT_P},
w AS (SELECT species, value, pct, row_number() OVER (PARTITION BY species ORDER BY pct DESC, ord) AS rn,
             sum(pct) OVER (PARTITION BY species ORDER BY pct DESC, ord ROWS UNBOUNDED PRECEDING) AS total
      FROM p WHERE kind = 'spreads'),
x AS (SELECT *, coalesce(bool_or(pct < 20 OR total >= 80) OVER (PARTITION BY species ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped FROM w)
SELECT species, {_DEDUPE.format(lst="list(value ORDER BY rn)")} AS spreads FROM x WHERE NOT stopped GROUP BY species
"""
