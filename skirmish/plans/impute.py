"""Imputation jobs: hidden details of record members from usage and random-set priors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.operators import impute as imp
from skirmish.operators import sets
from skirmish.plans.priors import DEFAULT_MONTH, DEFAULT_TIER
from skirmish.sources import dex
from skirmish.plans.records import valid_feed
from skirmish.sources.samples import set_samples
from skirmish.sources.tables import read_table
from skirmish.session import shared_table, spread
from skirmish.sources.usage import report_rows


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _usage(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Entries and species order of the default usage report, written once per session."""
    def build() -> DataFrame:
        reports = spread(read_table(spark, data_dir, "usage_reports")).where(
            (F.col("tier") == DEFAULT_TIER) & (F.col("month") == DEFAULT_MONTH))
        return report_rows(reports)
    rows = shared_table(spark, "default_report", [_path(data_dir, "usage_reports")], build)
    species = (rows.groupBy("report_id", "species").agg(F.min("block_no").alias("b"))
               .select("report_id", "species", F.row_number().over(
                   Window.partitionBy("report_id").orderBy("b")).cast("int").alias("species_ord")))
    return rows.drop("block_no"), species


def _random(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Random-set and move-combination priors, written once per session."""
    inputs = [_path(data_dir, "set_samples"), _path(data_dir, "dex_files")]

    def canon() -> DataFrame:
        species = dex.species(read_table(spark, data_dir, "dex_files"))
        return sets.canonicalize(set_samples(spread(read_table(spark, data_dir, "set_samples"))), species)
    c = shared_table(spark, "canonical_samples", inputs, canon)
    return (shared_table(spark, "random_set_priors", inputs, lambda: sets.random_set_priors(c)),
            shared_table(spark, "moveset_priors", inputs, lambda: sets.moveset_priors(c)))


def _members(spark: SparkSession, data_dir: str, with_entry: bool = True) -> DataFrame:
    members = shared_table(spark, "record_members", [_path(data_dir, "record_feed")],
                           lambda: imp.record_members(valid_feed(spark, data_dir)))
    if with_entry:
        _, species = _usage(spark, data_dir)
        members = imp.with_entry(members, species)
    return members


def resolve_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct member name matched to a species of the dimension file."""
    names = _members(spark, data_dir, with_entry=False).select("name").distinct()
    return imp.resolve_species(names, dex.species(read_table(spark, data_dir, "dex_files")))


def impute_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abilities of record members, filled from usage priors or random-set priors."""
    usage, _ = _usage(spark, data_dir)
    random, _ = _random(spark, data_dir)
    return imp.impute_ability(_members(spark, data_dir), usage, random)


def impute_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of record members, filled from usage priors or random-set priors."""
    usage, _ = _usage(spark, data_dir)
    random, _ = _random(spark, data_dir)
    return imp.impute_item(_members(spark, data_dir), usage, random)


def impute_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely nature and EVs of every record member."""
    usage, _ = _usage(spark, data_dir)
    return imp.impute_spread(_members(spark, data_dir), usage)


def compatible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves each member could still have according to the sampled random sets."""
    random, movesets = _random(spark, data_dir)
    return imp.compatible_moves(_members(spark, data_dir, with_entry=False), movesets, random).select(
        "feed_offset", "slot", "moves")


def impute_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's move list completed with likely unseen moves."""
    usage, _ = _usage(spark, data_dir)
    random, movesets = _random(spark, data_dir)
    members = _members(spark, data_dir)
    compatible = imp.compatible_moves(members.where(F.col("entry").isNull()), movesets, random)
    return imp.impute_moves(members, usage, compatible)


def likely_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and chance moves of each member given the moves it has shown."""
    usage, _ = _usage(spark, data_dir)
    return imp.likely_moves(_members(spark, data_dir), usage)


# Expected results as DuckDB SQL.
def _imputation_sql() -> dict[str, str]:
    from skirmish.plans.priors import BUILD_MOVESET_PRIORS_SQL, BUILD_RANDOM_SET_PRIORS_SQL, REPORT_ENTRIES_SQL
    from skirmish.plans.records import VALID_RECORDS_SQL

    def field(i: str, name: str) -> str:
        path = f"'$.pokemon[' || {i} || '].{name}'"
        return f"CASE WHEN json_type(value, {path}) = 'VARCHAR' THEN json_extract_string(value, {path}) END"

    base = f"""
v AS ({VALID_RECORDS_SQL}),
mem AS (SELECT feed_offset, CAST(i + 1 AS INTEGER) AS slot,
               json_extract_string(value, '$.pokemon[' || i || '].name') AS name,
               {field('i', 'ability')} AS ability, {field('i', 'item')} AS item,
               coalesce(list_filter(CASE WHEN json_type(value, '$.pokemon[' || i || '].moves') = 'ARRAY'
                             THEN CAST(json_extract(value, '$.pokemon[' || i || '].moves') AS VARCHAR[]) END,
                        lambda x: x <> ''), []) AS known
        FROM v, range(6) r(i)
        WHERE json_extract_string(value, '$.pokemon[' || i || '].name') <> ' '),
p AS (SELECT * FROM ({REPORT_ENTRIES_SQL}) WHERE tier = 'gen8ou' AND month = '2026-03'),
ps AS (SELECT species, min(block_no) AS b FROM p GROUP BY species),
ent AS (SELECT name, arg_min(species, (species <> name, b)) AS entry
        FROM (SELECT DISTINCT name FROM mem) n JOIN ps ON starts_with(n.name, ps.species) GROUP BY name),
m AS (SELECT mem.*, ent.entry FROM mem LEFT JOIN ent USING (name)),
rp AS ({BUILD_RANDOM_SET_PRIORS_SQL}),
combos AS ({BUILD_MOVESET_PRIORS_SQL})
"""
    excluded_items = "'leftovers', 'focussash', 'blacksludge', 'airballoon'"
    excluded_abilities = "'moldbreaker', 'pressure', 'trace', 'download'"
    compatible = """
ev AS (SELECT DISTINCT name, list_sort(list_distinct(known)) AS kset FROM m),
fits AS (SELECT ev.name, ev.kset, c.ord, c.moves FROM ev JOIN combos c ON c.species = ev.name
         WHERE list_has_all(c.moves, ev.kset)),
fm AS (SELECT name, kset, unnest(moves) AS mv, ord, generate_subscripts(moves, 1) AS pos FROM fits),
pool AS (SELECT name, kset, list(mv ORDER BY o) AS pool
         FROM (SELECT name, kset, mv, min((ord, pos)) AS o FROM fm WHERE NOT list_contains(kset, mv) GROUP BY ALL)
         GROUP BY name, kset),
allm AS (SELECT species AS name, list(value ORDER BY ord) AS allm FROM rp WHERE kind = 'moves' GROUP BY species),
comp AS (SELECT ev.name, ev.kset,
                CASE WHEN len(coalesce(pool, [])) > 0 THEN pool
                     ELSE list_filter(coalesce(allm, []), lambda x: NOT list_contains(ev.kset, x)) END AS moves
         FROM ev LEFT JOIN pool USING (name, kset) LEFT JOIN allm USING (name))
"""
    return {
        "resolve_species": f"""
WITH {base},
dex AS (SELECT body FROM dex_files WHERE file_path = 'data/pokedex.json'),
k AS (SELECT unnest(json_keys(body)) AS id, generate_subscripts(json_keys(body), 1) AS ord, body FROM dex),
r AS (SELECT name, arg_min(id, (id <> name, ord)) AS dex_id
      FROM (SELECT DISTINCT name FROM mem) n JOIN k ON starts_with(n.name, k.id) GROUP BY name)
SELECT n.name, r.dex_id, CAST(k.ord AS INTEGER) AS ord,
       CAST(json_extract(k.body, '$."' || k.id || '".types') AS VARCHAR[]) AS types,
       CAST(json_extract(k.body, '$."' || k.id || '".baseStats.hp') AS INTEGER) AS hp,
       CAST(json_extract(k.body, '$."' || k.id || '".baseStats.attack') AS INTEGER) AS attack,
       CAST(json_extract(k.body, '$."' || k.id || '".baseStats.defense') AS INTEGER) AS defense,
       CAST(json_extract(k.body, '$."' || k.id || '".baseStats."special-attack"') AS INTEGER) AS spa,
       CAST(json_extract(k.body, '$."' || k.id || '".baseStats."special-defense"') AS INTEGER) AS spd,
       CAST(json_extract(k.body, '$."' || k.id || '".baseStats.speed') AS INTEGER) AS spe
FROM (SELECT DISTINCT name FROM mem) n LEFT JOIN r USING (name) LEFT JOIN k ON k.id = r.dex_id
""",
        "impute_ability": f"""
WITH {base},
ua AS (SELECT species, arg_min(value, ord) AS u FROM p WHERE kind = 'abilities' GROUP BY species),
ra AS (SELECT species, arg_min(value, (-pct, ord)) AS r FROM rp
       WHERE kind = 'abilities' AND value NOT IN ({excluded_abilities}) GROUP BY species)
SELECT m.feed_offset, m.slot, m.name,
       CASE WHEN m.ability IS NOT NULL THEN m.ability WHEN m.entry IS NOT NULL THEN u ELSE r END AS ability,
       CASE WHEN m.ability IS NOT NULL THEN 'known' WHEN m.entry IS NOT NULL AND u IS NOT NULL THEN 'usage'
            WHEN m.entry IS NULL AND r IS NOT NULL THEN 'random' ELSE 'none' END AS source
FROM m LEFT JOIN ua ON ua.species = m.entry LEFT JOIN ra ON ra.species = m.name
""",
        "impute_item": f"""
WITH {base},
ui AS (SELECT species, arg_min(value, ord) AS u FROM p WHERE kind = 'items' AND value NOT IN ({excluded_items})
       GROUP BY species),
ri AS (SELECT species, arg_min(value, (-pct, ord)) AS r FROM rp
       WHERE kind = 'items' AND value NOT IN ({excluded_items}) GROUP BY species),
k AS (SELECT m.*, CASE WHEN item IS NOT NULL AND item <> 'unknown_item' THEN item END AS known_item FROM m)
SELECT k.feed_offset, k.slot, k.name,
       CASE WHEN known_item IS NOT NULL THEN known_item WHEN k.entry IS NOT NULL THEN u ELSE r END AS item,
       CASE WHEN known_item IS NOT NULL THEN 'known' WHEN k.entry IS NOT NULL AND u IS NOT NULL THEN 'usage'
            WHEN k.entry IS NULL AND r IS NOT NULL THEN 'random' ELSE 'none' END AS source
FROM k LEFT JOIN ui ON ui.species = k.entry LEFT JOIN ri ON ri.species = k.name
""",
        "impute_spread": f"""
WITH {base},
us AS (SELECT species, arg_min(value, ord) AS s FROM p WHERE kind = 'spreads' GROUP BY species),
x AS (SELECT m.feed_offset, m.slot,
             coalesce(CASE WHEN m.entry IS NOT NULL THEN s END, 'serious:85,85,85,85,85,85') AS spread
      FROM m LEFT JOIN us ON us.species = m.entry)
SELECT feed_offset, slot, split_part(spread, ':', 1) AS nature,
       TRY_CAST(string_split(split_part(spread, ':', 2), ',')[1] AS INTEGER) AS ev_hp,
       TRY_CAST(string_split(split_part(spread, ':', 2), ',')[2] AS INTEGER) AS ev_atk,
       TRY_CAST(string_split(split_part(spread, ':', 2), ',')[3] AS INTEGER) AS ev_def,
       TRY_CAST(string_split(split_part(spread, ':', 2), ',')[4] AS INTEGER) AS ev_spa,
       TRY_CAST(string_split(split_part(spread, ':', 2), ',')[5] AS INTEGER) AS ev_spd,
       TRY_CAST(string_split(split_part(spread, ':', 2), ',')[6] AS INTEGER) AS ev_spe
FROM x
""",
        "compatible_moves": f"""
WITH {base}, {compatible}
SELECT m.feed_offset, m.slot, coalesce(comp.moves, []) AS moves
FROM m LEFT JOIN comp ON comp.name = m.name AND comp.kset = list_sort(list_distinct(m.known))
""",
        "impute_moves": f"""
WITH {base}, {compatible},
um AS (SELECT species, list(value ORDER BY ord) AS ums FROM p WHERE kind = 'moves' GROUP BY species)
SELECT m.feed_offset, m.slot,
       CASE WHEN m.entry IS NOT NULL THEN
              CASE WHEN len(m.known) >= 4 THEN m.known
                   ELSE list_concat(m.known, list_filter(coalesce(ums, []),
                                                         lambda x: NOT list_contains(m.known, x)))[1:6] END
            ELSE list_concat(m.known, coalesce(comp.moves, [])) END AS moves
FROM m LEFT JOIN um ON um.species = m.entry
LEFT JOIN comp ON comp.name = m.name AND comp.kset = list_sort(list_distinct(m.known))
""",
        "likely_moves": f"""
WITH {base},
c AS (SELECT m.feed_offset, m.slot, 4 - len(m.known) AS free, p.value, p.pct,
             row_number() OVER (PARTITION BY m.feed_offset, m.slot ORDER BY p.pct DESC, p.ord) AS rn
      FROM m JOIN p ON p.species = m.entry AND p.kind = 'moves' AND NOT list_contains(m.known, p.value)),
w AS (SELECT *, coalesce(count(*) FILTER (WHERE pct > 60) OVER (PARTITION BY feed_offset, slot ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken FROM c),
looked AS (SELECT * FROM w WHERE free - taken > 0)
SELECT m.feed_offset, m.slot,
       coalesce((SELECT list(value ORDER BY rn) FROM looked l
                 WHERE l.feed_offset = m.feed_offset AND l.slot = m.slot AND pct > 60), []) AS expected,
       coalesce((SELECT list(value ORDER BY rn) FROM looked l
                 WHERE l.feed_offset = m.feed_offset AND l.slot = m.slot AND pct <= 60 AND pct > 20), []) AS chance
FROM m
""",
    }


_SQL = _imputation_sql()
RESOLVE_SPECIES_SQL = _SQL["resolve_species"]
IMPUTE_ABILITY_SQL = _SQL["impute_ability"]
IMPUTE_ITEM_SQL = _SQL["impute_item"]
IMPUTE_SPREAD_SQL = _SQL["impute_spread"]
COMPATIBLE_MOVES_SQL = _SQL["compatible_moves"]
IMPUTE_MOVES_SQL = _SQL["impute_moves"]
LIKELY_MOVES_SQL = _SQL["likely_moves"]
