import pytest

from skirmish.plans import impute as i
from skirmish.plans import priors as p
from tests.compare import assert_same

CASES = [
    (p.ingest_usage_reports, p.INGEST_USAGE_REPORTS_SQL),
    (p.merge_tier_priors, p.MERGE_TIER_PRIORS_SQL),
    (p.likely_items, p.LIKELY_ITEMS_SQL),
    (p.likely_abilities, p.LIKELY_ABILITIES_SQL),
    (i.resolve_species, i.RESOLVE_SPECIES_SQL),
    (i.impute_ability, i.IMPUTE_ABILITY_SQL),
    (i.impute_item, i.IMPUTE_ITEM_SQL),
    (i.impute_spread, i.IMPUTE_SPREAD_SQL),
    (i.compatible_moves, i.COMPATIBLE_MOVES_SQL),
    (i.impute_moves, i.IMPUTE_MOVES_SQL),
    (i.likely_moves, i.LIKELY_MOVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd_dir, job, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(job(spark, data_dir), data_dir, sql)


def test_sources_cover_every_path(spark, sf001):
    sources = {r.source for r in i.impute_ability(spark, sf001).select("source").distinct().collect()}
    assert {"known", "usage"} <= sources
