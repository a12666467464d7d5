import pytest

from skirmish.plans import dashboards as d
from tests.compare import assert_same

CASES = [
    (d.ability_usage_panel, d.ABILITY_USAGE_PANEL_SQL),
    (d.type_usage_panel, d.TYPE_USAGE_PANEL_SQL),
    (d.item_share_table, d.ITEM_SHARE_TABLE_SQL),
    (d.species_usage_top100, d.SPECIES_USAGE_TOP100_SQL),
    (d.top_cooccurring_term, d.TOP_COOCCURRING_TERM_SQL),
    (d.outcome_breakdown, d.OUTCOME_BREAKDOWN_SQL),
    (d.weekly_outcome_breakdown, d.WEEKLY_OUTCOME_BREAKDOWN_SQL),
    (d.average_turns_gauge, d.AVERAGE_TURNS_GAUGE_SQL),
    (d.confusion_matrix, d.CONFUSION_MATRIX_SQL),
    (d.prediction_accuracy, d.PREDICTION_ACCURACY_SQL),
    (d.current_week_docs, d.CURRENT_WEEK_DOCS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd_dir, job, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(job(spark, data_dir), data_dir, sql)


def test_terms_other_and_ties(spark):
    # Made-up documents: a repeated term in one team, padding and a tie at the cut.
    docs = spark.createDataFrame(
        [(["b", "b", "a", ""],), (["a", "c"],), (["c", ""],), (["d"],), ([""],), ([],)], "abilities array<string>")
    from skirmish.operators.dashboard import terms
    got = [tuple(r) for r in terms(docs, "abilities", 2, "count", other=True).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "c", 2), (3, "Other", 1)]


def test_outcome_rows_always_present(spark):
    docs = spark.createDataFrame([(1.0, 1.0), (2.0, 0.0), (None, 1.0)], "win float, prediction double")
    from skirmish.operators.dashboard import outcome_breakdown, confusion
    rows = {(r.outcome, r.verdict): r.battles for r in outcome_breakdown(docs).collect()}
    assert len(rows) == 6 and rows[("Wins", None)] == 1 and rows[("Losses", None)] == 0
    conf = sorted(tuple(r) for r in confusion(docs).collect())
    assert conf == [(0.0, 0, 0), (1.0, 0, 1)]
