import math

import pytest

from skirmish.operators import decisions as dec
from skirmish.plans import decisions as d
from tests.compare import assert_same

CASES = [
    (d.expected_payoffs, d.EXPECTED_PAYOFFS_SQL),
    (d.informative_replies, d.INFORMATIVE_REPLIES_SQL),
    (d.maximin_choice, d.MAXIMIN_CHOICE_SQL),
    (d.blend_strategies, d.BLEND_STRATEGIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd_dir, job, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(job(spark, data_dir), data_dir, sql)


def _cells(spark, matrix, game=1, scenario=0):
    rows = []
    for ai, (action, scores) in enumerate(matrix):
        for ri, (reply, score) in enumerate(scores):
            rows.append((game, scenario, action, reply, ai, ri, score))
    return spark.createDataFrame(
        rows, "game_id long, scenario int, action string, reply string, action_ord int, reply_ord int, score double")


def test_maximin_literal(spark):
    cells = _cells(spark, [("a", [("x", 100.0), ("y", -100.0), ("z", -500.0)]),
                           ("c", [("x", 200.0), ("y", -200.0), ("z", -400.0)])])
    (row,) = dec.maximin(cells).collect()
    assert (row.action, row.reply, row.score) == ("c", "z", -400.0)


def test_maximin_ignores_nan_and_constant_replies(spark):
    nan = float("nan")
    cells = _cells(spark, [("a", [("x", 5.0), ("y", nan)]), ("b", [("x", 5.0), ("y", 1.0)])])
    kept = {(r.action, r.reply) for r in dec.informative_replies(cells).collect()}
    assert ("a", "x") not in kept and ("a", "y") in kept
    (row,) = dec.maximin(cells).collect()
    assert (row.action, row.score) == ("b", 1.0)


def test_expected_payoff_merges_outcomes(spark):
    rows = [(1, 0, "a", "x", 0, 0, "s1", 0.9, 1000.0), (1, 0, "a", "x", 0, 0, "s2", 0.1, 900.0)]
    outcomes = spark.createDataFrame(rows, "game_id long, scenario int, action string, reply string, "
                                           "action_ord int, reply_ord int, state_key string, probability double, "
                                           "score double")
    (row,) = dec.expected_payoffs(outcomes).collect()
    assert math.isclose(row.score, 990.0)


def test_blend_literal(spark):
    rows = [(1, 0, "a", 1.0), (1, 0, "b", 0.0), (1, 1, "a", 0.5), (1, 1, "z", 0.5)]
    df = spark.createDataFrame(rows, "game_id long, scenario int, action string, probability double")
    got = {r.action: r.weight for r in dec.blend_strategies(df).collect()}
    assert got == pytest.approx({"a": 0.75, "b": 0.0, "z": 0.25})
