import datetime as dt

import pytest

from skirmish.operators import priors as pri
from skirmish.sources.usage import report_entries


RULE = " +----------------------------------------+ "

# A made-up report: a repeated species block, an Other line, a hidden power move and a non-ASCII name.
REPORT = "\n".join([
    RULE, RULE, " | Zek Fen | ", RULE, " | Raw count: 10 | ", RULE,
    " | Abilities | ", " | Tal Torgri 98.660% | ", " | Other 1.340% | ", RULE,
    " | Items | ", " | Choice Band 60.000% | ", " | Flabébé Stone 40.000% | ", RULE,
    " | Spreads | ", " | Jolly:0/252/0/0/4/252 70.000% | ", " | Adamant:4/252/0/0/0/252 30.000% | ", RULE,
    " | Moves | ", " | Hidden Power Fire 90.000% | ", " | Earthquake 80.000% | ", RULE,
    " | Teammates | ", " | Dracro +1.774% | ", RULE,
    RULE, RULE, " | Zek Fen | ", RULE,
    " | Moves | ", " | Ice Beam 10.000% | ", RULE,
])


def test_report_parsing(spark):
    reports = spark.createDataFrame([(7, "gen8ou", "2026-03", REPORT)], "report_id long, tier string, month string, text string")
    rows = {(r.kind, r.ord): (r.species, r.value, r.pct) for r in report_entries(reports).collect()}
    assert rows[("abilities", 1)] == ("zekfen", "taltorgri", 98.66)
    assert ("abilities", 2) not in rows
    assert rows[("items", 2)][1] == "flabbstone"
    assert rows[("spreads", 1)][1] == "jolly:0,252,0,0,4,252"
    assert rows[("moves", 1)][1] == "hiddenpowerfire60"
    assert rows[("moves", 3)][1] == "icebeam"
    assert not any(k == "teammates" for k, _ in rows)


def _shares(spark, values):
    rows = [("s", v, float(p), i + 1) for i, (v, p) in enumerate(values)]
    return spark.createDataFrame(rows, "species string, value string, pct double, ord int")


def test_item_and_ability_cuts(spark):
    cut = lambda values, hidden: pri.cut_top_shares(_shares(spark, values), ("species",), hidden).first()
    # The walk goes by share and stops at the first one below 10, although the total is not reached.
    assert cut([("pebble", 12.5), ("feather", 44.0), ("spoon", 9.9), ("rope", 10.0)], pri.REVEALED_ITEMS)["values"] == ["feather", "pebble", "rope"]
    # Rows count as long as those before them total less than 80; equal shares go by their order.
    assert cut([("dense", 39.9), ("airy", 39.9), ("brisk", 20.1)], pri.REVEALED_ABILITIES)["values"] == ["dense", "airy", "brisk"]
    # An item that shows itself is left out, yet its share fills the total.
    assert cut([("focussash", 61.0), ("whistle", 21.0), ("drum", 18.0)], pri.REVEALED_ITEMS)["values"] == ["whistle"]


def test_equal_spreads_are_kept_once(spark):
    rows = _shares(spark, [("calm:4,0,0,0,252,0", 30), ("calm:4,0,0,0,252,0", 20), ("bold:4,0,0,0,252,0", 10)])
    got = pri.distinct_spreads(rows, ("species",)).collect()
    assert sorted((r.ord, r.value) for r in got) == [(1, "calm:4,0,0,0,252,0"), (3, "bold:4,0,0,0,252,0")]


def test_spread_cut_and_near_duplicates(spark):
    spreads = [("jolly:0,0,0,0,0,252", 50), ("adamant:0,0,0,0,0,252", 15), ("modest:0,0,0,0,0,252", 10)]
    got = pri.cut_spreads(_shares(spark, spreads), ("species",)).first()["spreads"]
    assert got == ["jolly:0,0,0,0,0,252", "adamant:0,0,0,0,0,252"]
    alike = [("jolly:0,0,0,0,0,0", 40), ("jolly:20,0,0,0,0,0", 35), ("jolly:40,0,0,0,0,0", 25)]
    got = pri.cut_spreads(_shares(spark, alike), ("species",)).first()["spreads"]
    assert got == ["jolly:0,0,0,0,0,0", "jolly:40,0,0,0,0,0"]


def test_month_rule():
    assert pri.month_before(dt.date(2024, 3, 31), 1) == "2024-02"
    assert pri.month_before(dt.date(2027, 12, 1), 12) == "2026-12"
