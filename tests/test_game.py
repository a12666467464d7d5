"""Literal cases for stats, move tables, imputation walks and candidate sets."""

from pyspark.sql import functions as F

from skirmish.operators import candidates as cands
from skirmish.operators import game
from skirmish.operators import impute as imp


def test_stats_with_nature(spark):
    members = spark.createDataFrame([(1, 1, "foo", 100, "adamant", 252, 252, 0, 0, 4, 0),
                                     (1, 2, "shedinja", 50, "hardy", 0, 0, 0, 0, 0, 0)],
                                    "team_id long, slot int, species string, level int, nature string, ev_hp int, "
                                    "ev_atk int, ev_def int, ev_spa int, ev_spd int, ev_spe int")
    species = spark.createDataFrame([("foo", 100, 130, 80, 60, 90, 70), ("shedinja", 1, 90, 45, 30, 30, 40)],
                                    "id string, hp int, attack int, defense int, spa int, spd int, spe int")
    natures = spark.createDataFrame([("adamant", "atk", "spa"), ("hardy", None, None)],
                                    "nature string, plus string, minus string")
    rows = {r.slot: r for r in game.with_stats(members, species, natures).collect()}
    # core = floor((2*base + 31 + floor(ev/4)) * level / 100)
    assert rows[1].hp == 2 * 100 + 31 + 63 + 100 + 10
    assert rows[1].atk == int((2 * 130 + 31 + 63 + 5) * 1.1)
    assert rows[1].spa == int((2 * 60 + 31 + 5) / 1.1)
    assert rows[2].hp == 1


def test_moves_as_of_lowest_patch_wins(spark):
    moves = spark.createDataFrame([("m", "normal", "special", 80, 0, 10), ("n", "fire", "status", 0, 0, 5)],
                                  "id string, type string, category string, base_power int, priority int, pp int")
    patches = spark.createDataFrame([(7, "m", "basePower", "70"), (4, "m", "basePower", "60"),
                                     (5, "m", "type", "water"), (6, "x", "pp", "1")],
                                    "gen int, id string, field string, value string")
    got = {(r.gen, r.id): r for r in game.moves_as_of(moves, patches).collect()}
    assert got[(8, "m")].base_power == 80 and got[(7, "m")].base_power == 70
    assert got[(5, "m")].base_power == 70 and got[(4, "m")].base_power == 60 and got[(3, "m")].base_power == 60
    assert got[(5, "m")].type == "water" and got[(6, "m")].type == "normal"
    assert got[(3, "m")].category == "special"
    assert got[(4, "m")].category == "special" and got[(3, "n")].category == "status"
    assert (6, "x") not in got


def test_prefix_match_takes_first_not_longest(spark):
    names = spark.createDataFrame([("abcdef",), ("abc",), ("zzz",)], "name string")
    keys = spark.createDataFrame([("ab", 2), ("abcd", 1), ("abc", 3), ("a", 4)], "key string, key_ord int")
    got = {r.name: r.key for r in imp.resolve_prefix(names, keys).collect()}
    assert got == {"abcdef": "abcd", "abc": "abc", "zzz": None}


def test_likely_moves_walk(spark):
    """Two free slots: a chance move takes none, the second expected one ends the walk."""
    members = spark.createDataFrame([(4, 2, "newt", ["splash", "hum"]), (5, 1, "newt", ["hum", "dig", "spin", "splash"]), (6, 3, "absent", [])],
                                    "feed_offset long, slot int, entry string, known array<string>")
    usage = spark.createDataFrame([("newt", "moves", v, p, i) for i, (v, p) in enumerate(
        [("dig", 71.5), ("nap", 35.0), ("hum", 88.0), ("spin", 60.0), ("bite", 20.0)])],
        "species string, kind string, value string, pct double, ord int")
    rows = {r.feed_offset: (r.expected, r.chance) for r in imp.likely_moves(members, usage).collect()}
    assert rows == {4: (["dig"], ["spin", "nap"]), 5: ([], []), 6: ([], [])}


def test_mega_guess_needs_an_unknown_item(spark):
    members = spark.createDataFrame([("b", "p2", "one", "toad", "gen7randombattle", "unknown_item", False), ("b", "p2", "two", "toad", "gen7randombattle", None, False)],
                                    "battle_id string, side string, nickname string, name string, format string, item string, side_mega boolean")
    listed = spark.createDataFrame([], "battle_id string, species string")
    forms = spark.createDataFrame([("toadmega",)], "id string")
    assert {r.nickname: r.mega for r in cands.guess_mega_forms(members, forms, listed).collect()} == {"one": "toadmega", "two": None}


def test_subsets(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"], 2)], "x array<string>, k int")
    (row,) = df.select(cands.subsets(F.col("x"), F.col("k")).alias("s")).collect()
    assert sorted(map(tuple, row.s)) == [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")]


def _candidates(spark, members, **options):
    """Candidate sets per made-up member ``(entry, item, known moves)`` over one species' priors."""
    evidence = spark.createDataFrame([(entry, False, item, None, known, [], None) for entry, item, known in members],
                                     "entry string, random boolean, item string, ability string, "
                                     "known array<string>, excluded array<string>, compatible array<string>")
    priors = spark.createDataFrame([("s", "items", "choiceband", 60.0, 1), ("s", "items", "lifeorb", 30.0, 2),
                                    ("s", "abilities", "guts", 90.0, 1), ("s", "moves", "tackle", 90.0, 1),
                                    ("s", "moves", "swordsdance", 50.0, 2), ("s", "moves", "crunch", 40.0, 3),
                                    ("s", "moves", "trick", 30.0, 4), ("s", "moves", "rest", 20.0, 5),
                                    ("s", "spreads", "jolly:0,0,0,0,0,252", 60.0, 1),
                                    ("s", "spreads", "adamant:0,252,0,0,0,0", 30.0, 2),
                                    ("t", "moves", "tackle", 90.0, 1)],
                                   "species string, kind string, value string, pct double, ord int")
    moves = spark.createDataFrame([("swordsdance", "status"), ("trick", "status"), ("rest", "status"), ("tackle", "physical"),
                                   ("crunch", "physical"), ("bite", "physical")], "id string, category string")
    return [(r.spread, r.cand_item, r.cand_ability, tuple(r.cand_moves))
            for r in cands.candidate_sets(evidence, priors, moves, **options).collect()]


def test_candidates_drop_choice_with_status_move(spark):
    got = _candidates(spark, [("s", None, ["bite"])])
    with_dance = [("bite", "tackle", "swordsdance", "crunch"), ("bite", "tackle", "swordsdance", "trick")]
    without = ("bite", "tackle", "crunch", "trick")
    expected = [("choiceband", without)] + [("lifeorb", m) for m in (*with_dance, without)]
    assert sorted(got) == sorted((spread, item, "guts", m) for item, m in expected
                                 for spread in ("jolly:0,0,0,0,0,252", "adamant:0,252,0,0,0,0"))


def test_candidates_keep_a_member_that_no_set_fits(spark):
    full = ["bite", "tackle", "crunch", "swordsdance"]
    assert _candidates(spark, [("s", "choiceband", full)]) == [(None, "choiceband", None, tuple(full))]
    # Joined moves are not checked against the item.
    assert {(item, m) for _, item, _, m in _candidates(spark, [("s", "choiceband", full)], join_moves=True)} == {("choiceband", tuple(full))}
    # One likely move cannot fill three free slots.
    assert _candidates(spark, [("t", None, ["bite"])]) == [(None, None, None, ("bite",))]
    assert _candidates(spark, [(None, None, ["bite"])]) == [("serious:85,85,85,85,85,85", "unknown_item", None, ("bite",))]
