"""Items inferred from speed and damage, on small made-up battles."""

import pytest
from pyspark.sql import functions as F

from skirmish.operators import evidence as evd
from skirmish.operators import snapshots as sn
from skirmish.operators.eventlog import attribute_damage
from skirmish.session import materialize
from skirmish.sources.protocol import events
from tests.test_battle_state import _frames
from tests.test_snapshots import REQUEST, made_up_species

# The opponent's copycat (p1) acts before the observer's leaf (p2), whose scarf lifts its speed to 135.
BOTH_MOVE = "|move|p1a: Cat|Tackle|p2a: Own\n|move|p2a: Own|Tackle|p1a: Cat"


def _battle(spark, before, last, fmt="gen8ou"):
    intro = "\n".join(["|switch|p1a: Cat|Copycat, L50|100/100", "|switch|p2a: Own|Leaf, L50|100/100", *before, "|turn|1"])
    return materialize(events(_frames(spark, "made-up", [REQUEST, intro, last], fmt=fmt)))


@pytest.mark.parametrize("before, fmt, speeds", [
    (["|-boost|p2a: Own|spe|2"], "gen8ou", (167, 270)),  # the fastest copycat is slower
    ([], "gen8ou", None),  # a fast copycat needs no scarf
    ([], "gen8randombattle", (131, 135)),  # its spread is known
    (["|-fieldstart|move: Trick Room"], "gen8ou", None),
    (["|-fieldstart|move: Trick Room", "|-unboost|p2a: Own|spe|2"], "gen8ou", (109, 67)),  # the slowest copycat is faster
    (["|-boost|p2a: Own|spe|2", "|-item|p1a: Cat|Leftovers"], "gen8ou", None),
    (["|-boost|p2a: Own|spe|2", "|-sidestart|p1: foe|move: Tailwind"], "gen8ou", None),
])
def test_scarf_from_acting_too_early(spark, before, fmt, speeds):
    ev = _battle(spark, before, BOTH_MOVE, fmt)
    species = made_up_species(spark)
    states = sn.turn_states(ev, species).withColumn("format", F.lit(fmt))
    extremes = evd.extreme_states(states, species.withColumn("abilities", F.array(F.lit("Pressure"))))
    moves = spark.createDataFrame([("tackle", 0)], "id string, priority int")
    rows = evd.infer_speed_item(ev, extremes, moves).collect()
    assert [(r.nickname, r.item, r.opponent_speed, r.own_speed) for r in rows] == ([("Cat", "choicescarf", *speeds)] if speeds else [])


@pytest.mark.parametrize("before, left, excluded_at, verdict", [
    ([], 40, None, "inferred"),  # 60 is above 1.2 times the largest roll of 48
    ([], 55, None, "ruled_out"),  # 45 is below 0.8 times the smallest roll with the item, 60
    ([], 47, None, None),
    ([], 40, 1, None),  # ruled out before
    ([], 40, 99, "inferred"),  # ruled out only later
    (["|-item|p1a: Cat|Leftovers"], 40, None, None),
])
def test_band_from_damage(spark, before, left, excluded_at, verdict):
    ev = _battle(spark, before, f"|move|p1a: Cat|Tackle|p2a: Own\n|-damage|p2a: Own|{left}/100")
    rolls = spark.createDataFrame([("made-up", 1, "p1", "Cat", "Own", "tackle", 100.0, [40, 44, 48])],
                                  "battle_id string, turn int, attacker_side string, attacker string, defender string, move string, "
                                  "defender_max_hp double, rolls array<int>")
    excluded = spark.createDataFrame([("made-up", "p1", "Cat", "choiceband", excluded_at)] if excluded_at else [],
                                     "battle_id string, side string, nickname string, item string, seq long")
    moves = spark.createDataFrame([("tackle", "physical")], "id string, category string")
    rows = evd.infer_power_item(ev, attribute_damage(ev), rolls, moves, excluded).collect()
    assert [(r.item, r.verdict) for r in rows] == ([("choiceband", verdict)] if verdict else [])
