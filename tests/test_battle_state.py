"""Literal cases for the protocol-log operators, on small made-up battles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skirmish.functions.keys import to_key
from skirmish.operators import battlestate as bs
from skirmish.operators import eventlog as el
from skirmish.operators import evidence as evd
from skirmish.sources.protocol import events

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _frames(spark, battle, frames, observer_side="p2", fmt="gen8ou"):
    # Made-up protocol frames for one battle, observed from `observer_side`.
    rows = [(i, battle, i, "bot", observer_side, fmt, text, T0 + dt.timedelta(seconds=i))
            for i, text in enumerate(frames)]
    return spark.createDataFrame(rows, "frame_id long, battle_id string, frame_no long, observer string, "
                                       "observer_side string, format string, text string, received_at timestamp")


def test_boost_clamped_at_every_step(spark):
    f = _frames(spark, "b1", ["|switch|p1a: Nick|Foo, L50|100/100\n|-boost|p1a: Nick|atk|4\n"
                              "|-boost|p1a: Nick|atk|4\n|-unboost|p1a: Nick|atk|2\n|-boost|p1a: Nick|spe|x"])
    rows = el.boost_timeline(events(f)).orderBy("seq").collect()
    assert [(r.stat, r.stage) for r in rows] == [("atk", 4), ("atk", 6), ("atk", 4)]


def test_switch_resets_boosts_and_clear_negative(spark):
    f = _frames(spark, "b2", ["|switch|p1a: A|Foo|100/100\n|-unboost|p1a: A|def|2\n|-boost|p1a: A|atk|1\n"
                              "|-clearnegativeboost|p1a: A\n|switch|p1a: B|Bar|100/100\n|-boost|p1a: B|def|1"])
    rows = [(r.seq, r.stat, r.stage) for r in el.boost_timeline(events(f)).orderBy("seq", "stat").collect()]
    assert rows == [(2, "def", -2), (3, "atk", 1), (4, "def", 0), (6, "def", 1)]


def test_damage_attribution(spark):
    f = _frames(spark, "b3", [
        "|switch|p1a: Att|Foo|100/100\n|switch|p2a: Def|Bar|250/250",
        "|\n|move|p1a: Att|Tackle|p2a: Def\n|-damage|p2a: Def|200/250\n|move|p2a: Def|Ember|p1a: Att\n"
        "|-crit|p1a: Att\n|-damage|p1a: Att|50/100\n|upkeep"])
    rows = {r.move: r for r in el.attribute_damage(events(f)).collect()}
    assert rows["Tackle"].percent_damage == pytest.approx(0.2) and rows["Tackle"].crit is False
    assert rows["Ember"].percent_damage == pytest.approx(0.5) and rows["Ember"].crit is True


def test_decode_condition(spark):
    f = _frames(spark, "b4", ["|switch|p1a: X|Foo, L81, M|121/403 psn\n|-damage|p1a: X|0 fnt\n|-heal|p1a: X|junk"])
    rows = [(r.species, r.level, r.hp, r.max_hp, r.status) for r in el.decode_fields(events(f)).orderBy("seq").collect()]
    assert rows == [("Foo", 81, 121, 403, "psn"), (None, None, 0, 0, None), (None, None, None, None, None)]


def test_item_gone_stays_gone(spark):
    f = _frames(spark, "b5", ["|switch|p1a: X|Foo|100/100\n|-enditem|p1a: X|Sitrus Berry\n"
                              "|-heal|p1a: X|60/100|[from] item: Leftovers"])
    (row,) = bs.revealed_attributes(events(f)).collect()
    assert row.item is None and row.item_state == "none"


def test_item_revealed_by_heal(spark):
    f = _frames(spark, "b6", ["|switch|p1a: X|Foo|100/100\n|-heal|p1a: X|60/100|[from] item: Leftovers"])
    (row,) = bs.revealed_attributes(events(f)).collect()
    assert row.item == "leftovers" and row.item_state == "held"


def test_hazard_boots(spark):
    species = spark.createDataFrame([("foo", 1, ["normal"], ["Pressure"], 50)],
                                    "id string, ord int, types array<string>, abilities array<string>, spe int")
    species = species.select("id", "ord", "types", "abilities", F.col("spe"))
    text_no_damage = "|-sidestart|p1: them|move: Stealth Rock\n|switch|p1a: X|Foo|100/100\n|turn|2"
    text_damage = ("|-sidestart|p1: them|move: Stealth Rock\n|switch|p1a: Y|Foo|100/100\n"
                   "|-damage|p1a: Y|88/100|[from] Stealth Rock")
    f = _frames(spark, "b7", [text_no_damage, text_damage], observer_side="p2")
    got = {r.nickname: r.verdict for r in evd.infer_hazard_boots(events(f), _dex(species)).collect()}
    assert got == {"X": "inferred", "Y": "ruled_out"}


def _dex(species):
    for c in ("hp", "attack", "defense", "spd", "spa"):
        species = species.withColumn(c, F.lit(80))
    return species


def test_key_rules(spark):
    # Accents written as e + combining mark keep their e; precomposed letters are dropped.
    nfd = "Flabe\u0301be\u0301"
    nfc = "Flab\u00e9b\u00e9"
    df = spark.createDataFrame([(nfd,), (nfc,), (" Mr. Mime-Galar ",)], "n string")
    assert [r.k for r in df.select(to_key(F.col("n")).alias("k")).collect()] == ["flabebe", "flabb", "mrmimegalar"]


def test_redelivered_frames_read_once(spark):
    f = _frames(spark, "b8", ["|turn|1", "|turn|2"])
    again = f.where("frame_no = 1").withColumn("frame_id", F.lit(99))
    ev = events(f.unionByName(again))
    assert ev.count() == 2
