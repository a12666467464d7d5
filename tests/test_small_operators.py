import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from skirmish.operators import game
from skirmish.operators.records import append_training, stamp
from skirmish.sources.training_csv import read_training_csv
from skirmish.streaming import jobs


def test_training_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="skirmish-csv-test-")
    # Made-up training rows; the second is a padded team ending in spaces.
    rows = spark.createDataFrame([(None, 1, "ash birch cedar elm fir oak", 1.0), (None, 2, "ash   ", 0.0)],
                                 "line_no long, feed_offset long, pokemon string, win float")
    jobs.write_training_rows(rows, f"{folder}/parquet", f"{folder}/csv")
    back = {r.csv_index: (r.pokemon, r.win) for r in read_training_csv(spark, f"{folder}/csv").collect()}
    assert back == {1: ("ash birch cedar elm fir oak", 1.0), 2: ("ash   ", 0.0)}


def test_stamp_uses_the_clock(spark):
    clock = F.lit(dt.datetime(2026, 3, 4, 5, 6, 7, 890000, tzinfo=dt.timezone.utc))
    (row,) = stamp(spark.range(1), clock).collect()
    assert row.date == dt.date(2026, 3, 4)


def test_append_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (1, "x", 1.0)], "line_no long, pokemon string, win float")
    b = spark.createDataFrame([(9, "x", 1.0)], "feed_offset long, pokemon string, win float")
    assert append_training(a, b).count() == 3


def test_species_patches(spark):
    base = spark.createDataFrame([("foo", 1, json.dumps({"types": ["fire"], "name": "Foo", "baseStats": {"hp": 1}}))],
                                 "id string, ord int, entry string")
    patches = spark.createDataFrame([(5, "foo", "types", '["water"]'), (7, "foo", "types", '["grass"]'),
                                     (6, "foo", "baseStats", '{"hp":2}'), (6, "bar", "types", '["ice"]')],
                                    "gen int, id string, field string, value string")
    rows = game.species_as_of(base, patches).collect()
    found = {row.gen: (row.types, row.baseStats) for row in rows}
    assert len(rows) == 6 and found[5] == (["water"], {"hp": 2})
    assert found[7] == (["grass"], {"hp": 1})
    assert found[3] == found[8] == (["fire"], {"hp": 1})
