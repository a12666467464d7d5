"""Intermediate tables that are kept by key."""

from __future__ import annotations

from pyspark.sql import functions as F

from skirmish.operators.eventlog import request_snapshots
from skirmish.operators.snapshots import carried, team_snapshots
from skirmish.plans import eventlog as logs
from skirmish.session import BUCKET_SETTINGS, shared_table, write_settings


def test_tables_of_one_input_are_combined_without_a_shuffle(spark, tmp_path):
    source = str(tmp_path / "source")
    rows = spark.range(200).select(F.concat(F.lit("b"), F.col("id") % 7).alias("battle_id"), F.when(F.col("id") % 2 == 0, "p1").otherwise("p2").alias("side"),
                                   F.col("id").alias("seq"))
    rows.write.parquet(source)
    before = {name: spark.conf.get(name, None) for name in BUCKET_SETTINGS}
    marks = shared_table(spark, "marks", [source], lambda: rows, by="battle_id")
    facts = shared_table(spark, "facts", [source], lambda: rows.where("seq < 100").withColumn("value", F.col("seq") * 2), by="battle_id")
    latest = carried(marks, facts, ["battle_id", "side"], ["value"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    keys = [(r.battle_id, r.side, r.seq) for r in rows.collect()]
    expected = {(b, side, seq): max((2 * s for other, its, s in keys if (other, its) == (b, side) and s <= seq and s < 100), default=None)
                for b, side, seq in keys}
    assert {(r.battle_id, r.side, r.seq): r.value for r in latest.collect()} == expected
    assert {name: spark.conf.get(name, None) for name in BUCKET_SETTINGS} == before
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(("marks_", "facts_"))]


def test_team_snapshots_leave_battles_where_they_are(spark, sf0001):
    lines, own, states = (table(spark, sf0001) for table in (logs._lines, logs._own_teams, logs._turn_states))
    members, species = logs._member_facts(spark, sf0001), logs._species_by_gen(spark, sf0001)
    # Without broadcasts, as in tables too large for them.
    with write_settings(spark, BUCKET_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = team_snapshots(lines, species, states, own, members)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(battle_id" not in plan


def test_requests_are_parsed_once_and_kept_apart(spark, sf0001):
    plan = request_snapshots(logs._events(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)
    events, lines = logs._events(spark, sf0001), logs._lines(spark, sf0001)
    assert lines.where("tag = 'request'").isEmpty()
    assert lines.count() == events.where("tag <> 'request'").count() < events.count()
