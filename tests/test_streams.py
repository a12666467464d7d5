"""Streaming jobs: restarts write each input once, and the live assembler equals the batch rebuild."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from skirmish.plans import battles
from skirmish.plans.model import fitted, load_model, model_path
from skirmish.streaming import jobs
from skirmish.streaming.assembler import assemble_stream, buffer_battles
from skirmish.streaming.io import run_available, stream_table


def _run_dir():
    return tempfile.mkdtemp(prefix="skirmish-stream-test-")


def test_relay_restart_writes_each_envelope_once(spark, sf0001):
    run = _run_dir()
    for _ in range(2):
        q = jobs.relay_envelopes(stream_table(spark, sf0001, "log_envelopes"), f"{run}/topic", f"{run}/ck")
        run_available(q)
    out = spark.read.parquet(f"{run}/topic/messages")
    lines = spark.read.text(f"{run}/topic/lines").select("value")
    assert lines.exceptAll(out.select("value")).count() == 0 and lines.count() == out.count()
    assert out.count() == out.select("envelope_id").distinct().count() > 0


def test_envelope_rules(spark):
    # Made-up envelopes: a record message, a status line, a missing and a non-string message, a broken one.
    rows = [(1, '{"@version": "1", "message": "{\\"battle\\": []} "}'), (2, '{"message": "status ok"}'),
            (3, '{"level": "INFO"}'), (4, '{"message": 5}'), (5, '{"message": "cut')]
    df = spark.createDataFrame(rows, "envelope_id long, envelope string")
    got = {r.envelope_id: r.value for r in jobs.envelope_messages(df).collect()}
    assert got == {1: '{"battle": []} ', 2: "status ok"}


def test_score_stream_restart_and_rejects(spark, sf0001):
    fitted(spark, sf0001)
    model = load_model(model_path(spark, sf0001))
    run = _run_dir()
    for _ in range(2):
        docs, rejects = jobs.score_stream(stream_table(spark, sf0001, "record_feed"), model, f"{run}/store",
                                          f"{run}/rejects", f"{run}/ck")
        run_available(docs)
        run_available(rejects)
    store = spark.read.parquet(f"{run}/store")
    feed = spark.read.parquet(os.path.join(sf0001, "record_feed.parquet"))
    assert store.count() == store.select("feed_offset").distinct().count()
    rejected = spark.read.parquet(f"{run}/rejects")
    assert store.count() + rejected.count() == feed.count()
    assert store.where(~F.col("prediction").isin(0.0, 1.0)).count() == 0
    assert set(store.columns) >= {"date", "timestamp", "poke", "prediction"}


class BattleState:
    """Stands in for the state of one battle."""

    def __init__(self):
        self.value, self.hasTimedOut = None, False

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutDuration(self, timeout_ms):
        self.timeout_ms = timeout_ms


def test_late_lost_and_repeated_frames():
    # Made-up frames of one battle.
    frame = lambda no, text, at: pd.DataFrame([{"frame_id": no, "frame_no": no, "observer": "bot", "observer_side": "p1", "format": "gen8ou",
                                                "text": text, "received_at": pd.Timestamp(at, tz="UTC")}])
    step, state = buffer_battles(1000), BattleState()
    fold = lambda *frames: [part for part in step(("battle-1",), iter(frames), state)]
    first, second, last = frame(0, "|turn|1", "2026-03-02 10:00"), frame(1, "|turn|2", "2026-03-02 12:05"), frame(2, "|win|bot", "2026-03-02 10:01")
    assert fold(first, last) == []
    done, = fold(second)
    assert sorted(done["frame_no"]) == [0, 1, 2] and done["complete"].all()
    assert fold(last) == []
    state.hasTimedOut = True
    assert fold() == [] and not state.exists
    state = BattleState()
    assert fold(first, last) == []
    state.hasTimedOut = True
    lost, = fold()
    assert sorted(lost["frame_no"]) == [0, 2] and not lost["complete"].any() and not state.exists


def test_live_assembler_equals_batch(spark, sf0001):
    run = _run_dir()
    q = assemble_stream(stream_table(spark, sf0001, "frames"),
                        lambda batch: battles.records_from_frames(spark, sf0001, frames=batch),
                        f"{run}/records", f"{run}/ck")
    run_available(q)
    live = spark.read.parquet(f"{run}/records").select("battle_id", "value")
    batch = battles.battle_records_from_frames(spark, sf0001)
    assert live.count() == batch.count() > 0
    assert live.exceptAll(batch).count() == 0
