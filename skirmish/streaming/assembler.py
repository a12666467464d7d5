"""Live record assembly: fold each battle's protocol frames as they arrive and
emit the battle's record once it has ended.

Frames are grouped by ``battle_id`` and buffered in per-battle state
(``applyInPandasWithState``) until the frame with the result has arrived
together with every earlier frame number, however late or out of order they
came; redelivered frames are kept once. A battle is bounded by the game's
turn limit, so its state stays small. Completed battles leave the state as frame
rows, and each micro-batch of them is assembled into records by the batch
job, written into a folder named after the batch id so a replay overwrites it.
Battles without a new frame for as long as a topic keeps its messages can no
longer be completed: their frames go to a reject folder.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FRAME_FIELDS = ["frame_id", "frame_no", "observer", "observer_side", "format", "text", "received_at"]
OUTPUT_SCHEMA = ("battle_id string, frame_id bigint, frame_no bigint, observer string, observer_side string, "
                 "format string, text string, received_at timestamp, complete boolean")
STATE_SCHEMA = "frames string"
#: State of a battle that has ended, kept so that redelivered frames do not open it again.
ENDED = ""
#: A week, for which topics keep their messages.
TIMEOUT_MS = 7 * 24 * 3_600_000
RESULT_LINE = re.compile(r"(?m)^\|(win|tie)(\||$)")


def _complete(frames: dict) -> tuple[bool, bool]:
    """(ended, finished): the result frame and all earlier frames are present; finished means a win."""
    ends = [(int(no), m.group(1)) for no, f in frames.items() for m in [RESULT_LINE.search(f["text"] or "")] if m]
    if not ends:
        return False, False
    last_no, kind = min(ends)
    if not all(str(n) in frames for n in range(last_no + 1)):
        return False, False
    return True, any(k == "win" for n, k in ends if n == last_no)


def _frame_rows(battle_id: str, frames: dict, complete: bool) -> pd.DataFrame:
    out = pd.DataFrame([dict(f, battle_id=battle_id, complete=complete) for f in frames.values()])
    out["received_at"] = pd.to_datetime(out["received_at"], utc=True, format="ISO8601")
    return out[["battle_id", *FRAME_FIELDS, "complete"]]


def buffer_battles(timeout_ms: int) -> Callable:
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (battle_id,) = key
        kept = state.get[0] if state.exists else "{}"
        if state.hasTimedOut:
            state.remove()
            if kept != ENDED:
                yield _frame_rows(battle_id, json.loads(kept), False)
            return
        if kept == ENDED:
            state.setTimeoutDuration(timeout_ms)
            return
        frames = json.loads(kept)
        for pdf in batches:
            for row in pdf.to_dict("records"):
                no = str(int(row["frame_no"]))
                if no not in frames or int(row["frame_id"]) < frames[no]["frame_id"]:
                    row["received_at"] = pd.Timestamp(row["received_at"]).isoformat()
                    row["frame_id"] = int(row["frame_id"])
                    row["frame_no"] = int(row["frame_no"])
                    frames[no] = {k: row[k] for k in FRAME_FIELDS}
        ended, finished = _complete(frames)
        state.update((ENDED if ended else json.dumps(frames),))
        state.setTimeoutDuration(timeout_ms)
        if finished:
            yield _frame_rows(battle_id, frames, True)

    return step


def _ship_by_value() -> None:
    # The per-battle function runs in Python workers, which need not have this
    # package installed; pickling this module by value makes it self-contained.
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def completed_battles(frames: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Frames of battles that have ended with a win, emitted once per battle, and, with ``complete``
    false, those of battles still incomplete ``timeout_ms`` after their last frame."""
    _ship_by_value()
    cols = frames.select("battle_id", *FRAME_FIELDS)
    return cols.groupBy("battle_id").applyInPandasWithState(
        buffer_battles(timeout_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout)


def assemble_stream(frames: DataFrame, assemble: Callable[[DataFrame], DataFrame], sink_path: str,
                    checkpoint: str, available_now: bool = True, timeout_ms: int = TIMEOUT_MS,
                    reject_path: str | None = None):
    """Emit one record per finished battle of the frame stream into ``sink_path``, and the frames of
    battles that cannot be completed into ``reject_path`` (default: ``sink_path`` with ``-rejects``)."""
    reject_path = reject_path or f"{sink_path}-rejects"

    def write(batch: DataFrame, batch_id: int) -> None:
        # The assembler reads the batch several times; keep it so the stateful step runs once.
        kept = batch.persist()
        try:
            assemble(kept.where("complete").drop("complete")).write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")
            rejects = kept.where("not complete").drop("complete")
            if not rejects.isEmpty():
                rejects.write.mode("overwrite").parquet(f"{reject_path}/batch={batch_id}")
        finally:
            kept.unpersist()

    writer = (completed_battles(frames, timeout_ms).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if not available_now:
        return writer.trigger(processingTime="1 second").start()
    # A drain run stops once the input is processed; battles still open stay in
    # the checkpointed state for the next run instead of ticking towards their timeout.
    spark = frames.sparkSession
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)


