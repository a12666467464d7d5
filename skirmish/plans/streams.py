"""Streaming jobs run over the stored topic tables until they are drained.

Each run writes into a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``) and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators.boxscores import battle_ends
from skirmish.plans.battles import battle_records_from_frames, records_from_frames
from skirmish.plans.eventlog import _events as protocol_events
from skirmish.plans.model import fitted, load_model, model_path
from skirmish.session import new_run_folder
from skirmish.sources.tables import read_table
from skirmish.streaming import jobs
from skirmish.streaming.archive import replace_documents
from skirmish.streaming.io import read_folder, run_available, stream_table, table_source, topic_stream


def relay_battle_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward every bot log envelope's message to a record topic folder."""
    run = new_run_folder(spark, "relay")
    q = jobs.relay_envelopes(stream_table(spark, data_dir, "log_envelopes"), f"{run}/topic", f"{run}/checkpoint")
    run_available(q)
    return read_folder(spark, f"{run}/topic/messages", "envelope_id bigint, value string, batch string").drop("batch")


def score_battle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the record topic with the saved model into a date-partitioned document store."""
    fitted(spark, data_dir)
    model = load_model(model_path(spark, data_dir))
    run = new_run_folder(spark, "score")
    docs, rejects = jobs.score_stream(stream_table(spark, data_dir, "record_feed"), model, f"{run}/store",
                                      f"{run}/rejects", f"{run}/checkpoint")
    run_available(docs)
    run_available(rejects)
    schema = jobs.scored_documents(read_table(spark, data_dir, "record_feed").limit(0), model).schema
    return read_folder(spark, f"{run}/store", schema).select(*jobs.SCORED_COLUMNS)


def archive_record_topic(spark: SparkSession, data_dir: str, source_format: str = "parquet",
                         options: dict[str, str] | None = None) -> DataFrame:
    """Keep every message of the record topic beyond the broker's retention, so that models and dashboards can be rebuilt.

    The stored feed stands for the topic; another source is named by its format and options.
    """
    run = new_run_folder(spark, "archive")
    schema = None if source_format == "kafka" else read_table(spark, data_dir, "record_feed").schema
    messages = topic_stream(spark, source_format, options or table_source(spark, data_dir, "record_feed"), schema)
    run_available(jobs.archive_topic(messages, f"{run}/archive", f"{run}/checkpoint"))
    return read_folder(spark, f"{run}/archive", "feed_offset bigint, feed_partition int, arrived_at timestamp, msg_key string, "
                                                "value string, date date")


def backfill_served_documents(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild the serving store from stored frames: each finished battle's record, scored and dated by the battle's end.

    ``store`` names an existing store to bring up to date; a rerun leaves one document per battle.
    """
    fitted(spark, data_dir)
    store = store or f"{new_run_folder(spark, 'backfill')}/store"
    ends = battle_ends(read_table(spark, data_dir, "frames"), protocol_events(spark, data_dir))
    documents = jobs.battle_documents(battle_records_from_frames(spark, data_dir), ends, load_model(model_path(spark, data_dir)))
    replace_documents(documents, store, "battle_id")
    return read_folder(spark, store, documents.schema).select(*documents.columns)


def collect_training_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the training table from the record topic, starting from the stored history."""
    run = new_run_folder(spark, "training")
    table = f"{run}/table"
    history = read_table(spark, data_dir, "training_history").select(
        "line_no", F.lit(None).cast("bigint").alias("feed_offset"), "pokemon", F.col("win").cast("float"))
    jobs.write_training_rows(history, f"{table}/parquet/batch=history", f"{table}/csv/batch=history")
    q = jobs.collect_training(stream_table(spark, data_dir, "record_feed"), table, f"{run}/checkpoint")
    run_available(q)
    schema = "line_no bigint, feed_offset bigint, pokemon string, win float, batch string"
    return read_folder(spark, f"{table}/parquet", schema).select("line_no", "feed_offset", "pokemon", "win")


def assemble_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the frame stream into one record per finished battle, as the bots do live."""
    from skirmish.streaming.assembler import assemble_stream

    run = new_run_folder(spark, "assemble")
    q = assemble_stream(stream_table(spark, data_dir, "frames"),
                        lambda batch: records_from_frames(spark, data_dir, frames=batch),
                        f"{run}/records", f"{run}/checkpoint")
    run_available(q)
    return read_folder(spark, f"{run}/records", "battle_id string, value string, batch string").select(
        "battle_id", "value")


# Expected results as DuckDB SQL.
RELAY_BATTLE_ENVELOPES_SQL = """
SELECT envelope_id, json_extract_string(envelope, '$.message') AS value FROM log_envelopes
WHERE json_valid(envelope) AND json_type(envelope) = 'OBJECT' AND json_type(envelope, '$.message') = 'VARCHAR'
"""


def _collect_sql() -> str:
    from skirmish.plans.records import TRAINING_ROWS_FROM_RECORDS_SQL
    return f"""
SELECT line_no, CAST(NULL AS BIGINT) AS feed_offset, pokemon, win FROM training_history
UNION ALL
SELECT NULL, feed_offset, pokemon, win FROM ({TRAINING_ROWS_FROM_RECORDS_SQL})
"""


COLLECT_TRAINING_STREAM_SQL = _collect_sql()

ARCHIVE_RECORD_TOPIC_SQL = """
SELECT feed_offset, feed_partition, arrived_at, msg_key, value, CAST(arrived_at AS DATE) AS date FROM record_feed
"""
