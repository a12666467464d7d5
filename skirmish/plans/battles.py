"""Battle records rebuilt from stored protocol frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import assemble
from skirmish.plans import eventlog as eventlog_plans
from skirmish.plans import impute as impute_plans
from skirmish.session import materialize, shared_table
from skirmish.sources import dex
from skirmish.sources.protocol import events
from skirmish.sources.tables import read_table


def records_from_frames(spark: SparkSession, data_dir: str, frames: DataFrame | None = None) -> DataFrame:
    """Battle records (``battle_id, value``) of every finished battle in ``frames``
    (default: the stored frames table)."""
    default_frames = frames is None
    frames = read_table(spark, data_dir, "frames") if frames is None else frames
    files = read_table(spark, data_dir, "dex_files")
    species = dex.species(files)
    random_priors, _ = impute_plans._random(spark, data_dir)
    started = frames.groupBy("battle_id").agg(F.min("received_at").alias("started"))
    ev = eventlog_plans._events(spark, data_dir) if default_frames else materialize(events(frames))
    return assemble.assemble_records(ev, started, dex.moves(files), species,
                                     read_table(spark, data_dir, "usage_reports"), random_priors)


def battle_records_from_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rebuild of battle records from stored frames, for backfills and to check the live assembler."""
    inputs = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in ("frames", "dex_files", "set_samples", "usage_reports")]
    return shared_table(spark, "frame_records", inputs, lambda: records_from_frames(spark, data_dir))


def assemble_battle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One opponent-team record per finished battle, parsed back into header fields and members."""
    from skirmish.sources.records import parse_records
    recs = battle_records_from_frames(spark, data_dir).withColumnRenamed("battle_id", "feed_offset")
    return parse_records(recs).withColumnRenamed("feed_offset", "battle_id").drop("valid")
