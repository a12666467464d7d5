"""Folders written again: the topic archive and the serving store repeat no row."""

import tempfile

from pyspark.sql import functions as F

from skirmish.plans import streams
from skirmish.plans.battles import battle_records_from_frames
from skirmish.sources.tables import read_table
from skirmish.streaming import jobs
from skirmish.streaming.io import run_available, stream_table, topic_stream

from tests.compare import assert_same


def test_archive_holds_every_message(spark, sf0001):
    assert_same(streams.archive_record_topic(spark, sf0001), sf0001, streams.ARCHIVE_RECORD_TOPIC_SQL)


def test_archive_after_restart_and_replay(spark, sf0001):
    """The topic is read from Parquet, restarted, then replayed from its start out of JSON files."""
    run = tempfile.mkdtemp(prefix="skirmish-archive-test-")
    feed = read_table(spark, sf0001, "record_feed")
    for _ in range(2):
        run_available(jobs.archive_topic(stream_table(spark, sf0001, "record_feed"), f"{run}/archive", f"{run}/first"))
    feed.repartition(3).write.option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(f"{run}/json")
    options = {"path": f"{run}/json", "maxFilesPerTrigger": "1", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    run_available(jobs.archive_topic(topic_stream(spark, "json", options, feed.schema), f"{run}/archive", f"{run}/replay"))
    archive = spark.read.parquet(f"{run}/archive")
    assert archive.count() == feed.count() == archive.select("feed_offset").distinct().count()
    assert feed.select("feed_offset", "value").exceptAll(archive.select("feed_offset", "value")).count() == 0


def test_backfill_twice_leaves_one_document_per_battle(spark, sf0001):
    store = tempfile.mkdtemp(prefix="skirmish-backfill-test-") + "/store"
    first = streams.backfill_served_documents(spark, sf0001, store).collect()
    second = streams.backfill_served_documents(spark, sf0001, store)
    assert sorted(map(str, first)) == sorted(map(str, second.collect()))
    records = battle_records_from_frames(spark, sf0001)
    assert second.count() == second.select("battle_id").distinct().count() == records.count() > 0
    frames = read_table(spark, sf0001, "frames").where("text rlike '(?m)^[|]win[|]'")
    ends = frames.groupBy("battle_id").agg(F.min_by("received_at", "frame_id").alias("ended"))
    late = second.join(ends, "battle_id").where("timestamp <> date_trunc('second', ended) or date <> to_date(ended)")
    assert late.count() == 0
    assert second.groupBy("pokemon").agg(F.countDistinct("prediction").alias("n")).where("n > 1").count() == 0
