"""Streaming jobs: relay log envelopes, score battle records, grow the training table.

Each job takes the folders it writes and a checkpoint folder. File sinks and
checkpoints make the output exactly-once across restarts; the training
collector writes from ``foreachBatch`` into per-batch folders, which a
replayed batch simply overwrites.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.operators.model import predict
from skirmish.operators.records import slot_columns, stamp, term_columns, training_rows
from skirmish.sources.records import first_win, parse_records, team_sentence
from skirmish.streaming.archive import append_new

SCORED_COLUMNS = (["feed_offset", "pokemon", "win", "opponent", "turns", "timestamp", "date"]
                  + [f"{f}{j}" for j in range(1, 7) for f in ("p", "ability", "item", "type")]
                  + ["poke", "abilities", "items", "types", "prediction"])


def envelope_messages(envelopes: DataFrame) -> DataFrame:
    """``envelope_id, value``: the decoded ``message`` string of every envelope that is a
    JSON object with a string ``message``; others produce no row."""
    v = F.try_parse_json("envelope")
    staged = envelopes.select("envelope_id", v.alias("v"))
    ok = F.expr("coalesce(schema_of_variant(v) LIKE 'OBJECT%' "
                "AND schema_of_variant(variant_get(v, '$.message')) = 'STRING', false)")
    return staged.where(ok).select("envelope_id", F.expr("variant_get(v, '$.message', 'string')").alias("value"))


def relay_envelopes(envelopes: DataFrame, topic_path: str, checkpoint: str, available_now: bool = True):
    """Forward each envelope's message to the record topic.

    ``topic_path/lines`` gets one text line per message, ``topic_path/messages`` the same messages as
    Parquet with their ``envelope_id``. Folders are named after the batch, so a replayed batch
    overwrites its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{topic_path}/messages/batch={batch_id}")
        batch.select("value").write.mode("overwrite").text(f"{topic_path}/lines/batch={batch_id}")
        batch.unpersist()

    writer = envelope_messages(envelopes).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def wide_documents(feed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Valid records as flat documents: the ``keep`` columns, the team sentence, header, slots and terms."""
    parsed = parse_records(feed, keep=keep).where("valid")
    members = F.col("members")
    base = parsed.select(
        *keep, team_sentence(members).alias("pokemon"), first_win(members).alias("win"),
        F.col("player").alias("opponent"), F.coalesce("turns", F.lit(0).cast("bigint")).alias("turns"), "members")
    return base.select("*", *slot_columns(members), *term_columns(members)).drop("members")


def scored_documents(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Valid records flattened, stamped with processing time (UTC, to the second) and scored."""
    return predict(model, stamp(wide_documents(feed, ("feed_offset",)))).select(*SCORED_COLUMNS)


def battle_documents(records: DataFrame, ended: DataFrame, model: PipelineModel) -> DataFrame:
    """Scored documents of rebuilt records (``battle_id, value``), dated by the end of their battle (``battle_id, ended``)."""
    wide = wide_documents(records.join(ended, "battle_id"), ("battle_id", "ended"))
    return predict(model, stamp(wide, F.col("ended"))).select("battle_id", *SCORED_COLUMNS[1:])


def score_stream(feed: DataFrame, model: PipelineModel, store_path: str, reject_path: str, checkpoint: str,
                 available_now: bool = True):
    """Score the record stream into a date-partitioned store, rejects into their own folder.

    Returns the two started queries (documents, rejects).
    """
    docs = (scored_documents(feed, model).writeStream.format("parquet").partitionBy("date")
            .option("path", store_path).option("checkpointLocation", checkpoint + "/documents").outputMode("append"))
    rejects = (parse_records(feed).where("NOT valid").select("feed_offset", "value").writeStream.format("parquet")
               .option("path", reject_path).option("checkpointLocation", checkpoint + "/rejects")
               .outputMode("append"))
    if available_now:
        docs, rejects = docs.trigger(availableNow=True), rejects.trigger(availableNow=True)
    else:
        docs, rejects = docs.trigger(processingTime="1 second"), rejects.trigger(processingTime="1 second")
    return docs.start(), rejects.start()


def archive_topic(messages: DataFrame, archive_path: str, checkpoint: str, key: tuple[str, ...] = ("feed_offset",),
                  available_now: bool = True):
    """Keep every message of the topic, whatever its value, in a folder partitioned by its day of arrival.

    A message read again, after a restart or from a replay of the whole topic, is not written twice.
    ``key`` identifies a message; name ``feed_partition`` too where offsets are counted per partition.
    """
    dated = messages.select("feed_offset", "feed_partition", "arrived_at", "msg_key", "value", F.to_date("arrived_at").alias("date"))
    writer = (dated.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: append_new(batch, archive_path, key)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def training_increments(feed: DataFrame) -> DataFrame:
    """Training rows of the valid records on the stream: ``feed_offset, pokemon, win``."""
    parsed = parse_records(feed).where("valid")
    return training_rows(parsed)


def write_training_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Write one micro-batch of training rows twice, as header CSV with a leading
    unnamed index and as Parquet, into folders named after the batch id so a
    replayed batch overwrites its own output."""
    rows = batch.select(F.lit(None).cast("bigint").alias("line_no"), "feed_offset", "pokemon", "win")
    write_training_rows(rows, f"{table_path}/parquet/batch={batch_id}", f"{table_path}/csv/batch={batch_id}")


def write_training_rows(rows: DataFrame, parquet_path: str, csv_path: str) -> None:
    rows = rows.persist()
    rows.write.mode("overwrite").parquet(parquet_path)
    index = F.coalesce(F.col("line_no"), F.col("feed_offset")).alias("")
    (rows.select(index, "pokemon", "win").write.mode("overwrite")
     .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(csv_path))
    rows.unpersist()


def collect_training(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Append the training rows of each micro-batch to the training table folder."""
    writer = (training_increments(feed).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_training_batch(df, bid, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()



def preview(df: DataFrame, rows: int = 20, sink: str = "console", name: str = "preview"):
    """Show each micro-batch of a stream: printed (``console``) or kept in an in-memory
    table named ``name`` (``memory``) for interactive checks."""
    writer = df.writeStream.outputMode("append")
    if sink == "memory":
        return writer.format("memory").queryName(name).start()
    return writer.format("console").option("numRows", rows).option("truncate", False).start()
