"""Stream sources over stored tables and helpers to run a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skirmish.sources.tables import read_table


#: Columns of a message broker's stream and the topic columns they become.
BROKER_COLUMNS = {"offset": "feed_offset", "partition": "feed_partition", "timestamp": "arrived_at", "key": "msg_key", "value": "value"}


def _status(spark: SparkSession, path: str):
    """File status of ``path``, None where nothing is."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def read_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a sink folder holds, read with its known schema (empty when nothing was written)."""
    if _status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def topic_stream(spark: SparkSession, source_format: str, options: dict[str, str], schema=None) -> DataFrame:
    """The record topic as a stream from any source Spark can read.

    File formats (``parquet``, ``json``) need the topic's ``schema`` and a ``path`` option; a broker
    (``kafka``) has columns of its own, which get the topic's names and types.
    """
    reader = spark.readStream.format(source_format).options(**options)
    if schema is not None:
        return reader.schema(schema).load()
    stream = reader.load()
    return stream.select(*[(F.col(c).cast("string") if c in ("key", "value") else F.col(c)).alias(name)
                           for c, name in BROKER_COLUMNS.items()])


def table_source(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Options that stream a stored table: its folder, or its single file picked by name from the folder around it."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    status = _status(spark, path)
    if status is not None and status.isDirectory():
        return {"path": path}
    return {"path": data_dir, "pathGlobFilter": f"{name}.parquet"}


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its stored schema.

    A table stored as a folder is streamed directly; a single file is picked
    from its folder by name. New files landing in the folder become new
    micro-batches.
    """
    schema = read_table(spark, data_dir, name).schema
    options = table_source(spark, data_dir, name)
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    return topic_stream(spark, "parquet", options, schema)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
