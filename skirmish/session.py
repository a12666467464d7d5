"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

#: Compressed bytes of input for each bucket of a table that is kept by key.
BUCKET_BYTES = 1_000_000
# A step's shuffle files go once it is written.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Rows that lie together by a part of the join key are joined where they are.
BUCKET_SETTINGS = WRITE_SETTINGS | {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_session(app_name: str = "skirmish", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and Arrow transfer on.

    On a cluster leave ``master`` unset and let spark-submit choose it; the
    shuffle partition count should then be sized so one partition holds
    roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Without it every column expression records its place in the Python code, which doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables, from ``spark.checkpoint.dir``.

    A cluster names a shared folder in that setting. Only a local session
    without the setting gets a fresh private folder, so that local runs and
    tests work without configuration.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="skirmish-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh sub-folder of the checkpoint root for one run of one job; Spark creates it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the checkpoint folder.

    Jobs that derive many tables from one base (the protocol events) read the
    written copy instead of re-planning and recomputing the base for every
    branch, and a lost executor recomputes from the copy, not from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_TABLES: dict[tuple, DataFrame] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return path, *sorted(found)


@contextmanager
def write_settings(spark: SparkSession, settings: dict[str, str] = WRITE_SETTINGS) -> Iterator[None]:
    """Hold ``settings`` while an intermediate table is written, then restore the session's own."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_table(spark: SparkSession, name: str, inputs: list[str], build, by: str | None = None) -> DataFrame:
    """An intermediate table shared by the jobs of one session, stored as Parquet.

    ``build()`` runs once per session and set of inputs; the key holds the path,
    size and modification time of every input file, so changed inputs are
    rebuilt. Readers load only the columns and rows they need.

    With ``by`` the table is kept in buckets of that column. Their number follows the size
    of the first input, so tables of the same first input are joined, grouped and windowed by
    that column (and others) without a shuffle, and a task's share does not grow with the input.
    """
    prints = tuple(_fingerprint(spark, p) for p in inputs)
    key = (spark.sparkContext.applicationId, name, prints)
    if key not in _TABLES:
        table, path = build(), new_run_folder(spark, name)
        with write_settings(spark, BUCKET_SETTINGS if by else WRITE_SETTINGS):
            if by is None:
                table.write.parquet(path)
                _TABLES[key] = spark.read.schema(table.schema).parquet(path)
            else:
                buckets = max(spark.sparkContext.defaultParallelism, sum(length for _, _, length in prints[0][1:]) // BUCKET_BYTES + 1)
                entry = f"{name}_{uuid.uuid4().hex}"
                table.repartition(buckets, by).write.bucketBy(buckets, by).option("path", path).saveAsTable(entry)
                _TABLES[key] = spark.table(entry)
                # The catalog entry only tells Spark about the buckets; the files stay.
                spark.sql(f"DROP TABLE {entry}")
    return _TABLES[key]


def stacked(*parts: DataFrame, by: str = "battle_id") -> DataFrame:
    """The rows of all parts, with null for columns that a part lacks.

    Spark knows that a union of parts kept by the same column is kept by it too, but only where that column is named anew.
    """
    named = [part.withColumnRenamed(by, f"__{by}") for part in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).withColumnRenamed(f"__{by}", by)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a freshly read table over the cluster's cores when it has fewer
    partitions than cores (a small table stored as one file); large inputs are left
    as they are. Use it on scans only: on a plan with shuffles, counting partitions
    would run the shuffles."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def published_path(spark: SparkSession, name: str) -> str:
    """Stable location of a published table under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/published/{name}"
