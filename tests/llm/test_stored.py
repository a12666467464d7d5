"""Stored intermediate tables of the text operators."""

from __future__ import annotations

import time

import pyarrow.parquet as pq

from skirmish.llm.common import stored


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    table = stored(spark.range(1000).selectExpr("id % 7 AS part").groupBy("part").count(), "counts")
    for _ in range(50):
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert table.count() == 7


def test_a_stored_step_is_compressed_well(spark):
    table = stored(spark.range(1000).selectExpr("id", "repeat(string(id), 20) AS text"), "texts")
    codecs = {pq.ParquetFile(path.removeprefix("file://")).metadata.row_group(0).column(1).compression for path in table.inputFiles()}
    assert codecs == {"ZSTD"}
