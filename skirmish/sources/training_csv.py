"""The training table as a header CSV with an unnamed leading index column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_CSV_SCHEMA = "csv_index long, pokemon string, win float"


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the training CSV with an explicit schema: ``csv_index, pokemon, win``.

    Spaces inside team sentences (padded slots) are kept as written.
    """
    return (spark.read.schema(TRAINING_CSV_SCHEMA).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
            .select("csv_index", "pokemon", F.col("win")))
