"""Outcome-model jobs over the training table (``training_history``).

The model is fitted once per session and input folder and shared by the
jobs that report on it; ``train_outcome_model`` also saves it for the
scorers.
"""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import model as mdl
from skirmish.operators.records import training_rows
from skirmish.session import checkpoint_root
from skirmish.sources.tables import read_table

_FITTED: dict[tuple[str, str], dict] = {}


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the tuned outcome model of one folder of input tables is published for the scorers."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/outcome-model-{folder}"


def _embed_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("skirmish.word2vec.partitions", "8"))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable training rows with their part, ``train`` or ``test``."""
    rows = mdl.usable(read_table(spark, data_dir, "training_history").select("line_no", "pokemon", "win"))
    return rows.withColumn("part", mdl.split_part(F.col("line_no")))


def fitted(spark: SparkSession, data_dir: str) -> dict:
    """Fit (once) and return the model, its training summary, threshold and evaluations."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    if key in _FITTED:
        return _FITTED[key]
    rows = split_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    model = mdl.fit(train, _embed_partitions(spark))
    summary = model.stages[-1].summary
    f1 = summary.fMeasureByThreshold
    best = f1.orderBy(F.desc("F-Measure"), F.desc("threshold")).first()
    threshold, best_f1 = float(best["threshold"]), float(best["F-Measure"])
    auc = mdl.area_under_roc(model, test)
    default = mdl.evaluate(model, test, 0.5)
    tuned = mdl.evaluate(model, test, threshold)
    mdl.set_threshold(model, threshold)
    model.write().overwrite().save(model_path(spark, data_dir))
    history = [(i, float(v)) for i, v in enumerate(summary.objectiveHistory)]
    spark.createDataFrame(history, "iteration int, loss double").write.mode("overwrite").parquet(
        model_path(spark, data_dir) + "-objective")
    result = {"model": model, "summary": summary, "threshold": threshold, "f1": best_f1, "auc": auc,
              "default": default, "tuned": tuned, "history": history, "rows": rows}
    _FITTED[key] = result
    return result


def tokenize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase tokens of every team sentence."""
    t = read_table(spark, data_dir, "training_history").where(F.col("pokemon").isNotNull())
    return t.select("line_no", mdl.tokens(F.col("pokemon")).alias("tokens"))


def split_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 80/20 train/test assignment of the usable rows."""
    return split_rows(spark, data_dir).select("line_no", "part")


def embed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token embeddings learned from all usable rows; each team is the mean of its tokens' vectors."""
    rows = mdl.usable(read_table(spark, data_dir, "training_history").select("line_no", "pokemon", "win"))
    emb = mdl.fit_embeddings(rows, _embed_partitions(spark))
    return emb.transform(rows).select("line_no", vector_to_array("embedding").alias("embedding"))


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, tune, evaluate before and after tuning, and save the model."""
    f = fitted(spark, data_dir)
    rows = []
    for stage, ev in (("default", f["default"]), ("tuned", f["tuned"])):
        rows.append((stage, float(ev.threshold), ev.n_test, ev.tp, ev.fp, ev.tn, ev.fn, ev.accuracy, f["auc"]))
    return spark.createDataFrame(rows, "stage string, threshold double, n_test bigint, tp bigint, fp bigint, "
                                       "tn bigint, fn bigint, accuracy double, auc double")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the model's scores on its train rows, with the area under it on every row."""
    s = fitted(spark, data_dir)["summary"]
    return s.roc.select(F.col("FPR").alias("fpr"), F.col("TPR").alias("tpr"),
                        F.lit(float(s.areaUnderROC)).alias("auc"))


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at each score threshold on the train rows."""
    s = fitted(spark, data_dir)["summary"]
    return s.fMeasureByThreshold.select(F.col("threshold"), F.col("F-Measure").alias("f1"))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the highest training F1 and the tuned model's test accuracy."""
    f = fitted(spark, data_dir)
    return spark.createDataFrame([(f["threshold"], f["f1"], f["tuned"].accuracy)],
                                 "threshold double, f1 double, test_accuracy double")


def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss after each optimizer iteration."""
    fitted(spark, data_dir)
    return spark.read.parquet(model_path(spark, data_dir) + "-objective")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, sentences: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Probability that the opponent wins and the 0/1 prediction of the tuned model."""
    return mdl.predict(model, sentences).select(*keep, "probability", "prediction")


def score_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score every valid record on the topic with the tuned model."""
    model = fitted(spark, data_dir)["model"]
    from skirmish.plans.records import valid_feed
    records = training_rows(valid_feed(spark, data_dir))
    return score(model, records.select("feed_offset", "pokemon"), ("feed_offset",))


# Expected results as DuckDB SQL.
TOKENIZE_TEAMS_SQL = """
SELECT line_no, list_filter(regexp_split_to_array(lower(pokemon), '[^a-z0-9_]+'), lambda t: t <> '') AS tokens
FROM training_history WHERE pokemon IS NOT NULL
"""
