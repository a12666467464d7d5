"""The line-up outcome model: team sentence -> tokens -> mean token embedding
-> logistic regression on whether the opponent won.

Everything is a Spark ML stage, so fitting and scoring run on executors; only
the vocabulary (a few hundred species names) and the model coefficients
pass through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import RegexTokenizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_SPLIT = "[^a-z0-9_]+"
EMBEDDING_SIZE = 100
WINDOW = 5
MIN_COUNT = 5
EMBED_ITERATIONS = 1
STEP_SIZE = 0.025
MAX_ITER = 100
TOLERANCE = 1e-6
SEED = 13
TEST_SHARE = 0.2


def usable(training: DataFrame) -> DataFrame:
    """Training rows with a non-empty team sentence and a known result (repeats kept)."""
    return training.where(F.col("pokemon").isNotNull() & (F.col("pokemon") != "") & F.col("win").isNotNull())


def tokens(sentence: Column) -> Column:
    """Lowercase tokens split on runs of characters other than ASCII letters,
    digits and underscore; empty tokens dropped."""
    return F.filter(F.split(F.lower(sentence), TOKEN_SPLIT), lambda t: t != "")


def split_part(key: Column, seed: int = SEED, test_share: float = TEST_SHARE) -> Column:
    """``train`` or ``test`` from a hash of the row key and seed, so the split
    does not depend on partitioning or row order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000))
    return F.when(bucket < int(test_share * 1_000_000), F.lit("test")).otherwise(F.lit("train"))


def tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="pokemon", outputCol="tokens", pattern="[^a-zA-Z0-9_]+", gaps=True,
                          toLowercase=True, minTokenLength=1)


def embedder(num_partitions: int = 1) -> Word2Vec:
    """Word2Vec with the model's settings; ``num_partitions`` trades exactness for parallel training."""
    return Word2Vec(inputCol="tokens", outputCol="embedding", vectorSize=EMBEDDING_SIZE, windowSize=WINDOW,
                    minCount=MIN_COUNT, maxIter=EMBED_ITERATIONS, stepSize=STEP_SIZE, seed=SEED,
                    numPartitions=num_partitions)


def classifier() -> LogisticRegression:
    return LogisticRegression(featuresCol="embedding", labelCol="label", maxIter=MAX_ITER, tol=TOLERANCE,
                              regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=True)


def labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col("win").cast("double"))


def fit_embeddings(rows: DataFrame, num_partitions: int = 1) -> PipelineModel:
    return Pipeline(stages=[tokenizer(), embedder(num_partitions)]).fit(rows)


def fit(train: DataFrame, num_partitions: int = 1) -> PipelineModel:
    """Fit tokenizer, embeddings and logistic regression on the train rows."""
    return Pipeline(stages=[tokenizer(), embedder(num_partitions), classifier()]).fit(labelled(train))


def positive_probability(probability: Column) -> Column:
    """The win probability from the classifier's probability vector."""
    return F.get(vector_to_array(probability), 1)


def set_threshold(model: PipelineModel, threshold: float) -> PipelineModel:
    """Predict 1.0 for probabilities at or above ``threshold``.

    The classifier predicts 1.0 strictly above its threshold, so it is set
    to the next double below the chosen score.
    """
    lr = model.stages[-1]
    lr.set(lr.threshold, math.nextafter(threshold, -math.inf))
    return model


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of a win) and ``prediction``: 1.0 when the probability is
    above the classifier's stored threshold, compared in probability space."""
    threshold = model.stages[-1].getThreshold()
    scored = model.transform(df).withColumn("__p", positive_probability(F.col("probability")))
    return (scored.withColumn("probability", F.col("__p"))
            .withColumn("prediction", (F.col("__p") > F.lit(threshold)).cast("double")).drop("__p"))


@dataclass
class Evaluation:
    threshold: float
    n_test: int
    tp: int
    fp: int
    tn: int
    fn: int
    accuracy: float | None


def evaluate(model: PipelineModel, test: DataFrame, threshold: float) -> Evaluation:
    """Confusion counts and accuracy on the test rows at ``threshold`` (score >= threshold is 1.0)."""
    scored = model.transform(labelled(test)).select("label", positive_probability(F.col("probability")).alias("p"))
    pred = (F.col("p") >= threshold).cast("double")
    r = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if((pred == 1) & (F.col("label") == 1)).alias("tp"),
                   F.count_if((pred == 1) & (F.col("label") == 0)).alias("fp"),
                   F.count_if((pred == 0) & (F.col("label") == 0)).alias("tn"),
                   F.count_if((pred == 0) & (F.col("label") == 1)).alias("fn")).first()
    acc = (r.tp + r.tn) / r.n if r.n else None
    return Evaluation(threshold, r.n, r.tp, r.fp, r.tn, r.fn, acc)


def area_under_roc(model: PipelineModel, rows: DataFrame) -> float:
    scored = model.transform(labelled(rows))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC").evaluate(scored)
