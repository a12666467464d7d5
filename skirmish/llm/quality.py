"""Quality rules: plain text statistics, and robust multivariate outliers per language and source."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from skirmish.llm.common import fresh, stored
from skirmish.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
UPPER = string.ascii_uppercase.encode()
PUNCTUATION = string.punctuation.encode()
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_punctuation"]
STATS_TYPE = StructType([StructField(name, LongType()) for name in STATS])

# Spread below which a feature says nothing about quality, so that features which are constant in
# a group (no symbols at all, say) do not turn every small deviation into an outlier.
FEATURE_FLOORS = {"word_length": 0.4, "symbol_rate": 0.05, "upper_rate": 0.05, "punctuation_rate": 0.05,
                  "dup_line_rate": 0.12, "repeat_rate": 0.12}
#: Words at which sampling noise of a text's own rates equals the spread between texts.
NOISE_WORDS = 100
#: Squared distance beyond which a text is rejected: 0.1 % of normal samples of six features lie there.
CUTOFF = 22.5


def text_stats(text: str | None) -> tuple[int, ...]:
    """The values of STATS for one text; null counts as empty. Words end at ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    count = lambda characters: len(data) - len(data.translate(None, characters))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - spaces, count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), count(UPPER), count(PUNCTUATION))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), dtype=np.int64, count=len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[place] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[again + shift] = True
    return int(covered.sum())


@F.pandas_udf(STATS_TYPE)
def _stats(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_stats(text) for text in texts], columns=STATS, dtype="int64")


def _features(stats: str) -> list[Column]:
    """Statistics on scales where ordinary texts of one source scatter evenly."""
    value = lambda name: F.col(f"{stats}.{name}").cast("double")
    words, lines = F.greatest(value("n_words"), F.lit(1.0)), F.greatest(value("n_lines"), F.lit(1.0))
    chars = F.greatest(value("word_chars"), F.lit(1.0))
    return [F.least(value("word_chars") / words, F.lit(50.0)), F.sqrt(value("n_symbols") / chars), F.sqrt(value("n_upper") / chars),
            F.sqrt(value("n_punctuation") / chars), F.sqrt(value("n_dup_lines") / lines), value("n_repeat_words") / words]


def base_failed(stats: str) -> Column:
    """Under 50 words, or over half of the words in repeated windows."""
    words = F.col(f"{stats}.n_words")
    return (words < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * words)


def _distance(features: Column, center: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance; ``precision`` is the inverse covariance, row by row."""
    size = len(FEATURE_FLOORS)
    gap = [features[i] - center[i] for i in range(size)]
    return sum(gap[i] * gap[j] * precision[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size))


@F.pandas_udf(ArrayType(DoubleType()))
def _precision(covariances: pd.Series) -> pd.Series:
    floor = np.diag(np.square(list(FEATURE_FLOORS.values())))
    return pd.Series([np.linalg.inv(np.reshape(c, floor.shape) + floor).ravel() for c in covariances])


def fit_outlier_model(stats: DataFrame, min_rows: int = 200, core_share: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant centre and precision for every language and source.

    ``stats`` has lang, source and the struct ``stats``; only texts that pass the plain rules take
    part. Each concentration step keeps the ``core_share`` of a group's rows nearest to its centre
    and takes their mean and covariance, starting from medians. All of it is grouped aggregation, so
    a group of any size is spread over the tasks. A source with under ``min_rows`` such texts gets
    the model of its language, a language with too few the model of all texts, and if those are too
    few as well the model is null. Returns lang, source, center, precision, scale.
    """
    size = len(FEATURE_FLOORS)
    levels = [F.array("lang", "source"), F.array("lang"), F.array().cast("array<string>")]
    rows = stored(stats.where(~base_failed("stats")).select(F.explode(F.array(*levels)).alias("group"), F.array(*_features("stats")).alias("x")),
                  "outlier-rows")
    quantile = lambda column, share: F.percentile_approx(column, share, 10_000)
    x, distance = F.col("x"), _distance(F.col("x"), F.col("center"), F.col("precision"))
    spread = [F.pow((quantile(x[i], 0.75) - quantile(x[i], 0.25)) / 1.349, 2) for i in range(size)]
    estimate = rows.groupBy("group").agg(
        F.count("*").alias("n"), F.array(*(quantile(x[i], 0.5) for i in range(size))).alias("center"),
        F.array(*(spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size))).alias("covariance"),
    ).where(F.col("n") >= min_rows)
    for _ in range(steps):
        model = stored(estimate.select("group", "center", _precision("covariance").alias("precision")), "outlier-model")
        near = rows.join(model, "group").select("group", "x", distance.alias("d"))
        # Stored, the few bounds are known to be small, and no group's rows move to meet theirs.
        bound = stored(near.groupBy("group").agg(quantile("d", core_share).alias("bound")), "outlier-bounds")
        estimate = near.join(bound, "group").where("d <= bound").groupBy("group").agg(
            F.array(*(F.avg(x[i]) for i in range(size))).alias("center"),
            F.array(*(F.covar_pop(x[i], x[j]) for i in range(size) for j in range(size))).alias("covariance"))
    model = stored(estimate.select("group", "center", _precision("covariance").alias("precision")), "outlier-model")
    # The core is narrower than the whole group: rescale to the median distance of a normal sample.
    normal_median = size * (1 - 2 / (9 * size)) ** 3
    scale = rows.join(model, "group").groupBy("group").agg(F.greatest(F.lit(1.0), quantile(distance, 0.5) / normal_median).alias("scale"))
    model = model.join(scale, "group").select("group", F.struct("center", "precision", "scale").alias("model"))
    chosen = stats.select("lang", "source").distinct()
    for i, level in enumerate(levels):
        chosen = chosen.withColumn("group", level).join(model.withColumnRenamed("model", f"model{i}"), "group", "left").drop("group")
    return stored(chosen.select("lang", "source", F.coalesce("model0", "model1", "model2").alias("model")).select("lang", "source", "model.*"),
                  "outlier-model")


def judge(rows: DataFrame, model: DataFrame, stats: str, kept: str, cutoff: float = CUTOFF) -> DataFrame:
    """Add the boolean ``kept`` and its ``outlyingness`` to rows with lang, source and the struct ``stats``.

    Outlyingness is the squared Mahalanobis distance, reduced for short texts, whose own rates
    scatter more. Rows without a model are kept unless the plain rules fail.
    """
    lang, source, center, precision, scale, out = fresh(rows, "model_lang", "model_source", "center", "precision", "scale", "outlyingness")
    model = model.toDF(lang, source, center, precision, scale)
    noise = 1 + NOISE_WORDS / F.greatest(F.col(f"{stats}.n_words"), F.lit(1))
    distance = _distance(F.array(*_features(stats)), F.col(center), F.col(precision)) / F.col(scale) / noise
    return (rows.join(model, F.col("lang").eqNullSafe(F.col(lang)) & F.col("source").eqNullSafe(F.col(source)), "left")
            .withColumn(out, distance)
            .withColumn(kept, ~base_failed(stats) & F.coalesce(F.col(out) <= cutoff, F.lit(True)))
            .drop(lang, source, center, precision, scale))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text, lang, source).

    A null text counts as empty and fails the plain rules; null languages and sources form groups
    of their own. Repeated rows get the same verdict, an empty table an empty result, and other
    columns are ignored.
    """
    rows = stored(docs.select("doc_id", "lang", "source", _stats("text").alias("stats")), "text-stats")
    judged = judge(rows, fit_outlier_model(rows), "stats", "kept")
    return judged.select("doc_id", "stats.*", base_failed("stats").alias("base_failed"), "outlyingness", "kept")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with their columns."""
    rows = stored(docs.select("lang", "source", _stats("text").alias("stats")), "text-stats")
    stats, kept = fresh(docs, "stats", "kept")
    return judge(docs.withColumn(stats, _stats("text")), fit_outlier_model(rows), stats, kept).where(F.col(kept)).select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdicts for all documents."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
