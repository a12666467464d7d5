"""The outcome model on a planted signal, and the properties of its split."""

import random

from pyspark.sql import functions as F

from skirmish.operators import model as mdl


def _planted(spark, n=3000, seed=7):
    # Made-up team sentences: a team holding a "red..." member wins.
    rng = random.Random(seed)
    names = [f"mon{i}" for i in range(40)] + ["redfox", "redbat"]
    rows = []
    for i in range(n):
        team = rng.sample(names, 6)
        win = 1.0 if any(t.startswith("red") for t in team) else 0.0
        rows.append((i, " ".join(team), win))
    return spark.createDataFrame(rows, "line_no long, pokemon string, win float")


def test_split_is_reproducible_and_partition_free(spark):
    rows = _planted(spark)
    a = {r.line_no: r.part for r in rows.select("line_no", mdl.split_part(F.col("line_no")).alias("part")).collect()}
    shuffled = rows.repartition(7).orderBy(F.rand(3))
    b = {r.line_no: r.part for r in shuffled.select("line_no", mdl.split_part(F.col("line_no")).alias("part")).collect()}
    assert a == b
    share = sum(1 for p in a.values() if p == "test") / len(a)
    assert abs(share - 0.2) < 0.05


def test_tokens_match_the_pipeline_tokenizer(spark):
    df = spark.createDataFrame([(1, "Red-Fox  mon1__x é9"), (2, "   "), (3, "")], "line_no long, pokemon string")
    ours = {r.line_no: r.t for r in df.select("line_no", mdl.tokens(F.col("pokemon")).alias("t")).collect()}
    ml = {r.line_no: r.tokens for r in mdl.tokenizer().transform(df).collect()}
    assert ours == ml
    assert ours[1] == ["red", "fox", "mon1__x", "9"] and ours[2] == [] and ours[3] == []


def test_planted_signal_is_learned(spark):
    rows = _planted(spark).withColumn("part", mdl.split_part(F.col("line_no")))
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    model = mdl.fit(train)
    assert mdl.area_under_roc(model, test) > 0.8
    history = model.stages[-1].summary.objectiveHistory
    assert all(b <= a + 1e-9 for a, b in zip(history, history[1:])) and history[-1] > 0


def test_threshold_counts_equal_scores_as_positive(spark):
    rows = _planted(spark, n=600)
    model = mdl.fit(rows)
    scored = model.transform(mdl.labelled(rows)).select(mdl.positive_probability(F.col("probability")).alias("p"))
    t = scored.agg(F.expr("percentile_approx(p, 0.5)")).first()[0]
    mdl.set_threshold(model, t)
    out = mdl.predict(model, mdl.labelled(rows)).select(F.col("probability").alias("p"), "prediction")
    assert out.where((F.col("p") >= t) & (F.col("prediction") != 1.0)).count() == 0
    assert out.where((F.col("p") < t) & (F.col("prediction") != 0.0)).count() == 0
