"""Periodic runs against a search over all periods of each text."""

import random

from pyspark.sql import functions as F

from skirmish.llm.periodic import longest_repetition, periodic_runs


def plain_runs(words):
    runs = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[start:end + q]
            if len(stretch) >= max(24, 3 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                runs.append((start, len(stretch), q))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def plain_collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(11)
    texts = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "a b " * 40, "x a b\n" * 7 + "x a c", "é e " * 30_000]
    for _ in range(250):
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choices("abcdefgh", k=rng.randint(0, 12))
            root = rng.choices("ab" if rng.random() < 0.6 else "abcdef", k=rng.randint(1, 14))
            words += (root * 12)[:rng.randint(0, 12 * len(root))]
        texts.append(" ".join(words))
    return texts


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = made_up_texts()
    texts.append(texts[20])
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    rows = periodic_runs(docs).withColumn("longest", longest_repetition()).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    some = 0
    for text, row in zip(texts, rows):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 60_000, 2)]
        some += len(runs)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.collapsed == plain_collapsed(words, runs)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert (tuple(row.longest) if row.longest else None) == best
        assert row.found == "kept"
    assert some > 100


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "text string")).select(F.size("runs")).collect() == []
