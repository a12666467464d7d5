"""Alignment against the textbook recurrence, and edited copies of made-up test items in long texts."""

import random

import numpy as np

from skirmish.llm.decontaminate import GAP, MATCH, MISMATCH, align, contaminated_documents, drop_contaminated


def plain_align(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = max(0, table[i - 1][j] + GAP, table[i][j - 1] + GAP,
                              table[i - 1][j - 1] + (MATCH if a[i - 1] == b[j - 1] else MISMATCH))
    return max(map(max, table))


def test_align_matches_the_recurrence():
    rng = random.Random(8)
    for _ in range(300):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 15))] for _ in range(2))
        assert align(np.array(a), np.array(b))[0] == plain_align(a, b)


def test_edited_copies_are_found_and_clean_texts_kept(spark):
    rng = random.Random(12)
    vocabulary = [f"v{i}" for i in range(400)] + ["the", "of", "and"] * 60
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [words(rng.randint(15, 40)) for _ in range(20)] + [["only", "two"], []]
    texts, expected = [None, "", " ".join(words(20_000)), "Only, TWO!"], {(3, 20)}
    for i in range(20):
        copy = [w if rng.random() > 0.12 else rng.choice(vocabulary) for w in items[i]]
        del copy[rng.randrange(len(copy))]
        expected.add((len(texts), i))
        texts.append(" ".join(words(rng.randint(0, 300)) + [w.upper() + "," for w in copy] + words(100)))
        texts.append(" ".join(words(400)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0)], "doc_id long, text string, copies int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(0, " ".join(items[0])), (99, None), (None, "v1 v2 v3")],
                                      "item_id long, text string")
    found = contaminated_documents(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and found.count() == len(expected) + 1
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0
    assert contaminated_documents(docs.limit(0), benchmark).count() == 0


def test_copy_without_the_rare_words_is_found(spark):
    """A made-up item and a paraphrase of it that replaces just the words no other text holds."""
    rng = random.Random(5)
    common = [f"c{i}" for i in range(20)]
    item = list(common)
    for place in (2, 5, 8, 11):
        item.insert(place, f"rare{place}")
    copy = [f"other{i}" if word.startswith("rare") else word for i, word in enumerate(item)]
    texts = [" ".join(copy)] + [" ".join(rng.sample(common, 20)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated_documents(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(0, 7)]
