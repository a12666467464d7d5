"""Base phrases against plain search, and notices at shifted, edited and incomplete places."""

import random
import re

from skirmish.llm.licenses import BASE_PHRASES, MIN_SHARE, NOTICES, scan_licenses


def plain_scan(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_base_matches_plain_search(spark):
    rng = random.Random(9)
    parts = ["MIT", "license", "License", "apache", "general", "public", "x", "é", "\u212a", "licenseé", "7"]
    texts = [None, "", "mit license", "MIT-License/Apache_License", "General Public\nLicense general public"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(rng.randint(1, 40))) for _ in range(80)]
    texts.append("x " * 30_000 + "mit license")
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text), text
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notices(spark):
    texts = {
        "cc-by-nc-4.0": "Some words. Licensed under CC BY-NC 4.0.",
        "apache,apache-2.0": "Intro. This is licensed under the Apache License, Version 2.0 (the License)",
        "gpl,gpl-3.0": "licensed beneath the GNU General Public License, version 3",
        "": "licensed under the terms of nobody",
        "mit-grant": "Permission, is hereby granted, free of charge, to any person getting a copy of the software",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {label: label for label in texts}


def plain_notices(text):
    """Every notice tried at every place."""
    words, found = text.split(), {}
    for notice in NOTICES:
        wanted, key = notice.text.split(), notice.key.split()
        at = next(i for i in range(len(wanted)) if wanted[i:i + len(key)] == key)
        for start in range(-len(wanted), len(words)):
            if start + at >= 0 and words[start + at:start + at + len(key)] == key:
                same = sum(0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(wanted))
                found[notice.label] = max(found.get(notice.label, 0), same / len(wanted))
    return {label for label, share in found.items() if share >= MIN_SHARE}, max(found.values(), default=0)


def test_edited_notices_match_search_at_every_place(spark):
    rng = random.Random(4)
    vocabulary = sorted({word for notice in NOTICES for word in notice.text.split()})
    texts = []
    for notice in NOTICES * 12:  # words replaced by others of the notices, added or cut at the ends
        words = [rng.choice(vocabulary) if rng.random() < 0.15 else word for word in notice.text.split()]
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 9)) + words[rng.choice([0, 0, 1, 3]):] + rng.choices(vocabulary, k=rng.randint(0, 9))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labelled = 0
    for row in scan_licenses(docs).collect():
        labels, score = plain_notices(texts[row.doc_id])
        assert set(filter(None, row.labels.split(","))) - set(row.base_labels.split(",")) == labels, texts[row.doc_id]
        assert abs(row.score - score) < 1e-9 or score < MIN_SHARE
        labelled += bool(labels)
    assert labelled > 50


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
