"""Phrase mining against plain counts of all phrases, whatever the sample proposes."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from skirmish.llm.phrases import BITS, PORTION, Hashes, _phrase_counts, collocations


def plain_collocations(rows, least, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {c: n for c, n in counts.items() if n >= least and len(c) > 2}
    found = []
    for (lang, *words), a in candidates.items():
        inside = any(len(c) - 1 > len(words) and c[0] == lang and n >= a
                     and any(list(c[i:i + len(words)]) == words for i in range(1, len(c))) for c, n in candidates.items())
        if not inside:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            found.append((lang, " ".join(words), a, *cuts[k], total[lang], score))
    found.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    ranks, rows = Counter(), []
    for lang, *rest in found:
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], *rest))
    return rows


def made_up_rows():
    rng = random.Random(2)
    fixed = ["New york city", "in the Éa b of", "x y z w v u", "a a a a a a"]
    rows = [(None, None), ("en", ""), ("en", " ,;\t\n"), (None, "new york, New\tYork! new york? new york")]
    for i in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefghij") for _ in range(rng.randint(1, 30))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", ", ", ".\n"]) for w in words)
        rows += [(rng.choice(["en", "de", None]), text)] * (1 if i % 40 else 3)
    return rows


@pytest.mark.parametrize("sample", [0, 0.3, 1])
def test_phrases_match_plain_counts(spark, sample):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, 0) for i, row in enumerate(rows)], "doc_id int, lang string, text string, phrase int").repartition(5)
    found = sorted(tuple(row) for row in collocations(docs, least=12, top=150, sample=sample).collect())
    assert found == sorted(plain_collocations(rows, 12, 150))
    assert len(found) > 100


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_a_portion_of_text_is_counted_in_little_memory():
    text = b" ".join(b"w%d" % (i * i % 9973) for i in range(PORTION // 5))[:PORTION]
    tracemalloc.start()
    for counts in _phrase_counts("en", [text], Hashes(), np.zeros(1 << BITS - 3, dtype=np.uint8), None):
        assert counts.num_columns == 5
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 140_000_000, peak
