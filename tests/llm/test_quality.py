"""Quality statistics against plain counting, and outliers among made-up texts."""

import random
import re

from skirmish.llm.quality import drop_low_quality, quality_verdicts, text_stats

WORD = r"[^\x20\x09-\x0D]+"


def plain_stats(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    dups = sum(bool(re.search(WORD, line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dups, len(covered)


def test_stats_match_plain_counting():
    rng = random.Random(3)
    texts = [None, "", "\n\n \n", "a a a a a", "é ü x\x1cy #1 <b>\n#1 <b>\n \n ", "a b c a b c"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "\t", "\n", "é*", "| "]) for _ in range(rng.randint(1, 80))) for _ in range(200)]
    assert [text_stats(t)[:5] for t in texts] == [plain_stats(t) for t in texts]


def made_up_docs():
    """Invented word salad: 900 ordinary texts, 30 full of symbols, and texts that fail the plain rules."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    salad = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    ordinary = [". ".join(" ".join(salad(12)).capitalize() for _ in range(rng.randint(5, 60))) for _ in range(900)]
    symbols = [" ".join(word + "$%&" for word in salad(200)) for _ in range(30)]
    failing = [None, "", "too short", "same words here " * 60]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["hot", "hot", "b", f"rare{i}"]), "extra")
            for i, t in enumerate(ordinary + symbols + failing)]
    return rows, len(ordinary), len(symbols)


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rows, ordinary, symbols = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, stats string")
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert sum(found[i].kept for i in range(ordinary)) >= 0.99 * ordinary
    assert not any(found[i].kept for i in range(ordinary, len(rows)))
    assert not any(found[i].base_failed for i in range(ordinary + symbols))
    assert all(found[i].base_failed for i in range(ordinary + symbols, len(rows)))
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_small_and_empty_tables_use_the_plain_rules_only(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert quality_verdicts(spark.createDataFrame([], schema)).count() == 0
    words = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, words, "en", "a"), (1, words, "en", "a"), (None, "short", None, None)], schema)
    assert sorted((r.doc_id or 0, r.kept) for r in quality_verdicts(docs).collect()) == [(0, False), (1, True), (1, True)]
