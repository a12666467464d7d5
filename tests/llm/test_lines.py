"""Repeated lines against a comparison of all pairs with the textbook edit distance."""

import random

import pytest
from pyspark.sql import functions as F

from skirmish.llm import lines as line_steps
from skirmish.llm.lines import MIN_CHARS, drop_repeated_lines, line_repeats, pair_parity, segment_keys, within_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line))
        line[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "x"])
    return "".join(line)


def test_edit_distance(spark):
    rng = random.Random(6)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    pairs = [(a, edited(rng, a, rng.randint(0, 5)) or "a") for a in base] + list(zip(base, base[1:]))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.split("a", ""), F.split("b", ""), 2).alias("near")).collect()
    assert all(r.near == (distance(r.a, r.b) <= 2) for r in rows)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_near_equal_lines_share_a_key(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choice("abcdé \U0001F600") for _ in range(rng.randint(MIN_CHARS + edits, 90))) for _ in range(500)]
    near = [edited(rng, line, edits) for line in lines]
    rows = spark.createDataFrame(list(enumerate(lines + near)), "i int, line string")
    rows = rows.select("i", segment_keys(F.col("line"), edits).alias("keys"), pair_parity(F.split("line", "")).alias("parity")).sort("i").collect()
    for i, j in zip(range(500), range(500, 1000)):
        short, long = sorted((i, j), key=lambda k: len((lines + near)[k]))
        assert set(rows[short].keys[:edits + 1]) & set(rows[long].keys)
        assert sum(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(rows[i].parity, rows[j].parity)) <= 4 * edits
    assert len({key for row in rows[:500] for key in row.keys[:edits + 1]}) == 500 * (edits + 1)


def test_pairs_to_compare_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    """Copies with one changed character are all near-equal, copies with one changed word share most text but are not."""
    rng, pairs = random.Random(4), []
    whole = "".join(rng.choice("abcdefghijklmnop ") for _ in range(200))
    copies = [whole[:i] + "#" + whole[i + 1:] for i in range(120)]
    copies += [whole[:150] + "".join(rng.sample("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 8)) + whole[158:] for _ in range(120)]
    keep = line_steps.stored

    def counted(df, name):
        table = keep(df, name)
        if name == "line-pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(line_steps, "stored", counted)
    found = line_repeats(spark.createDataFrame([(i, text) for i, text in enumerate([whole] + copies)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_repeated} == set(range(1, 121))
    assert sum(pairs) < 10 * len(copies)


def test_repeats_match_all_pairs(spark):
    rng = random.Random(10)
    lines = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(1, 60))) + "." for _ in range(40)] + [" ", "", "long " * 4000]
    texts = [None, "", "\n"]
    for _ in range(60):
        picked = [rng.choice(lines) for _ in range(rng.randint(1, 4))]
        texts.append("\n".join(edited(rng, line, rng.choice([0, 0, 1, 2, 3])) if len(line) > 1 and len(line) < 100 else line for line in picked))
    order = [(i, k, line) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if line.strip(" ")]
    near = lambda a, b: a == b or (min(len(a), len(b)) >= MIN_CHARS and max(len(a), len(b)) < 1000 and distance(a, b) <= 2)
    first = {}
    for i, k, line in order:
        first.setdefault(line, (i, k))
    kept = {line for line in first if not any(first[o] < first[line] and near(o, line) for o in first if o != line)}
    expected = {(i, k) for i, k, line in order if line not in kept or first[line] != (i, k)}
    docs = spark.createDataFrame([(i, t, 0, "r") for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, repeated string")
    found = line_repeats(docs).collect()
    assert {(r.doc_id, k) for r in found for k in r.repeated} == expected
    assert len(found) == len(texts) and all(r.n_repeated == len(r.repeated) for r in found)
    cut = drop_repeated_lines(docs)
    assert cut.columns == docs.columns
    for r in cut.collect():
        whole = texts[r.doc_id]
        assert r.text == (None if whole is None else "\n".join(x for k, x in enumerate(whole.split("\n")) if (r.doc_id, k) not in expected))


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert line_repeats(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "one line"), (2, "one line"), (2, "one line")], schema)
    assert sorted((r.doc_id or 0, r.n_repeated) for r in line_repeats(docs).collect()) == [(0, 0), (2, 1), (2, 1)]
