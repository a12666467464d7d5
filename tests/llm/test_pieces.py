"""Token counts and sampled segmentations against enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pytest

from skirmish.llm.pieces import PRETOKEN, Lattices, Pieces, count_words, decode_pieces, default_model, load_pieces, sample_pieces, token_counts

TEXTS = [None, "", " ", "\n", "  two  spaces \n\n tail  ", "tab\tand\r\nline", "▁ literal mark ▁x", "Ünïcode 漢字 \U0001F600 \x00 end",
         "x" * 3000, "the words of the text " * 500]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(default_model())


def segmentations(word, pieces):
    """Every segmentation as (log probability, tokens, ids)."""
    if not word:
        return [(0.0, 0, ())]
    return [(p + q, n + m, ids + (i,)) for start, i, q, m in pieces.ending(word, len(word)) for p, n, ids in segmentations(word[:start], pieces)]


def test_counts_match_the_best_of_all_segmentations(pieces):
    words = [" the", " there", " therein", "é", " 漢字", "reading", "readings", " ", "\n", "aaaaaaa", "\U0001F600a"]
    counts = count_words(words, pieces)
    for word in words:
        assert counts[word] == max((round(p, 9), -n) for p, n, _ in segmentations(word, pieces))[1] * -1


def test_samples_follow_the_segmentation_probabilities():
    p = {"a": 0.3, "b": 0.2, "ab": 0.3, "ba": 0.1, "aba": 0.1}
    pieces = Pieces({piece: (i, math.log(q)) for i, (piece, q) in enumerate(p.items())}, 100, -20.0)
    word, draws = "ababa", 40_000
    drawn, size = Lattices(pieces).sample([word] * draws, np.arange(draws, dtype=np.uint64) << np.uint64(20))
    found = Counter(map(tuple, np.split(drawn, np.cumsum(size)[:-1])))
    everything = segmentations(word, pieces)
    total = sum(math.exp(q) for q, _, _ in everything)
    assert set(found) <= {ids for _, _, ids in everything}
    for q, _, ids in everything:
        assert abs(found[ids] / draws - math.exp(q) / total) < 0.012


def test_round_trip_and_reproducible(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded_ int")
    sampled = sample_pieces(docs, default_model())
    rows = {r.doc_id: r for r in decode_pieces(sampled, default_model()).collect()}
    assert [rows[i].decoded for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    again = {r.doc_id: r.pieces for r in sample_pieces(docs.repartition(3), default_model()).collect()}
    assert again == {i: r.pieces for i, r in rows.items()}
    other = {r.doc_id: r.pieces for r in sample_pieces(docs, default_model(), seed=1).collect()}
    assert other[9] != again[9]


def test_token_counts_table(spark, pieces):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(9, TEXTS[9])], "doc_id long, text string")
    for r in token_counts(docs, default_model()).collect():
        words = PRETOKEN.findall(TEXTS[r.doc_id] or "")
        assert "".join(words) == (TEXTS[r.doc_id] or "")
        assert (r.n_pretokens, r.n_tokens) == (len(words), sum(count_words([w], pieces)[w] for w in words))
    assert token_counts(docs.limit(0), default_model()).count() == 0
    assert sample_pieces(docs.limit(0), default_model()).count() == 0


def test_remembered_lattices_are_not_copied_as_they_grow(pieces):
    lattices = Lattices(pieces)
    room = lattices.upto
    lattices.add(f" word{i}" for i in range(20_000))
    assert lattices.edges > 20_000 and lattices.upto is room
    assert sum(column.nbytes for column in (lattices.ids, lattices.back, lattices.upto)) < 100_000_000


def test_decoding_starts_no_second_python_process(spark, capsys):
    """Each Python process of a task holds the vocabulary; ids of pieces are spelled without one."""
    rows = spark.createDataFrame([([5, 300, 4000, 12],), ([],), (None,)], "pieces array<int>")
    decoded = decode_pieces(rows, default_model())
    decoded.explain()
    assert "EvalPython" not in capsys.readouterr().out
    assert [r.decoded is None for r in decoded.collect()] == [False, False, True]
