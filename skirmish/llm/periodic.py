"""Periodic runs of words: stretches of a text that repeat the same few words again and again.

Basic factors are strings whose length is a power of two. Equal factors get equal names, the names of
one length being pairs of names of half that length. Where a factor occurs again within its own length,
its occurrences are evenly spaced, and the step between them is a period of that stretch of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.llm.common import fresh


def _number(words: list[bytes]) -> np.ndarray:
    return pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)


def word_runs(words: np.ndarray, text: np.ndarray, shortest: int = 24, repeats: int = 3) -> np.ndarray:
    """Rows (first place, length, period) of all runs in several texts at once, by first place and period.

    ``words`` holds the word numbers of the texts one after the other, ``text`` the text of each place.
    A run is a stretch with smallest period q that no neighbouring word extends, of at least
    ``shortest`` words and ``repeats`` periods; ``repeats`` is 3 or more.
    """
    names, at, size, found = words, np.arange(len(words)), 1, []
    while len(at):
        order = np.lexsort((at, names, text[at]))
        names, at = names[order], at[order]
        again = (names[1:] == names[:-1]) & (text[at[1:]] == text[at[:-1]])
        step = np.where(again, at[1:] - at[:-1], 0)
        # A run of period q, half a factor's length < q <= its length, repeats some factor after exactly q words.
        near = np.flatnonzero((2 * step > size) & (step <= size))
        if len(near):
            found.append(_extended(words, text, at[near], step[near]))
        # Only factors that occur again in their text can be halves of longer ones that do.
        kept = np.zeros(len(at), dtype=bool)
        kept[1:] |= again
        kept[:-1] |= again
        names = np.cumsum(np.concatenate(([False], ~again)))[:len(at)][kept]
        at = at[kept]
        order = np.argsort(at)
        names, at = names[order], at[order]
        half = np.searchsorted(at, at + size)
        whole = half < len(at)
        whole[whole] = at[half[whole]] == at[whole] + size
        whole[whole] &= text[at[whole]] == text[at[whole] + size]
        names = names[whole] * (len(words) + 1) + names[half[whole]]
        at, size = at[whole], 2 * size
    runs = np.concatenate([np.empty((0, 3), dtype=np.int64), *found])
    runs = runs[runs[:, 1] >= np.maximum(shortest, repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(words: np.ndarray, text: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The longest stretch around each place that has the given period, as (first place, length, period)."""
    order = np.lexsort((period, text[at]))
    at, period, owner = at[order], period[order], text[at[order]]
    ends = np.append(np.flatnonzero((np.diff(owner) != 0) | (np.diff(period) != 0)) + 1, len(at))
    out, start = [], 0
    for end in ends.tolist():
        q, (low, high) = period[start], np.searchsorted(text, (owner[start], owner[start] + 1))
        own = words[low:high]
        breaks = np.concatenate(([-1], np.flatnonzero(own[:-q] != own[q:]), [len(own) - q]))
        after = np.unique(np.searchsorted(breaks, at[start:end] - low))
        first = breaks[after - 1] + 1
        out.append(np.column_stack((low + first, breaks[after] + q - first, np.full(len(after), q))))
        start = end
    return np.concatenate(out)


def _portions(texts: list[bytes], size: int = 1 << 22) -> Iterator[list[bytes]]:
    """Consecutive texts of about so many bytes together."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def _described(texts: list[bytes]) -> Iterator[dict]:
    split = [text.split() for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    words = [word for part in split for word in part]
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    runs = word_runs(_number(words), text)
    keep = np.ones(len(words) + 1, dtype=np.int64)
    np.add.at(keep, runs[:, 0] + runs[:, 2], -(len(words) + 1))
    np.add.at(keep, runs[:, 0] + runs[:, 1], len(words) + 1)
    keep = np.cumsum(keep - 1) == 0
    owner = np.searchsorted(ends, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, part in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]] - [ends[i], 0, 0]
        if len(own):
            part = [part[j] for j in np.flatnonzero(keep[ends[i]:ends[i + 1]])]
        yield {"n_words": int(ends[i + 1] - ends[i]), "collapsed": b" ".join(part).decode(),
               "runs": [dict(zip(("start", "length", "period"), run)) for run in own.tolist()]}


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add n_words, ``runs`` and ``collapsed`` to every row of ``docs`` (text).

    Words are what ASCII white space separates. ``runs`` lists (start, length, period) of all stretches of
    at least 24 words and three periods, by start and period; ``collapsed`` is the text with one period
    left of each, words joined by single spaces. Null and empty texts have no words and no runs, repeated
    rows get the same result, an empty table an empty one. Columns of ``docs`` with these names are replaced.
    """
    kind = pa.struct([("n_words", pa.int64()), ("collapsed", pa.string()), ("runs", pa.list_(
        pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))])

    @F.arrow_udf("n_words long, collapsed string, runs array<struct<start: long, length: long, period: long>>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [text or b"" for text in batch.cast(pa.binary()).to_pylist()]
            yield pa.array([row for part in _portions(texts) for row in _described(part)], kind)

    found, = fresh(docs, "found")
    rows = docs.withColumn(found, described("text"))
    return rows.withColumns({name: F.col(f"{found}.{name}") for name in ("n_words", "runs", "collapsed")}).drop(found)


def longest_repetition(runs: str = "runs") -> Column:
    """The run with the most periods, compared exactly; of equal ones the first. Null where there is none."""
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
