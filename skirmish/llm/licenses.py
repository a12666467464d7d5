"""Licence scan: base phrases, and licence notices found through a positional index of their rarest words."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.common import ascii_lower, stored
from skirmish.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever they stand.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: The word that every base phrase ends with; files without it need no search for them.
BASE_WORD = "license"


class Notice(NamedTuple):
    """A licence notice: its label, its words, and the phrase that must stand in full at its place."""

    label: str
    text: str
    key: str


NOTICES = (
    Notice("mit-notice", "released under the mit license", "mit license"),
    Notice("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "will the authors be held liable"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc0-1.0", "to the extent possible under law the author has waived all copyright and related or neighboring rights", "waived all copyright"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Notice("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    Notice("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
)
#: Share of a notice's words that must stand at their places.
MIN_SHARE = 0.7


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def _strings(values) -> Column:
    return F.array(*map(F.lit, values))


def words_by_rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> list[str]:
    """All words of the notices, those that the fewest rows of ``docs`` (text) hold first."""
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    held = docs.select(F.explode(F.array_intersect(words_of(F.lower("text")), _strings(vocabulary))).alias("word"))
    frequency = dict(held.groupBy("word").count().collect())  # one row for each word of the notices
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _standing(words: Column, word: str) -> Column:
    """Positions of ``word``."""
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i) == word)


def _shifted(positions: Column, by: int) -> Column:
    return F.transform(positions, lambda i: i + by)


def _places(words: Column, phrase: list[str], starts: Column) -> Column:
    """Those of ``starts`` where the words of ``phrase`` stand one after the other."""
    def stands(i):
        found = i >= 0
        for k, word in enumerate(phrase):
            found &= F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return found
    return F.filter(starts, stands)


def _template(notice: Notice) -> Column:
    """A notice with its postings (word, place), its key phrase, and how many of its words may be missing."""
    text, key = notice.text.split(), notice.key.split()
    at = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
    postings = F.array(*(F.struct(F.lit(word).alias("word"), F.lit(place).alias("at")) for place, word in enumerate(text)))
    return F.struct(F.lit(notice.label).alias("label"), postings.alias("postings"), _strings(sorted(set(text))).alias("vocabulary"),
                    _strings(key).alias("key"), F.lit(at).alias("key_at"), F.lit(len(text) - math.ceil(MIN_SHARE * len(text))).alias("spare"))


def _looked_up(template: Column, held: Column) -> Column:
    """The rarest words of the notice that a file holds (``held``, rarest first), as many as a match needs.

    A match misses at most ``spare`` words, so of any ``spare + 1`` different words one stands at its
    place. Words that the file lacks are among them at no cost; if there are too many, nothing is looked up.
    """
    own = F.filter(held, lambda word: F.array_contains(template.vocabulary, word))
    lacking = F.size(template.vocabulary) - F.size(own)
    return F.slice(own, F.lit(1), F.greatest(template.spare + 1 - lacking, F.lit(0)))


def _notice_shares(words: Column, spots: Column, lookups: Column) -> Column:
    """Per notice (label, share): the best share of its words at their places around its key phrase; 0 if there is none.

    Each looked-up word in the file proposes, by its postings, the places where the notice would start.
    """
    def best(lookup):
        template = lookup.template
        proposed = F.flatten(F.transform(
            F.filter(spots, lambda spot: F.array_contains(lookup.words, spot.word)),
            lambda spot: F.transform(F.filter(template.postings, lambda p: p.word == spot.word), lambda p: spot.at - p.at)))
        complete = F.filter(F.array_distinct(proposed), lambda start: F.when(
            start + template.key_at >= 0, F.slice(words, start + template.key_at + 1, F.size(template.key)) == template.key).otherwise(False))
        shares = F.transform(complete, lambda start: F.size(F.filter(
            template.postings, lambda p: F.coalesce(F.get(words, start + p.at) == p.word, F.lit(False)))) / F.size(template.postings))
        return F.struct(template.label.alias("label"), F.coalesce(F.array_max(shares), F.lit(0.0)).alias("share"))
    return F.transform(lookups, best)


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licences named in every row of ``docs`` (doc_id, text).

    ``n_base`` counts the places of the base phrases, ``base_labels`` names their licences, and
    ``labels`` adds those of ``notices`` of which at least ``MIN_SHARE`` of the words stand at their
    places, the key phrase in full. They are found by the rarest licence words that each text holds. ``score`` is the best such share. A null text counts as empty; texts without
    licence words have no labels, null first_word and last_word, and score 0. Repeated rows get the
    same result, an empty table an empty one, and other columns are ignored.
    """
    by_rarity = words_by_rarity(docs, notices)
    # A notice needs its whole key phrase, so texts without the rarest word of any need no search.
    anchors = sorted({BASE_WORD} | {min(notice.key.split(), key=by_rarity.index) for notice in notices})
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), words_of(F.lower(text)).alias("words"))
    likely = F.arrays_overlap("words", _strings(anchors))
    rows = stored(rows.select("doc_id", F.size("words").cast("long").alias("n_words"),
                              F.when(likely, words_of(ascii_lower(F.col("text")))).alias("words")), "license-words")
    words = F.col("words")
    ends = _standing(words, BASE_WORD)
    base = [(_places(words, phrase.split(), _shifted(ends, -phrase.count(" "))), label) for phrase, label in BASE_PHRASES.items()]
    held = F.array_intersect(_strings(by_rarity), words)
    lookups = F.transform(F.array(*map(_template, notices)), lambda t: F.struct(t.alias("template"), _looked_up(t, F.col("held")).alias("words")))
    spots = F.filter(F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
                     lambda spot: F.array_contains("looked_up", spot.word))
    likely = (rows.where(words.isNotNull()).withColumn("held", held).withColumn("lookups", lookups)
              .withColumn("looked_up", F.array_distinct(F.flatten("lookups.words"))).withColumn("spots", spots))
    found = likely.select(
        "doc_id", "n_words", F.flatten(F.array(*(places for places, _ in base))).alias("places"),
        F.array_compact(F.array(*(F.when(F.size(places) > 0, label) for places, label in base))).alias("base"),
        _notice_shares(words, F.col("spots"), F.col("lookups")).alias("notices"))
    extra = F.transform(F.filter("notices", lambda n: n.share >= MIN_SHARE), lambda n: n.label)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    result = found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", extra)).alias("labels"), F.array_max(F.transform("notices", lambda n: n.share)).alias("score"))
    nothing = rows.where(words.isNull()).select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_base"), *(F.lit(None).cast("long").alias(c) for c in ("first_word", "last_word")),
        F.lit("").alias("base_labels"), F.lit("").alias("labels"), F.lit(0.0).alias("score"))
    return result.union(nothing)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
