"""Byte-level BPE against the tokenizer library that the vocabulary was made for."""

import os
import random

import pytest
import tiktoken

from skirmish.llm.bytepairs import PRETOKEN, BytePairs, decode_bytes, encode_bytes, read_ranks


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks_file):
    return tiktoken.Encoding("plain", pat_str=PRETOKEN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n  \t x", "It's  we'll  DON'T 12345 67٣", "<|endoftext|> <unk> <s>", "\u0000\u0001▁  　a",
             "naïve 你好 \U0001f600\U0001f468‍\U0001f469", "é" * 50, "a" * 70_000, "=" * 5_000, "word " * 60_000]
    alphabet = [chr(c) for c in [*range(128), 0xDF, 0xE9, 0x3B1, 0x416, 0x5D0, 0x4E2D, 0x1F680]]
    return texts + ["".join(rng.choices(alphabet, k=rng.randint(1, 400))) for _ in range(300)]


def test_ids_match_the_library_and_decode_to_the_text(spark, ranks_file, plain):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([*texts, texts[4]])], "doc_id int, text string, decoded_ int")
    rows = decode_bytes(encode_bytes(docs, ranks_file), ranks_file).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
        assert row.decoded_ == row.doc_id


def test_every_token_of_the_vocabulary_is_one_token(ranks_file):
    ranks = read_ranks(ranks_file)
    pairs = BytePairs(ranks)
    words = [word for word in (token.decode(errors="ignore") for token in ranks) if word.encode() in ranks]
    pairs.learn(words)
    assert all(len(pairs.known[word]) == 4 for word in words)


def test_empty_table_and_null_ids(spark, ranks_file):
    assert encode_bytes(spark.createDataFrame([], "text string"), ranks_file).collect() == []
    rows = spark.createDataFrame([(None,), ([],), ([64, 65],)], "ids array<int>")
    decoded = [row.decoded for row in decode_bytes(rows, ranks_file).collect()]
    assert decoded[0] is None and [bytes(d) for d in decoded[1:]] == [b"", b"ab"]
