"""Byte-level BPE: encode texts with a vocabulary of ranked byte strings, and decode them again.

A SentencePiece BPE model is written straight from the vocabulary. Each byte becomes one character,
each byte string a piece whose score is its negative rank, and no text normalisation is left on, so the
library merges the very pairs that a byte-level tokenizer merges, lowest rank first.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from skirmish.sources.tables import read_table

#: Pre-tokens, which no merge crosses: contractions, words, numbers and signs with a space before them, and white space.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of pre-tokens and their ids that a task remembers at most; beyond that it starts afresh.
MEMORY = 16 << 20


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Byte strings and their ranks, one base64 string and one number a line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _characters(data: bytes) -> str:
    """One character for each byte: that of the same number, but for 0, which pieces cannot hold."""
    return data.decode("latin-1").replace("\0", "\u0100")


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes(out) + bytes([number])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: text or message, float, or whole number."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialized_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a SentencePiece BPE model; piece numbers follow the order of the ranks."""
    pieces = [_field(1, _field(1, _characters(token).encode()) + _field(2, float(-rank)))
              for token, rank in sorted(ranks.items(), key=lambda item: item[1])]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(ranks) + 1) + _field(40, len(ranks))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class BytePairs:
    """Encodes pre-tokens to ids, stored as the bytes of 32-bit numbers, and remembers them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialized_model(ranks))
        self.ids = np.array(sorted(ranks.values()), dtype=np.int32)
        self.known, self.held = {}, 0
        self.split = regex.compile(PRETOKEN).findall
        # A pre-token that is in the vocabulary is one token, even where merges do not lead to it.
        tokens = list(ranks)
        self.whole = {token: np.int32(ranks[token]).tobytes() for token, ids in zip(tokens, self._merged(tokens)) if len(ids) > 4}

    def _merged(self, words: list[bytes]) -> Iterator[bytes]:
        found = self.model.encode([_characters(word) for word in words], num_threads=1)
        data = self.ids[np.fromiter(chain.from_iterable(found), dtype=np.int64)].tobytes()
        ends = [0, *accumulate(4 * len(places) for places in found)]
        return (data[start:end] for start, end in pairwise(ends))

    def learn(self, words: Iterable[str]) -> None:
        new = list(words)
        data = [word.encode() for word in new]
        ids = list(self._merged(data))
        if self.whole:
            ids = [self.whole.get(word, merged) for word, merged in zip(data, ids)]
        self.known.update(zip(new, ids))
        self.held += sum(map(len, data)) + sum(map(len, ids))

    def encode(self, text: str) -> bytes:
        out = []
        for start in range(0, len(words := self.split(text)), 1 << 18):
            part = words[start:start + (1 << 18)]
            if self.held > MEMORY:
                self.known, self.held = {}, 0
            self.learn(set(part).difference(self.known))
            out.append(b"".join(map(self.known.__getitem__, part)))
        return b"".join(out)


def _list_array(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))


def encode_bytes(docs: DataFrame, ranks_file: str, column: str = "ids") -> DataFrame:
    """Add ``column``: the token ids of each row's ``text``, without special tokens.

    Null and empty texts have no ids. Repeated rows get the same ids, an empty table an empty
    result, and the other columns stay; an existing column of that name is replaced.
    """
    ranks = read_ranks(ranks_file)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(ranks)
        for batch in batches:
            yield _list_array([pairs.encode(text.as_py() or "") for text in batch])

    return docs.withColumn(column, encoded("text"))


def decode_bytes(rows: DataFrame, ranks_file: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add ``column``: the bytes that the token ids spell; null stays null, no ids give no bytes."""
    spelled = {rank: token for token, rank in read_ranks(ranks_file).items()}

    @F.arrow_udf("binary")
    def decoded(batch: pa.Array) -> pa.Array:
        return pa.array([None if row.values is None else b"".join(map(spelled.__getitem__, row.values.to_numpy().tolist()))
                         for row in batch], pa.binary())

    return rows.withColumn(column, decoded(ids))


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the bytes they decode to."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = decode_bytes(encode_bytes(docs, ranks_file), ranks_file)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
