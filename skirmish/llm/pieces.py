"""Subword pieces as a unigram model: token counts over a trie, and reproducible sampled segmentations."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from skirmish.llm.common import mixed, portions
from skirmish.sources.tables import read_table

#: Pre-tokens, which no piece crosses: a word with the spaces before it, other spaces, line ends.
PRETOKEN = re.compile(r" *[^ \n]+| +|\n")
#: Pre-tokens whose results a task remembers at most; beyond that it starts afresh.
MEMORY = 600_000
#: Edges of the lattices that a task remembers, 16 bytes each; beyond that it starts afresh.
EDGES = 4_000_000
#: Marks, above any piece id, a character that is written as several byte pieces.
SPELLED = 1 << 24


class Pieces:
    """A vocabulary: each piece's id and log probability, and the id of the piece for byte 0."""

    def __init__(self, known: dict[str, tuple[int, float]], first_byte: int, unknown: float):
        self.known, self.first_byte, self.unknown = known, first_byte, unknown
        #: Every ending of every piece, with None where it is no piece itself: shows when to stop looking back.
        self.endings: dict[str, tuple[int, float] | None] = {piece[i:]: None for piece in known for i in range(len(piece))} | known

    def ending(self, text: str, end: int) -> list[tuple[int, int, float, int]]:
        """(start, id, log probability, tokens) of every piece of ``text`` that ends at ``end``."""
        endings, found, start = self.endings, [], end - 1
        while start >= 0 and (piece := endings.get(text[start:end], SPELLED)) is not SPELLED:
            if piece:
                found.append((start, *piece, 1))
            start -= 1
        if (last := text[end - 1]) not in self.known:
            data = last.encode()
            found.append((end - 1, self.first_byte + data[0] if len(data) == 1 else SPELLED + ord(last), self.unknown * len(data), len(data)))
        return found


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte pieces.

    Merge-based models rank their pieces instead of giving probabilities; the n-th most frequent
    piece then gets a probability in proportion to 1 / n (Zipf's law). Spaces stand for themselves.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    first_byte = next(i for i in range(size) if model.is_byte(i))
    normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    total = np.log(np.sum(1 / np.arange(1, len(normal) + 1)))
    known = {model.id_to_piece(i).replace("▁", " "): (i, float(-np.log(rank) - total))
             for rank, i in enumerate(sorted(normal, key=lambda i: -model.get_score(i)), 1)}
    return Pieces(known, first_byte, float(-np.log(len(known)) - total - 10))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def trie_steps(words: Iterable[str]) -> Iterator[tuple[str, int]]:
    """Visit the trie of ``words`` depth first: (word, end) for each new node, ``end`` characters deep.

    Sorted words that share a prefix follow each other, so what was computed for its nodes still
    lies on the path from the root when the next word needs it. A word is complete at its full length.
    """
    before = ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        for end in range(shared + 1, len(word) + 1):
            yield word, end
        before = word


def count_words(words: Iterable[str], pieces: Pieces) -> dict[str, int]:
    """Tokens in the most probable segmentation of each distinct word, scored once per trie node."""
    counts, scores, tokens = {}, [0.0], [0]
    for word, end in trie_steps(words):
        del scores[end:], tokens[end:]
        best, fewest = -math.inf, 0
        for start, _, p, n in pieces.ending(word, end):
            score, count = scores[start] + p, tokens[start] + n
            if score > best or score == best and count < fewest:
                best, fewest = score, count
        scores.append(best)
        tokens.append(fewest)
        if end == len(word):
            counts[word] = fewest
    return counts


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, n_pretokens) for every row of ``docs`` (doc_id, text).

    A text's tokens are those of the most probable segmentation of each pre-token; of equally
    probable ones the shortest counts. Characters outside the vocabulary count one token per UTF-8
    byte. Null and empty texts have none, repeated rows the same counts, an empty table gives an
    empty result, and other columns are ignored.
    """
    pieces = load_pieces(model_file)

    @F.pandas_udf("struct<n_tokens: long, n_pretokens: long>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            texts, rows = batch.fillna("").tolist(), []
            for start, end in portions(texts):
                split = [PRETOKEN.findall(text) for text in texts[start:end]]
                if len(known) > MEMORY:
                    known.clear()
                known |= count_words(set().union(*split).difference(known), pieces)
                rows += [(sum(map(known.__getitem__, words)), len(words)) for words in split]
            yield pd.DataFrame(rows, columns=["n_tokens", "n_pretokens"], dtype="int64")

    return docs.select("doc_id", counted("text").alias("counts")).select("doc_id", "counts.*")


class Lattices:
    """The lattices of all words seen so far, as arrays from which many samples are drawn at once.

    Words share a trie whose nodes are the states; the root is state 0. A state's edges lead back to
    the starts of the pieces that end there, with probabilities from forward filtering. ``upto``
    holds the state's number plus the running sum of those probabilities, so that one search in a
    sorted array draws an edge for any state. The sums are whole multiples of 2 ** -24, like the random
    numbers, and thus exact for any state's number: a draw never depends on the words seen before.
    """

    def __init__(self, pieces: Pieces):
        self.pieces, self.last, self.states, self.edges = pieces, {}, 1, 1
        # Room for all edges from the start, so that growing arrays are not copied; memory is taken only as they fill.
        self.ids, self.back, self.upto = (np.empty(EDGES + EDGES // 2, dtype=kind) for kind in (np.int32, np.int32, np.float64))
        self.ids[0], self.back[0], self.upto[0] = -1, 0, 1.0

    def _store(self, *columns: list) -> None:
        """Append edges to the arrays, which grow by half if they are full, and empty the lists."""
        end = self.edges + len(columns[0])
        for name, column in zip(("ids", "back", "upto"), columns):
            if end > len(array := getattr(self, name)):
                array = np.resize(array, end + end // 2)
                setattr(self, name, array)
            array[self.edges:end] = column
            column.clear()
        self.edges = end

    def add(self, words: Iterable[str]) -> None:
        ids, back, upto, forward, path = [], [], [], [0.0], [0]
        for word, end in trie_steps(words):
            del forward[end:], path[end:]
            edges = [(start, piece, forward[start] + p) for start, piece, p, _ in self.pieces.ending(word, end)]
            top = max(edge[2] for edge in edges)
            total = sum(math.exp(edge[2] - top) for edge in edges)
            forward.append(top + math.log(total))
            path.append(self.states)
            reached = 0.0
            for start, piece, weight in edges:
                reached += math.exp(weight - top) / total
                ids.append(piece)
                back.append(path[start])
                upto.append(self.states + round(reached * (1 << 24)) / (1 << 24))
            self.states += 1
            upto[-1] = float(self.states)
            if end == len(word):
                self.last[word] = path[-1]
            if len(ids) > 100_000:
                self._store(ids, back, upto)
        self._store(ids, back, upto)

    def sample(self, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words, one after the other, and their number for each word."""
        self.add(set(words).difference(self.last))
        state = np.fromiter(map(self.last.__getitem__, words), dtype=np.int64, count=len(words))
        active, steps, length = np.arange(len(words)), [], np.zeros(len(words), dtype=np.int64)
        while len(active):
            edge = np.searchsorted(self.upto[:self.edges], state + _uniform(keys[active] + np.uint64(len(steps))), side="right")
            steps.append((active, self.ids[edge]))
            length[active] += 1
            state = self.back[edge]
            active, state = active[state > 0], state[state > 0]
        ends = np.cumsum(length)
        drawn = np.empty(int(length.sum()), dtype=np.int64)
        for step, (places, found) in enumerate(steps):
            drawn[ends[places] - 1 - step] = found
        return drawn, length


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on the keys alone."""
    return (mixed(keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) / float(1 << 24)


def _spell(ids: np.ndarray, first_byte: int) -> list[int]:
    return [piece for i in ids.tolist() for piece in ([i] if i < SPELLED else [first_byte + b for b in chr(i - SPELLED).encode()])]


def sample_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 0, column: str = "pieces") -> DataFrame:
    """Add ``column``: the piece ids of one random segmentation of each row's text.

    Segmentations are drawn from the unigram model by forward filtering and backward sampling, each
    in proportion to its probability. The draw depends on the row's key, the seed and the text only,
    so any run gives the same pieces, and repeated rows agree. Null and empty texts have no pieces.
    """
    pieces = load_pieces(model_file)

    @F.pandas_udf(ArrayType(IntegerType()))
    def sampled(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        lattices = Lattices(pieces)
        for batch, keys in batches:
            texts, keys = batch.fillna("").tolist(), mixed(keys.to_numpy(dtype=np.int64).view(np.uint64))
            for start, end in portions(texts):
                split = [PRETOKEN.findall(text) for text in texts[start:end]]
                lengths = np.array([len(words) for words in split])
                if lattices.edges > EDGES:
                    lattices = Lattices(pieces)
                first = np.repeat(np.cumsum(lengths) - lengths, lengths)
                place = (np.arange(lengths.sum()) - first).astype(np.uint64) << np.uint64(20)
                drawn, size = lattices.sample([word for words in split for word in words], np.repeat(keys[start:end], lengths) + place)
                bounds, rows = np.concatenate(([0], np.cumsum(size)))[np.concatenate(([0], np.cumsum(lengths)))], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    ids = drawn[a:b]
                    rows.append(_spell(ids, pieces.first_byte) if len(ids) and ids.max() >= SPELLED else ids.astype(np.int32))
                yield pd.Series(rows, dtype=object)

    return docs.withColumn(column, sampled("text", F.xxhash64(F.col(key), F.lit(seed))))


def decode_pieces(rows: DataFrame, model_file: str, pieces: str = "pieces", column: str = "decoded") -> DataFrame:
    """Add ``column``: the text that the piece ids spell, exactly as it was encoded; null stays null."""
    vocabulary = load_pieces(model_file)
    spelled = {i: piece.encode() for piece, (i, _) in vocabulary.known.items()}
    spelled |= {vocabulary.first_byte + byte: bytes([byte]) for byte in range(256)}
    # The bytes of each id as hexadecimal digits: a piece may hold any character, and a part of one.
    digits = F.split(F.lit(",".join(spelled.get(i, b"").hex() for i in range(max(spelled) + 1))), ",")
    return rows.withColumn(column, F.unhex(F.array_join(F.transform(pieces, lambda i: digits[i]), "")).cast("string"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(read_table(spark, data_dir, "documents"), default_model())


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of all documents, with whether they decode to the very text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = decode_pieces(sample_pieces(docs, default_model()), default_model())
    return rows.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))
