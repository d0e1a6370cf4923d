"""SentencePiece encoding by a Viterbi pass that common prefixes share.

White space becomes a mark, and no piece reaches from one marked word into the
next, so words are encoded on their own and each distinct word once. Sorted
words form a trie: going from one to the next keeps the forward states of their
common prefix and continues from there, which is a depth-first traversal.

A forward state is the best way to encode a prefix. For a unigram model that is
the highest sum of scores. For a merge (BPE) model it is the encoding of the
prefix itself: a piece may follow another only if merging the two texts together
would leave exactly those two pieces, and one piece at most does at each place.
"""

from __future__ import annotations

import itertools
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Memory for encoded words that a process keeps for later texts, and what a word takes besides its characters and ids.
_KNOWN_BYTES = 96 << 20
_WORD_BYTES = 200
# Pairs of pieces whose fit is kept.
_PAIRS = 1_000_000


class PieceModel:
    """The pieces of a SentencePiece model file, and encoding and decoding with them."""

    def __init__(self, path: str):
        model = self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in size]
        self.bytes = {i: int(self.names[i][3:-1], 16) for i in size if model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.control = {i for i in size if model.is_control(i)}
        self.unknown = model.unk_id()
        self.ids = {self.names[i]: i for i in size if i not in self.bytes and i not in self.control and i != self.unknown
                    and not model.is_unused(i)}
        self.scores = [model.get_score(i) for i in size]
        # Every ending of a piece: a longer ending than these is worth no look.
        self._endings = {name[i:] for name in self.ids for i in range(len(name))}
        # Merge models score a piece by the rank of its merge, unigram models by its log probability.
        self.merges = all(s == int(s) for s in self.scores)
        self.worst = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.whole_texts = any(MARK in name.lstrip(MARK) for name in self.ids)
        self._fits: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        # What each piece decodes to.
        self._decoded = np.array([b"" if i in self.control else bytes([self.bytes[i]]) if i in self.bytes else self.names[i].encode()
                                  for i in size], object)

    def _merged(self, text: str) -> list[str]:
        """Merge the best pair of neighbours, the leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            found = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in self.ids]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fit(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may follow the piece ``last``."""
        return (piece in self.ids or len(piece) == 1) and self._merged(last + piece) == [p for p in (last, piece) if p]

    def _last_merged(self, word: str, end: int, lasts: list[str]) -> str:
        """The last piece of ``word[:end]``: the only one that may follow the last piece before it."""
        fits = self._fits
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            pair = lasts[start], piece
            found = fits.get(pair)
            if found is None:
                found = fits[pair] = self._fit(*pair)
            if found:
                return piece
        raise ValueError(f"no piece can end {word[:end]!r}")

    def _last_scored(self, word: str, end: int, lasts: list[str], scores: list[float]) -> str:
        """The last piece of the best way to encode ``word[:end]``, whose score is added to ``scores``."""
        best, last = None, ""
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if piece in self.ids or end - start == 1:
                score = scores[start] + (self.scores[self.ids[piece]] if piece in self.ids else self.worst)
                if best is None or score >= best:  # of equal ones, the longest last piece
                    best, last = score, piece
            elif piece not in self._endings:
                break
        scores.append(best)
        return last

    def _piece_ids(self, pieces: list[str]) -> Iterator[int]:
        unknown = False
        for piece in pieces:
            if piece in self.ids:
                yield self.ids[piece]
            elif self.byte_ids:
                yield from (self.byte_ids[b] for b in piece.encode("utf-8", "replace"))
            elif not unknown:  # a run of unknown characters is one unknown piece
                yield self.unknown
            unknown = piece not in self.ids

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        if len(self._fits) > _PAIRS:
            self._fits.clear()
        encoded = {}
        # The last piece of each prefix of the word, and the score of its best encoding.
        before, lasts, scores = "", [""], [0.0]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1:], scores[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                lasts.append(self._last_merged(word, end, lasts) if self.merges else self._last_scored(word, end, lasts, scores))
            pieces, end = [], len(word)
            while end:
                pieces.append(lasts[end])
                end -= len(lasts[end])
            pieces.reverse()
            try:
                found = [self.ids[p] for p in pieces]
            except KeyError:
                found = self._piece_ids(pieces)
            encoded[word] = array("i", found).tobytes()
            before = word
        return encoded

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null and empty texts."""
        marked = [self._model.normalize(t) if t else "" for t in texts]
        split = [[t] if self.whole_texts else _WORD.findall(t) for t in marked]
        words = set().union(*split)
        if self._known_bytes > _KNOWN_BYTES:
            self._known.clear()
            self._known_bytes = 0
        new = self.encode_words(words - self._known.keys())
        self._known.update(new)
        self._known_bytes += sum(map(len, new)) + sum(map(len, new.values())) + _WORD_BYTES * len(new)
        return [np.frombuffer(b"".join(map(self._known.__getitem__, s)), np.int32) for s in split]

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of ``ids``, without the mark that encoding puts in front."""
        if ids is None:
            return ""
        text = b"".join(self._decoded[ids].tolist()).decode("utf-8", "replace")
        return text.replace(MARK, " ").removeprefix(" ")


@cache
def piece_model(path: str) -> PieceModel:
    """The model of ``path``, read once in each process."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text.

    ``model`` is the path of a SentencePiece model that every executor can read.
    Null and empty texts have no ids. Characters that no piece covers become
    bytes if the model has them, and the unknown piece otherwise.
    """
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(piece_model(model).encode(texts.tolist()), dtype=object)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_pieces(docs: DataFrame, model: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of ids; null ids give an empty text.

    The text is what was encoded, after the model's own normalisation; a mark
    character in it comes back as a space.
    """
    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield pd.Series([piece_model(model).decode(x) for x in lists], dtype=object)

    return docs.withColumn(text, decode(F.col(ids)))


def encode_and_restore(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids", restored: str = "restored") -> DataFrame:
    """``docs`` with the piece ids of each whole text, and whether decoding them gives the text back.

    Both happen in one step, so that each task loads the model once and ids
    travel once. ``restored`` is false where the model's normalisation changed
    the text; a mark character counts as the space that it comes back as.
    """
    fields = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])

    @F.arrow_udf(fields)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        for batch in batches:
            texts = batch.to_pylist()
            found = pieces.encode(texts)
            same = [pieces.decode(i) == (t or "").replace(MARK, " ") for i, t in zip(found, texts)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found) if found else np.empty(0, np.int32), pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "restored"])

    encoded = docs.withColumn("_encoded", encode(F.col(text)))
    return encoded.withColumn(ids, F.col("_encoded.ids")).withColumn(restored, F.col("_encoded.restored")).drop("_encoded")
