"""A hidden Markov language model over words, trained by Baum-Welch on Spark.

A text is its words in lower case (A to Z only) and one closing token. Every
state has a probability for each word; a state that has learned nothing about a
word gives it the word's overall probability, so unseen words are possible.

- Training counts which state each word, and each move between states, is
  expected to belong to. Tasks count over their own texts, and Spark adds the
  counts up. Every round counts every text that may be learned from.
- Scoring runs the forward recursion, scaled at every word, in double precision.
  It gives the exact probability of a text over all sequences of states.

Word tables grow with the corpus. They are never broadcast: texts are read in
blocks, and a hash deals the distinct words of all blocks to shelves. In each
round a block sends its counts to the shelves, which add them up and send each
block the sums of its own words.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse.llm.frames import stored
from tickhouse.session import work_path
from tickhouse.storage import remove_path

STATES = 4
# The token that closes a text. No word is empty.
END = b""
# Texts of a block hold about this many tokens together; a longer text is a block of its own.
BLOCK_TOKENS = 1 << 22
# Words are dealt to one shelf for each so many bytes of text.
SHELF_BYTES = 1 << 24
# How often training goes through all texts.
ROUNDS = 9
# Expected counts are kept in steps of this size. Most are whole numbers then, and take little space in a shuffle.
STEP = 1 / 32


def tokens(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case, and the closing token."""
    return [*text.lower().split(), END]


def first_ratios(hashes: np.ndarray, states: int) -> np.ndarray:
    """Ratios before any training: states differ by a hash of each word, so that training can tell them apart."""
    factors = np.array([pow(0x9E3779B1, k + 1, 1 << 32) for k in range(states)], np.uint32)
    return np.exp((hashes[:, None] * factors) / (1 << 30) - 2).astype(np.float32)


def first_chances(states: int) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the first state and of each move before any training: a text mostly stays in one state."""
    moves = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(moves, 0.9 if states > 1 else 1.0)
    return np.full(states, 1 / states), moves


class Columns(NamedTuple):
    """Many texts laid out by position: all first tokens, then all second ones, the longest text first."""

    codes: np.ndarray
    reach: np.ndarray  # how many texts have a token at each position
    places: np.ndarray | None = None  # where each token of the texts, one text after the other, lies in ``codes``


def by_position(texts: list[np.ndarray]) -> Columns:
    """Lay out texts, given as the codes of their tokens; none is empty."""
    sizes = np.array([len(t) for t in texts], np.int64)
    rank = np.empty(len(texts), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(texts))
    reach = len(texts) - np.cumsum(np.bincount(sizes, minlength=1))[:-1]
    position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places = (np.cumsum(reach) - reach)[position] + np.repeat(rank, sizes)
    codes = np.empty(len(places), np.int32)
    codes[places] = np.concatenate(texts)
    return Columns(codes, reach, places)


def forward(columns: Columns, ratios: np.ndarray, start: np.ndarray, moves: np.ndarray,
            of_tokens: np.ndarray | None = None, keep: np.ndarray | None = None) -> np.ndarray:
    """The scale of each token: its probability, given the text before it, over its overall probability.

    ``of_tokens`` holds the ratios of all tokens, if they are at hand; ``keep``
    receives the scaled forward states. Both have a row for each state.
    """
    scale = np.empty(len(columns.codes), ratios.dtype)
    by_state = np.ascontiguousarray(ratios.T)
    at, state = 0, None
    for many in columns.reach.tolist():
        here = slice(at, at + many)
        before = start[:, None] if state is None else moves.T @ state[:, :many]
        now = by_state.take(columns.codes[here], 1) if of_tokens is None else of_tokens[:, here]
        state = np.multiply(now, before, out=None if keep is None else keep[:, here])
        state /= state.sum(0, out=scale[here])
        at += many
    return scale


def expected(columns: Columns, ratios: np.ndarray, start: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each word, each move and each first state is expected in each state."""
    states, at = len(start), len(columns.codes)
    columns = columns._replace(codes=columns.codes.astype(np.intp))  # converted once, not at every use as an index
    of_tokens, chances = np.empty((states, at), ratios.dtype), np.empty((states, at), ratios.dtype)
    for k in range(states):
        of_tokens[k] = ratios[:, k].take(columns.codes)
    of_tokens /= forward(columns, ratios, start, moves, of_tokens, chances)
    moved = np.zeros((states, states))
    reach = columns.reach.tolist()
    back = np.ones((states, reach[-1]), ratios.dtype)
    for many, before in zip(reach[:0:-1], reach[-2::-1]):
        at -= many
        later = of_tokens[:, at:at + many]
        later *= back
        chances[:, at:at + many] *= back
        moved += chances[:, at - before:at - before + many] @ later.T
        back = np.ones((states, before), ratios.dtype)
        back[:, :many] = moves @ later
    chances[:, :reach[0]] *= back
    words = np.stack([np.bincount(columns.codes, of_state, len(ratios)) for of_state in chances], 1)
    return words, moved * moves, chances[:, :reach[0]].sum(1, dtype=np.float64)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes: all lowest bytes first, then all second ones, so that the many zeros lie together."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


# Expected counts of a block: a row for its words on each shelf (``weights``), and one for all its states and moves (``sums``).
_COUNTS = T.StructType([T.StructField("block", T.LongType()), T.StructField("shelf", T.IntegerType()),
                        T.StructField("weights", T.BinaryType()), T.StructField("sums", T.ArrayType(T.DoubleType()))])
# Words of a block on one shelf: their codes in the block, and how often the texts learned from hold them.
_WORDS = T.StructType([T.StructField("block", T.LongType()), T.StructField("shelf", T.IntegerType()),
                       T.StructField("codes", T.BinaryType()), T.StructField("learned", T.BinaryType())])


def _table(rows: list[dict], schema: T.StructType) -> pa.Table:
    from pyspark.sql.pandas.types import to_arrow_schema
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bool], list[np.ndarray], list[bytes]]]:
    """Ids, whether to learn, token codes and distinct words of the texts of each block."""
    def fresh():
        return [], [], [], defaultdict(itertools.count().__next__)  # a new word gets the next code

    ids, learns, texts, words = fresh()
    size = 0
    for batch in batches:
        for key, learn, text in zip(batch["id"], batch["learns"].to_pylist(), batch["text"]):
            found = tokens(text.as_py())
            ids.append(key.as_py())
            learns.append(learn)
            texts.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
            size += len(found)
            if size >= BLOCK_TOKENS:
                yield ids, learns, texts, list(words)
                ids, learns, texts, words = fresh()
                size = 0
    if texts:
        yield ids, learns, texts, list(words)


def _expected_rows(block: int, shelves: list[tuple[int, np.ndarray]], columns: Columns, ratios: np.ndarray,
                   start: np.ndarray, moves: np.ndarray) -> list[dict]:
    """Rows of ``_COUNTS`` for a block whose ``shelves`` hold the words of these codes."""
    words, moved, first = expected(columns, ratios.astype(np.float32), start.astype(np.float32), moves.astype(np.float32))
    words = (np.round(words / STEP) * STEP).astype(np.float32)
    return [{"block": block, "sums": np.concatenate([words.sum(0, dtype=np.float64), first, moved.ravel()]).tolist()},
            *[{"block": block, "shelf": shelf, "weights": _packed(words[codes].ravel())} for shelf, codes in shelves]]


def _read_blocks(texts: DataFrame, states: int, shelves: int) -> DataFrame:
    """``texts`` (id, learns, text) in blocks, with the expected counts of the first round.

    Next to the rows of ``_COUNTS``, a block has one row for its words on each
    shelf (``words``), one for its texts to learn from, and one for the others (``reach``).
    """
    schema = T.StructType([*_COUNTS, *[T.StructField(n, T.BinaryType()) for n in ("words", "learned", "codes", "reach")],
                           T.StructField("learns", T.BooleanType()), T.StructField("ids", T.ArrayType(texts.schema["id"].dataType))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (ids, learns, texts, words) in enumerate(_blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + n
            hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
            shelf = hashes % shelves
            order = np.argsort(shelf, kind="stable")
            parts = [(int(shelf[codes[0]]), codes) for codes in np.split(order, np.flatnonzero(np.diff(shelf[order])) + 1)]
            learned = np.zeros(len(words), np.int64)
            for learn in (True, False):
                chosen = sorted((i for i, known in enumerate(learns) if known == learn), key=lambda i: -len(texts[i]))
                if not chosen:
                    continue
                columns = by_position([texts[i] for i in chosen])
                found = [{"block": block, "learns": learn, "codes": _packed(columns.codes), "reach": _packed(columns.reach),
                          "ids": [ids[i] for i in chosen]}]
                if learn:
                    learned = np.bincount(columns.codes, minlength=len(words))
                    found += _expected_rows(block, parts, columns, first_ratios(hashes, states), *first_chances(states))
                yield from _table(found, schema).to_batches()
            yield from _table([{"block": block, "shelf": shelf, "words": b" ".join([words[c] for c in codes.tolist()]),
                                "learned": _packed(learned[codes]), "codes": _packed(np.diff(codes, prepend=0))}
                               for shelf, codes in parts], schema).to_batches()

    return texts.mapInArrow(rows, schema)


def _shelved(blocks: DataFrame) -> DataFrame:
    """``_WORDS`` with each word's place on its shelf; ``tokens`` and ``distinct`` count what a shelf has learned."""
    schema = T.StructType([*_WORDS, T.StructField("places", T.BinaryType()), T.StructField("tokens", T.LongType()),
                           T.StructField("distinct", T.LongType())])

    def number(shelf: pa.Table) -> pa.Table:
        rows, known = shelf.to_pylist(), {}
        for row in rows:
            row["places"] = np.array([known.setdefault(word, len(known)) for word in row.pop("words").split(b" ")], np.int32)
        learned = np.zeros(len(known), np.int64)
        for row in rows:
            learned[row["places"]] += _unpacked(row["learned"], np.int64)
        for row in rows:
            row.update(learned=_packed(learned[row["places"]]), places=_packed(row["places"]))
        rows[0].update(tokens=int(learned.sum()), distinct=int(np.count_nonzero(learned)))
        return _table(rows, schema)

    words = blocks.where(F.col("words").isNotNull()).select("shelf", "block", "codes", "learned", "words")
    return words.groupBy("shelf").applyInArrow(number, schema)


def _summed(words: DataFrame, counts: DataFrame, states: int) -> DataFrame:
    """``_WORDS`` with the expected counts (``weights``) of each word, summed over all blocks."""
    schema = T.StructType([*_WORDS, T.StructField("weights", T.BinaryType())])

    def add(words: pa.Table, counts: pa.Table) -> pa.Table:
        rows = words.to_pylist()
        places = {row["block"]: _unpacked(row["places"], np.int32) for row in rows}
        sums = np.zeros((1 + max(int(p.max()) for p in places.values()), states))
        for row in counts.sort_by("block").to_pylist():
            sums[places[row["block"]]] += _unpacked(row["weights"], np.float32).reshape(-1, states)
        sums = sums.astype(np.float32)
        return _table([{**row, "weights": _packed(sums[places[row["block"]]].ravel())} for row in rows], schema)

    counts = counts.where(F.col("weights").isNotNull()).select("shelf", "block", "weights")
    return words.select("shelf", "block", "codes", "learned", "places").groupBy("shelf").cogroup(counts.groupBy("shelf")).applyInArrow(add, schema)


def _of_block(words: pa.Table, states: int) -> tuple[list[tuple[int, np.ndarray]], np.ndarray, np.ndarray]:
    """The shelves of a block's words with their codes, and by code how often a word was learned and is expected in each state."""
    rows = words.to_pylist()
    shelves = [(row["shelf"], np.cumsum(_unpacked(row["codes"], np.int64))) for row in rows]
    size = sum(len(codes) for _, codes in shelves)
    learned, weights = np.empty(size, np.int64), np.empty((size, states))
    for row, (_, codes) in zip(rows, shelves):
        learned[codes] = _unpacked(row["learned"], np.int64)
        weights[codes] = _unpacked(row["weights"], np.float32).reshape(-1, states)
    return shelves, learned, weights


def state_ratios(learned: np.ndarray, weights: np.ndarray, tokens: int, of_states: np.ndarray) -> np.ndarray:
    """How much likelier each word is in each state than in all texts.

    ``learned`` counts a word and ``weights`` divides that count among the
    states; ``tokens`` and ``of_states`` are the sums of both over all words.
    Each word, and one that was never seen, counts once more, divided like all
    tokens. So the words of a state, the unseen one included, have probabilities
    that add up to 1. A state without any token knows nothing about words.
    """
    share = of_states / max(tokens, 1)
    used = share > 0
    return np.where(used, (weights + share) / (np.where(used, share, 1.0) * (learned[:, None] + 1)), 1.0)


def _chances(counts: DataFrame, states: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words expected in each state, and the first state's and the moves' probabilities.

    Each first state and move counts once more than expected, so none is 0.
    """
    sums = counts.agg(*[F.sum(F.col("sums")[i]) for i in range((states + 2) * states)]).first()
    sums = np.array([s or 0.0 for s in sums]).reshape(-1, states)
    chances = (sums[1:] + 1 / states) / (sums[1:] + 1 / states).sum(1, keepdims=True)
    return sums[0], chances[0], chances[1:]


def _next_counts(texts: DataFrame, words: DataFrame, tokens: int, of_states: np.ndarray, start: np.ndarray, moves: np.ndarray) -> DataFrame:
    """The expected counts of all texts to learn from, given those of the round before."""
    def count(texts: pa.Table, words: pa.Table) -> pa.Table:
        rows = []
        for text in texts.to_pylist():
            shelves, learned, weights = _of_block(words, len(start))
            columns = Columns(_unpacked(text["codes"], np.int32), _unpacked(text["reach"], np.int64))
            rows += _expected_rows(text["block"], shelves, columns, state_ratios(learned, weights, tokens, of_states), start, moves)
        return _table(rows, _COUNTS)

    texts = texts.where("learns").select("block", "codes", "reach")
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(count, _COUNTS)


def _scored(texts: DataFrame, words: DataFrame, tokens: int, of_states: np.ndarray, start: np.ndarray, moves: np.ndarray) -> DataFrame:
    """Each text's tokens, those known, the sum of log10(count + 1) (``alone``) and what the states add to it (``gain``)."""
    schema = T.StructType([
        T.StructField("id", texts.schema["ids"].dataType.elementType), T.StructField("learns", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("alone", T.DoubleType()), T.StructField("gain", T.DoubleType())])

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        _, learned, weights = _of_block(words, len(start))
        ratios, found = state_ratios(learned, weights, tokens, of_states), []
        for i, text in enumerate(texts.select(["learns", "codes", "reach"]).to_pylist()):
            columns = Columns(_unpacked(text["codes"], np.int32), _unpacked(text["reach"], np.int64))
            row = np.arange(len(columns.codes)) - np.repeat(np.cumsum(columns.reach) - columns.reach, columns.reach)
            ids = texts["ids"][i].values
            found.append(pa.table([ids, pa.array([text["learns"]] * len(ids)), np.bincount(row),
                                   np.bincount(row, (learned > 0)[columns.codes]).astype(np.int64), np.bincount(row, np.log10(learned + 1)[columns.codes]),
                                   np.bincount(row, np.log10(forward(columns, ratios, start, moves)))], names=schema.names))
        return pa.concat_tables(found)

    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(score, schema)


def language_scores(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text", states: int = STATES) -> DataFrame:
    """``(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score)`` of each row, from its whole text.

    The model learns from the rows where ``learns`` holds (null: it doesn't).

    - ``n_tokens``: words and the closing token; ``n_known``: those that some text
      learned from holds; ``train_tokens``: all tokens learned from.
    - ``base_score``: log10 probability if every token were drawn alone, each
      known token, and one unknown, counted once more than it occurs.
    - ``score``: log10 probability of the text in the hidden Markov model.

    A null text counts as empty and has the closing token only. Ids may be null
    or repeat; each row has its own result. If there is nothing to learn from,
    every token has probability 1.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "language-model")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}", compression="zstd")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    # Rounds shuffle as much as they read, so their shuffle files go as soon as a round is written.
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        counts = blocks = saved(_read_blocks(texts, states, 1 + size // SHELF_BYTES), "blocks")
        texts = blocks.where(F.col("reach").isNotNull()).select("block", "learns", "ids", "codes", "reach")
        words = saved(_shelved(blocks), "words")
        tokens, distinct = (n or 0 for n in words.agg(F.sum("tokens"), F.sum("distinct")).first())
        for n in range(1, ROUNDS if tokens else 1):
            counts = saved(_next_counts(texts, _summed(words, counts, states), tokens, *_chances(counts, states)), f"round-{n}")
            if n > 1:
                remove_path(spark, f"{folder}/round-{n - 1}")
        scored = stored(_scored(texts, _summed(words, counts, states), tokens, *_chances(counts, states)), "language-scores")
        remove_path(spark, folder)
    finally:
        spark.conf.set(cleanup, before)
    base = F.col("alone") - F.col("n_tokens") * math.log10(tokens + distinct + 1)
    return scored.select(F.col("id").alias(doc_id), F.col("learns").alias("learned"), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
