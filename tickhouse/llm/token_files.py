"""Token ids as flat binary files with 64-bit document offsets.

A folder holds one pair of files for each range of documents, in ascending order
of their ids:

- ``tokens-<n>.bin``: the token ids of all documents back to back, as unsigned
  little-endian integers of one width;
- ``documents-<n>.bin``: little-endian signed 64-bit pairs of document id and
  offset, where an offset counts the tokens of all documents before it, those of
  earlier files included. A last pair closes the range.

``index`` is a small table of the files. Training reads a document by mapping
its file into memory; nothing is parsed.
"""

from __future__ import annotations

import re
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickhouse.session import configure

# Memory for encoded words that a process keeps for later texts. Many words never
# come back, so words have little room until they do. An entry takes some memory
# besides its word and ids.
_FAMILIAR_BYTES = 128 << 20
_NEW_BYTES = 64 << 20
_ENTRY_BYTES = 170
# Texts with about this many characters are split into words at a time.
_GROUP_CHARS = 1 << 22
# A pair of files holds about this much text.
FILE_BYTES = 64 << 20

# Byte-level tokenizers never join tokens over some borders, which mostly show in
# two neighbouring bytes. These are the kinds of bytes, white space first.
_SPACE, _BREAK, _WIDE_SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _WIDE = range(8)
_KINDS = np.full(256, _MARK, np.uint8)
for _kind, _bytes in {_SPACE: b" ", _BREAK: b"\t\n\v\f\r", _LETTER: string.ascii_letters.encode(), _DIGIT: string.digits.encode(),
                      _APOSTROPHE: b"'", _WIDE: bytes(range(128, 256))}.items():
    _KINDS[list(_bytes)] = _kind
# White space of more than one byte.
_WIDE_SPACES = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
# Whether a border lies between a byte of one kind and a byte of the next. A space
# goes with the word after it, and an apostrophe may go with the letters after it.
_BORDERS = np.zeros((8, 8), bool)
_BORDERS[_LETTER:, :_LETTER] = _BORDERS[_BREAK, _LETTER:] = True
_BORDERS[_LETTER, [_DIGIT, _MARK, _APOSTROPHE]] = _BORDERS[_DIGIT, [_LETTER, _MARK, _APOSTROPHE]] = _BORDERS[_MARK, [_LETTER, _DIGIT]] = True
# Words that encode alike after a line break. Python counts four control characters
# as white space that the tokenizers do not.
_LINE = re.compile(r" ?[\S\x1c-\x1f]+")


def _word_borders(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Where words start in UTF-8 texts that lie back to back and end at ``ends``, and where the last word ends."""
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    for space in _WIDE_SPACES.finditer(data):
        kinds[space.start():space.end()] = _WIDE_SPACE
    borders = np.zeros(len(data) + 1, bool)
    borders[1:-1] = _BORDERS.ravel()[kinds[:-1] * 8 + kinds[1:]]
    # Of several white spaces before a word, the last stands apart; at the end of a text all stay together.
    white = kinds < _LETTER
    last = white[:-2] & (kinds[1:-1] < _WIDE_SPACE) & ~white[2:]
    last[ends[(ends > 1) & (ends < len(data))] - 2] = False
    borders[1:-2] |= last
    borders[0] = borders[ends] = True
    return np.flatnonzero(borders)


class _Words(dict[bytes, bytes]):
    """Words with their ids. All are forgotten when more would take over ``limit`` bytes."""

    def __init__(self, limit: int):
        super().__init__()
        self._limit, self._size = limit, 0

    @staticmethod
    def _bytes(words: dict[bytes, bytes]) -> int:
        return sum(map(len, words)) + sum(map(len, words.values())) + _ENTRY_BYTES * len(words)

    def take(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Remove those of ``words`` that are here, and return them."""
        taken = {w: self.pop(w) for w in words & self.keys()}
        self._size -= self._bytes(taken)
        return taken

    def keep(self, words: dict[bytes, bytes]) -> None:
        size = self._bytes(words)
        if self._size + size > self._limit:
            self.clear()
            self._size = 0
        if size <= self._limit:
            self.update(words)
            self._size += size


class WordEncoder:
    """A byte-level tokenizer file that encodes each distinct word once, as long as it has room to keep it.

    ``width`` is the number of bytes of an id. With ``plain_names``, names of
    special tokens in a text are ordinary text; otherwise they give the special
    token's id, as the library does by default.
    """

    def __init__(self, path: str, width: int = 4, plain_names: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_names
        if self._tokenizer.get_vocab_size() > 1 << 8 * width:
            raise ValueError(f"ids of {path} do not fit into {width} bytes")
        self._names = [] if plain_names else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._kind = np.dtype(f"<u{width}")
        self._line_break = self._tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self._familiar, self._new = _Words(_FAMILIAR_BYTES), _Words(_NEW_BYTES)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._kind)

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Encode new words. A line break is a token of its own, so many words are encoded as the lines of one text."""
        lines = [w for w in words if _LINE.fullmatch(w.decode())]
        learned = {w: self._ids(w.decode()).tobytes() for w in words.difference(lines)}
        width = self._kind.itemsize
        for i in range(0, len(lines), 500):
            chunk = lines[i:i + 500]
            ids = self._ids(b"\n".join(chunk).decode())
            data, start = ids.tobytes(), 0
            for word, end in zip(chunk, [*(np.flatnonzero(ids == self._line_break) * width).tolist(), len(data)]):
                learned[word] = data[start:end]
                start = end + width
        return learned

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words. Words that came up before now are familiar."""
        found = list(map(self._familiar.get, words))
        others = {w for w, ids in zip(words, found) if ids is None}
        again = self._new.take(others)
        learned = self._learn(others - again.keys())
        self._familiar.keep(again)
        self._new.keep(learned)
        others = again | learned
        return [others[w] if ids is None else ids for w, ids in zip(words, found)]

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Only its distinct words are looked up; Arrow finds them and puts their ids in place."""
        encoded = [t.encode() for t in texts]
        data, ends = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        if not data:
            return encoded
        borders = _word_borders(data, ends)
        words = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(data)]).dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        return pc.binary_join(pa.LargeListArray.from_arrays(np.searchsorted(borders, ends), ids), pa.scalar(b"", pa.large_binary())).to_pylist()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian integers."""
        special = {i for name in self._names for i, t in enumerate(texts) if name in t}
        groups = np.cumsum([len(t) for t in texts]) // _GROUP_CHARS
        encoded = []
        for _, group in groupby(range(len(texts)), groups.__getitem__):
            group = list(group)
            words = iter(self._encode_words([texts[i] for i in group if i not in special]))
            # A special token also splits the white space around it, so such a text is encoded as a whole.
            encoded += [self._ids(texts[i]).tobytes() if i in special else next(words) for i in group]
        return encoded


@cache
def _encoder(path: str, width: int, plain_names: bool) -> WordEncoder:
    """The encoder of a tokenizer file, read once in each process."""
    return WordEncoder(path, width, plain_names)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, which may be a path or a URI that Arrow knows."""
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def _place(system: fs.FileSystem, path: str, write) -> None:
    """Write a file under a name of its own and then give it its place.

    A task that runs twice, after a loss or side by side, leaves one whole file.
    """
    draft = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        write(out)
    system.move(draft, path)


def _map(system: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The integers of a file, mapped into memory where the file system can."""
    if not system.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


_WRITTEN = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                         T.StructField("tokens", T.LongType())])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, width: int = 4, doc_id: str = "doc_id",
                      text: str = "text", plain_names: bool = False) -> None:
    """Encode each whole text and write the ids to ``folder``, a new folder that all executors share.

    ``tokenizer`` is the path of a byte-level tokenizer file. ``end_id`` closes
    every document, also an empty one, and null counts as empty. ``width`` is
    the number of bytes of an id: 4, or 2 if no id is above 65,535. The name of a
    special token in a text gives its id, unless ``plain_names`` makes it ordinary
    text. Rows without an id are left out; rows that repeat an id are neighbours,
    ordered by text.
    """
    spark = configure(docs.sparkSession)
    system, path = _open_folder(folder)
    system.create_dir(path, recursive=True)

    def write_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        encoder, end = _encoder(tokenizer, width, plain_names), end_id.to_bytes(width, "little")
        part, at, rows = TaskContext.get().partitionId(), 0, []

        def write(out) -> None:
            nonlocal at
            for batch in batches:
                ids = [i + end for i in encoder.encode(batch["text"].to_pylist())]
                sizes = np.array([len(i) for i in ids], np.int64) // width
                out.write(b"".join(ids))
                rows.append(pa.record_batch([np.full(len(ids), part, np.int32), batch["doc_id"], at + np.cumsum(sizes) - sizes, sizes],
                                            names=_WRITTEN.names))
                at += int(sizes.sum())

        _place(system, f"{path}/tokens-{part:06d}.bin", write)
        yield from rows

    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    files = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES
    written = f"{folder}/written"
    (texts.repartitionByRange(files, "doc_id", "text").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write_tokens, _WRITTEN).write.parquet(written))

    # The first offset of a file is the sum of the files before it.
    rows = spark.read.schema(_WRITTEN).parquet(written)
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = rows.groupBy("part").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")).withColumn("base", before)
    index.coalesce(1).write.parquet(f"{folder}/index")
    bases = spark.read.schema(index.schema).parquet(f"{folder}/index").select("part", "base")

    def write_offsets(documents: pd.DataFrame) -> pd.DataFrame:
        system, path = _open_folder(folder)
        documents = documents.sort_values("start")
        starts = documents.base + documents.start
        pairs = np.stack([np.append(documents.doc_id, -1), np.append(starts, starts.iloc[-1] + documents.tokens.iloc[-1])], axis=1)
        part = documents.part.iloc[0]
        _place(system, f"{path}/documents-{part:06d}.bin", lambda out: out.write(pairs.astype("<i8").tobytes()))
        return pd.DataFrame({"part": [part]})

    rows.join(bases, "part").groupBy("part").applyInPandas(write_offsets, "part int").count()


def _read(spark: SparkSession, folder: str, width: int, values: T.DataType, take) -> DataFrame:
    """``(doc_id, start, n_tokens, value)`` of each document, one task for each file."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open_folder(folder)
        for part in (p for batch in batches for p in batch.part):
            tokens = _map(system, f"{path}/tokens-{part:06d}.bin", f"<u{width}")
            pairs = _map(system, f"{path}/documents-{part:06d}.bin", "<i8").reshape(-1, 2)
            ids, starts = pairs[:, 0], pairs[:, 1]
            for i in range(0, len(ids) - 1, 1000):
                to = min(i + 1000, len(ids) - 1)
                local = starts[i:to + 1] - starts[0]
                yield pd.DataFrame({"doc_id": ids[i:to], "start": starts[i:to], "n_tokens": np.diff(local),
                                    "value": [take(tokens[a:b]) for a, b in zip(local, local[1:])]})

    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("doc_id", "start", "n_tokens")] + [T.StructField("value", values)])
    parts = spark.read.parquet(f"{folder}/index").select("part")
    return parts.repartition(max(1, parts.count()), "part").mapInPandas(read, schema)


def read_token_files(spark: SparkSession, folder: str, width: int = 4) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of the documents in ``folder``, the closing id included."""
    return _read(spark, folder, width, T.ArrayType(T.LongType()), lambda x: x.astype(np.int64)).withColumnRenamed("value", "ids")


def token_checksums(spark: SparkSession, folder: str, width: int = 4) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: the checksum of each document's ids as 32-bit integers."""
    return _read(spark, folder, width, T.LongType(), lambda x: zlib.crc32(x.astype("<u4").tobytes())).withColumnRenamed("value", "ids_crc32")
