"""Near-duplicate texts by order-preserving minimum hashing.

A text is the sequence of its five-word shingles, each labelled with its
occurrence number, so that no label repeats. For each of several hash functions
the sketch keeps the labels with the smallest hashes *in text order*: two texts
agree on a sketch only if they share those shingles and their order, which
follows edit similarity and not just the set of words. Candidates are verified
by a banded alignment of the two label sequences:

    similarity = aligned / (shingles of both - aligned)

One minus this similarity is a metric. That lets a bucket of texts with equal
sketches be compared with one of its texts only, the hub: texts alike to it form
a star, and the triangle inequality shows which other pairs could still be
similar. Thousands of copies therefore cost one comparison each.

Pairs that a star leaves open are compared only if they share a rare shingle: of
two similar texts so many shingles agree that, with both in one common order,
the first few of each must meet. Rarest first, a large family of texts that are
alike, but not alike enough, has its own shingles there and meets nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse.llm.components import connected_components
from tickhouse.llm.frames import numbered, stored
from tickhouse.operators.joins import lookup_join

SHINGLE = 5
SIMILARITY = 0.8
# (smallest and largest text in shingles, sketches, minima kept in each). The
# ranges overlap by more than the sizes of two similar texts can differ.
SKETCHES = ((1, 40, 16, 2), (32, None, 32, 7))
# Hash values held at once for one text.
_CELLS = 4_000_000
# Counters that shingles are hashed to, to tell rare ones from common ones.
# Shingles may share one: that costs comparisons, never a link.
COUNTERS = 1 << 20

_SKETCH = T.StructType([T.StructField("text_key", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))])
_WORD = re.compile(r"\w+")
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _labels(words: list[str]) -> np.ndarray:
    """The labelled shingles of a text as 64-bit hashes, in text order."""
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    count = len(words) - width + 1
    shingles = np.zeros(count, np.uint64)
    for i in range(width):
        shingles += hashes[i:i + count] * _MULTIPLIERS[i]
    shingles = _mix(shingles + np.uint64(width))
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if not new.all():
        starts = np.maximum.accumulate(np.where(new, np.arange(count), 0))
        occurrence = np.empty(count, np.uint64)
        occurrence[order] = (np.arange(count) - starts).astype(np.uint64)
        shingles = np.where(occurrence > 0, _mix(shingles + occurrence * _MULTIPLIERS[5]), shingles)
    return shingles


def _sketch(labels: np.ndarray, functions: int, minima: int, salt: int) -> np.ndarray:
    """One hash per function of its smallest labels in text order."""
    keys = []
    step = max(1, _CELLS // len(labels))
    minima = min(minima, len(labels))
    for start in range(0, functions, step):
        seeds = _MULTIPLIERS[100 + salt + start:100 + salt + min(functions, start + step), None]
        hashed = (labels ^ (seeds >> np.uint64(1))) * seeds
        hashed ^= hashed >> np.uint64(32)
        if minima < len(labels):
            places = np.sort(np.argpartition(hashed, minima - 1, axis=1)[:, :minima], axis=1)
        else:
            places = np.broadcast_to(np.arange(len(labels)), (len(seeds), len(labels)))
        keys.append(_mix((labels[places] * _MULTIPLIERS[10:10 + minima]).sum(axis=1, dtype=np.uint64) + seeds[:, 0]))
    return np.concatenate(keys).view(np.int64)


@F.pandas_udf(_SKETCH)
def _sketches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            words = _WORD.findall(text.lower()) if text else []
            if not words:
                rows.append((None, []))
                continue
            labels = _labels(words)
            keys = [_sketch(labels, functions, minima, 1000 * i)
                    for i, (least, most, functions, minima) in enumerate(SKETCHES)
                    if len(labels) >= least and (most is None or len(labels) <= most)]
            rows.append((xxhash.xxh3_128_digest(" ".join(words)), np.concatenate(keys)))
        yield pd.DataFrame(rows, columns=["text_key", "keys"])


def _aligned(a: np.ndarray, b: np.ndarray, band: float) -> int:
    """Length of the longest common subsequence within ``band`` of the diagonal.

    No label repeats within a text, so it is the longest increasing run of the
    places in ``b`` of the labels of ``a``.
    """
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    places = order[at]
    places = places[(b[places] == a) & (np.abs(places - np.arange(len(a))) <= band)]
    if len(places) < 2 or (np.diff(places) > 0).all():
        return len(places)
    tails = np.empty(len(places), np.int64)
    size = 0
    for place in places:
        i = size if size == 0 or place > tails[size - 1] else int(np.searchsorted(tails[:size], place))
        tails[i] = place
        size = max(size, i + 1)
    return size


def similarity(a: str | None, b: str | None) -> float:
    """Aligned share of the shingles of two texts; below 0.6 it may be understated."""
    return _similarity(*(_labels(w) if (w := _WORD.findall((t or "").lower())) else None for t in (a, b)))


def _similarity(a: np.ndarray | None, b: np.ndarray | None) -> float:
    if a is None or b is None:
        return 0.0
    total = len(a) + len(b)
    # At a similarity of 1 - 2 * (1 - SIMILARITY) or more, no more labels than this are unmatched.
    far = 2 * (1 - SIMILARITY)
    aligned = _aligned(a, b, total * far / (2 - far))
    return aligned / (total - aligned)


@F.pandas_udf(T.DoubleType())
def _pair_similarity(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    last, labels = None, None
    for left, right in pairs:
        found = []
        for a, b in zip(left, right):
            if a != last:
                last, labels = a, _labels(_WORD.findall(a.lower()))
            found.append(_similarity(labels, _labels(_WORD.findall(b.lower()))))
        yield pd.Series(found, dtype="float64")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of (hub, other) with their similarity, stored."""
    hubs = texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text"))
    others = texts.select(F.col("id").alias("other"), F.col("text").alias("other_text"))
    return stored(pairs.join(others, "other").join(hubs, "hub")
                  .select("hub", "other", _pair_similarity("hub_text", "other_text").alias("similarity")), "verified")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in ``texts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _labels(_WORD.findall(text.lower())) % np.uint64(COUNTERS), 1)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots, "n": counts[slots]})

    found = (texts.select("text").mapInPandas(count, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with a row for each shingle by which a similar text can be found.

    With the shingles of two texts in one common order, rarest first, a pair of
    similarity 0.8 or more shares one whose ``place`` in either text leaves at
    least as many shingles, itself included, as such a pair has in common.
    Shingles that occur once find nothing and are left out.
    """
    counts = _shingle_counts(texts)

    @F.pandas_udf("struct<size: int, places: array<int>, shingles: array<long>>")
    def rare(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            labels = _labels(_WORD.findall(text.lower()))
            often = counts[labels % np.uint64(COUNTERS)]
            first = np.lexsort((labels, often))[:len(labels) - int(np.ceil(SIMILARITY * len(labels) - 1e-6)) + 1]
            places = np.flatnonzero(often[first] > 1)
            rows.append((len(labels), places, labels[first[places]].view(np.int64)))
        return pd.DataFrame(rows, columns=["size", "places", "shingles"])

    return (texts.withColumn("rare", rare("text")).drop("text")
            .select("*", "rare.size", F.explode(F.arrays_zip("rare.places", "rare.shingles")).alias("s"))
            .select("*", F.col("s.places").alias("place"), F.col("s.shingles").alias("shingle")).drop("rare", "s"))


def _pairs_left_open(texts: DataFrame) -> DataFrame:
    """Pairs ``(hub, other)`` of ``texts`` that may be similar, where one is apart and their components differ."""
    rare = stored(_rare_shingles(texts), "rare-shingles")
    a, b = rare.where("apart").alias("a"), rare.alias("b")
    common = (F.col("a.size") + F.col("b.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return (a.join(b, F.expr("a.shingle = b.shingle AND a.component != b.component AND (a.id < b.id OR NOT b.apart)")
                   & (F.col("a.size") - F.col("a.place") >= common) & (F.col("b.size") - F.col("b.place") >= common))
            .select(F.least("a.id", "b.id").alias("hub"), F.greatest("a.id", "b.id").alias("other")).distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, group_id, kept)``: one row per document.

    ``group_id`` is the smallest id that can be reached over links between
    texts of similarity 0.8 or more, and ``kept`` marks the document with that
    id. Case and punctuation don't count. A text that is null or has no word is
    alike to nothing. A row without an id stands alone and is kept. Rows that
    repeat an id give one row. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketched = stored(rows.select("id", _sketches("text").alias("s")).select("id", "s.*"), "sketches")
    # Exact copies meet here; from now on the copy with the smallest id stands for them.
    distinct = stored(sketched.where("text_key IS NOT NULL AND id IS NOT NULL").groupBy("text_key")
                      .agg(F.min("id").alias("first"), F.any_value("keys").alias("keys")), "distinct-texts")
    placed = distinct.select(F.col("first").alias("other"), F.explode("keys").alias("key"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(placed.join(sizes, "key"), "buckets")
    # The text that copies were made from agrees with more of them than they do
    # with each other, so the text that meets most others is a bucket's hub.
    ranked = shared.join(shared.groupBy("other").agg(F.sum("n").alias("met")), "other")
    hubs = ranked.groupBy("key").agg(F.max_by("other", F.struct("met", -F.col("other"))).alias("hub"))
    members = stored(shared.select("key", "other").join(hubs, "key").where("other != hub"), "stars")

    involved = members.select("other").union(members.select("hub")).distinct().withColumnRenamed("other", "id")
    texts = stored(lookup_join(rows.where("text IS NOT NULL"), involved, "id"), "candidate-texts")
    stars = _verified(members.select("hub", "other").distinct(), texts)

    # A star leaves open how the texts unlike its hub relate to each other and to
    # the rest of the bucket. Those that other stars have connected need no
    # further comparison.
    alike = F.col("similarity") >= SIMILARITY
    joined = stored(connected_components(stars.where(alike), "hub", "other"), "star-groups")
    buckets = members.join(stars, ["hub", "other"])
    apart = buckets.where(~alike)
    left_open = (buckets.join(apart.select("key").distinct(), "key", "left_semi")
                 .groupBy(F.col("other").alias("id")).agg(F.bool_or(~alike).alias("apart"))
                 .join(joined.withColumnRenamed("node", "id"), "id", "left")
                 .withColumn("component", F.coalesce("component", "id")))
    across = _pairs_left_open(texts.join(left_open, "id"))
    links = stars.unionByName(_verified(across, texts)).where(alike)

    copies = sketched.join(distinct.select("text_key", "first"), "text_key").select("id", "first")
    groups = connected_components(links.select("hub", "other").union(copies), "hub", "other")
    return (rows.select("id").distinct().join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(doc_id), F.coalesce("component", "id").alias("group_id"))
            .withColumn("kept", F.coalesce(F.col(doc_id) == F.col("group_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Each row counts as a document, whatever its id. The smallest id of a group
    stays; rows without an id come last. Rows whose text has no word stay.
    """
    rows = numbered(docs)
    first = F.min(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "_row")).alias("first")
    kept = (near_duplicate_groups(rows, "_row", text).join(rows.select("_row", doc_id), "_row")
            .groupBy("group_id").agg(first).select("first._row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")
