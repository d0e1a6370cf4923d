"""Cell layout of the keyed tick table: export, import, validation and key scans.

A key-value store keeps each tick as three cells of family ``price`` under
the row key ``<currency>_<ts>``: ``currency`` and
``datetime`` as UTF-8 text and ``price`` as an 8-byte big-endian double, each
with a write version. These operators convert between that long layout and
the four-column table, in bulk and without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions import binary as B

FAMILY = "price"
QUALIFIERS = ("currency", "datetime", "price")


def export_cells(rows: DataFrame, version: int = 0) -> DataFrame:
    """Up to three cells per row (id, currency, price, ts); a NULL field gives no cell."""
    cells = F.array(
        F.struct(F.lit("currency").alias("qualifier"), B.text_to_bytes("currency").alias("value")),
        F.struct(F.lit("datetime").alias("qualifier"), B.text_to_bytes("ts").alias("value")),
        F.struct(F.lit("price").alias("qualifier"), B.double_to_bytes("price").alias("value")),
    )
    exploded = rows.select(F.col("id").alias("row_key"), F.explode(cells).alias("cell"))
    return exploded.where(F.col("cell.value").isNotNull()).select(
        "row_key", F.lit(FAMILY).alias("family"), F.col("cell.qualifier").alias("qualifier"),
        F.lit(version).cast("bigint").alias("version"), F.col("cell.value").alias("value"))


def _newest(qualifier: str):
    cell = F.when(F.col("qualifier") == qualifier, F.struct("version", "value"))
    return F.max(cell).alias(qualifier)


def newest_cells(cells: DataFrame) -> DataFrame:
    """Per row key of family ``price``: the newest (version, value) of each qualifier."""
    price_cells = cells.where((F.col("family") == FAMILY) & F.col("qualifier").isin(*QUALIFIERS))
    return price_cells.groupBy("row_key").agg(*[_newest(q) for q in QUALIFIERS])


def import_cells(cells: DataFrame) -> DataFrame:
    """Typed rows (id, currency, price, ts) from the newest version of each cell."""
    newest = newest_cells(cells)
    return newest.select(
        F.col("row_key").alias("id"),
        B.bytes_to_text("currency.value").alias("currency"),
        B.bytes_to_double("price.value").alias("price"),
        B.bytes_to_text("datetime.value").alias("ts"))


def validate_cells(cells: DataFrame) -> DataFrame:
    """(row_key, issue) for every problem of a row key in family ``price``.

    Issues: missing_currency, missing_datetime, missing_price, bad_price_bytes
    (newest price not 8 bytes), old_versions (a qualifier with more than one
    version) and key_mismatch (row key differs from currency + '_' + datetime,
    or one of them is no valid UTF-8).
    """
    price_cells = cells.where(F.col("family") == FAMILY)
    versions = price_cells.groupBy("row_key", "qualifier").agg(F.count_distinct("version").alias("n"))
    multi = versions.groupBy("row_key").agg(F.max("n").alias("max_versions"))
    # A key whose cells all have other qualifiers lacks all three.
    newest = multi.join(newest_cells(price_cells), "row_key", "left")
    currency = B.bytes_to_text("currency.value")
    datetime = B.bytes_to_text("datetime.value")
    issues = F.array(
        F.when(F.col("currency").isNull(), F.lit("missing_currency")),
        F.when(F.col("datetime").isNull(), F.lit("missing_datetime")),
        F.when(F.col("price").isNull(), F.lit("missing_price")),
        F.when(F.col("price").isNotNull() & (F.octet_length("price.value") != 8), F.lit("bad_price_bytes")),
        F.when(F.col("max_versions") > 1, F.lit("old_versions")),
        F.when(F.col("currency").isNotNull() & F.col("datetime").isNotNull()
               & ~F.col("row_key").eqNullSafe(F.concat(currency, F.lit("_"), datetime)), F.lit("key_mismatch")),
    )
    listed = newest.select("row_key", F.explode(issues).alias("issue"))
    return listed.where(F.col("issue").isNotNull())


def first_keys(cells: DataFrame, n: int, rows_per_pass: int | None = None) -> list[str]:
    """The n smallest distinct row keys (UTF-8 byte order), without a shuffle of all keys.

    Each pass takes the m smallest row keys after the last key found (a
    per-partition top-m and a merge of at most m rows per partition), so the
    driver never receives more than m keys at once, even when one row key has
    a huge number of cells. Every pass finds at least one new key; usually one
    pass finds all n. The result is exact.
    """
    if n <= 0:
        return []
    keys = cells.select("row_key").where(F.col("row_key").isNotNull())
    m = rows_per_pass or max(8 * n, 64)
    found: list[str] = []
    while len(found) < n:
        remaining = keys if not found else keys.where(F.col("row_key") > F.lit(found[-1]))
        smallest = [r[0] for r in remaining.orderBy("row_key").limit(m).collect()]
        for key in smallest:
            if not found or key != found[-1]:
                found.append(key)
        if len(smallest) < m:
            break
    return found[:n]


def key_scan(cells: DataFrame, n: int = 10) -> DataFrame:
    """All cells of the first n row keys in key order, as a scan with a row limit returns them."""
    spark = cells.sparkSession
    wanted = spark.createDataFrame([(k,) for k in first_keys(cells, n)], "row_key string")
    # At most n keys: the broadcast is bounded by the parameter.
    return cells.join(F.broadcast(wanted), "row_key", "left_semi")
