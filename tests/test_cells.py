"""Cell codec: 8-byte big-endian doubles and UTF-8 text, export/import round trips."""

from __future__ import annotations

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickhouse.functions import binary as B
from tickhouse.operators import cells as C

EDGE = [0.0, -0.0, 1.0, -1.0, 18835.35, 0.00004521, 5e-324, 2.2250738585072014e-308,
        1.7976931348623157e308, -1.7976931348623157e308, 123456789.123, 1e-300]


def _encode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    return [bytes(r[0]) for r in df.select(B.double_to_bytes("p")).collect()]


def test_encode_matches_ieee_bytes(spark):
    assert _encode(spark, EDGE) == [struct.pack(">d", v) for v in EDGE]


def test_sample_cell_decodes(spark):
    # A stored price cell: 40D264D666666666 is 18835.35.
    df = spark.createDataFrame([(bytes.fromhex("40D264D666666666"),)], "b binary")
    assert df.select(B.bytes_to_double("b")).collect()[0][0] == 18835.35
    assert _encode(spark, [18835.35]) == [bytes.fromhex("40D264D666666666")]


def test_decode_rejects_wrong_length_nan_and_infinity(spark):
    values = [struct.pack(">d", 18835.35), bytes.fromhex("40D264D6"), b"18835.3", struct.pack(">d", math.nan),
              struct.pack(">d", math.inf), struct.pack(">d", -math.inf), b"", struct.pack(">d", 5e-324)]
    df = spark.createDataFrame([(v,) for v in values], "b binary")
    got = [r[0] for r in df.select(B.bytes_to_double("b")).collect()]
    assert got == [18835.35, None, None, None, None, None, None, 5e-324]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_round_trip_any_finite_double(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    back = [r[0] for r in df.select(B.bytes_to_double(B.double_to_bytes("p"))).collect()]
    assert [struct.pack(">d", v) for v in back] == [struct.pack(">d", v) for v in values]


def _store(spark):
    rows = [("btc_2022-09-23T17:16:47.818", "btc", 18835.35, "2022-09-23T17:16:47.818"),
            ("eth_T", "eth", math.nan, "T"), ("x_1", None, 0.0, None), ("gone", None, None, None),
            ("BTC_2025-03-04T10:00", "BTC", -2.5, "2025-03-04T10:00")]
    return spark.createDataFrame(rows, "id string, currency string, price double, ts string")


def test_export_then_import_gives_the_rows_back(spark):
    store = _store(spark)
    cells = C.export_cells(store, version=7)
    assert cells.where(F.col("row_key") == "gone").count() == 0
    back = {r.id: (r.currency, r.price, r.ts) for r in C.import_cells(cells).collect()}
    assert back == {
        "btc_2022-09-23T17:16:47.818": ("btc", 18835.35, "2022-09-23T17:16:47.818"),
        "eth_T": ("eth", None, "T"),
        "x_1": (None, 0.0, None),
        "BTC_2025-03-04T10:00": ("BTC", -2.5, "2025-03-04T10:00"),
    }


def test_import_takes_newest_version_and_ignores_other_families(spark):
    rows = [("k_1", "price", "price", 1, struct.pack(">d", 1.0)), ("k_1", "price", "price", 2, struct.pack(">d", 2.0)),
            ("k_1", "meta", "source", 9, b"feed"), ("k_1", "price", "currency", 1, b"k"),
            ("m_2", "meta", "source", 1, b"x")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version bigint, value binary")
    got = [tuple(r) for r in C.import_cells(cells).collect()]
    assert got == [("k_1", "k", 2.0, None)]
    issues = {tuple(r) for r in C.validate_cells(cells).collect()}
    assert issues == {("k_1", "missing_datetime"), ("k_1", "old_versions")}


def test_first_keys_with_a_hot_key(spark):
    rows = [("a", "price", "price", v, b"v") for v in range(50)] + [("b", "price", "price", 1, b"v"), ("c", "price", "price", 1, b"v")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version bigint, value binary")
    assert C.first_keys(cells, 3, rows_per_pass=4) == ["a", "b", "c"]


def test_key_scan_counts_keys_not_cells(spark):
    rows = [(f"{k}_{i}", "price", q, 1, b"v") for k in ("b", "a", "C", "c") for i in range(3)
            for q in ("currency", "datetime", "price")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version bigint, value binary")
    assert C.first_keys(cells, 4, rows_per_pass=2) == ["C_0", "C_1", "C_2", "a_0"]
    assert C.first_keys(cells, 100) == sorted({r[0] for r in rows}, key=lambda k: k.encode("utf-8"))
    scanned = C.key_scan(cells, 2)
    assert scanned.count() == 6 and {r[0] for r in scanned.select("row_key").collect()} == {"C_0", "C_1"}
