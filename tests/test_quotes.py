"""Quotes: global anchor, whole-second bounds, first tick inside the window, last write wins."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickhouse.operators import ingest as I
from tickhouse.operators import keyed as K
from tickhouse.operators import quotes as Q
from tickhouse.plans import store_reports as R

DAY = "2024-01-01T"


def _quotes(spark, lines, minutes=1):
    rows = [(seq, value) for seq, value in enumerate(lines)]
    records = spark.createDataFrame(rows, "seq bigint, value string")
    resolved = K.last_write_wins(I.project_ticks_all_copies(records))
    quotes = Q.with_change(Q.current_quote(resolved, minutes, order="seq"), keep_raw=True)
    return {r.currency: r for r in quotes.collect()}


def test_anchor_is_global(spark):
    got = _quotes(spark, [f"{DAY}10:00:00 eth 1", f"{DAY}10:05:00 btc 2"])
    assert set(got) == {"btc"}


def test_whole_second_bounds_and_first_inside(spark):
    got = _quotes(spark, [f"{DAY}09:59:59.999 btc 1", f"{DAY}10:00:00.000 btc 2", f"{DAY}10:01:00.900 btc 3"])
    assert (got["btc"].first_price, got["btc"].current_price) == (2.0, 3.0)


def test_repeated_key_resolved_before_first(spark):
    got = _quotes(spark, [f"{DAY}10:00:00 btc 1", f"{DAY}10:00:00 btc 2", f"{DAY}10:00:30 btc 4"])
    assert got["btc"].first_price == 2.0 and got["btc"].change_pct == 100.0


def test_single_tick_and_zero_first_price(spark):
    got = _quotes(spark, [f"{DAY}10:00:00 one 7", f"{DAY}10:00:00 zero 0", f"{DAY}10:00:01 zero 5"])
    assert got["one"].change_pct == 0.0 and got["one"].direction == "down"
    assert got["zero"].change_raw is None and got["zero"].direction is None


def test_late_tick_becomes_first(spark):
    got = _quotes(spark, [f"{DAY}10:00:30 btc 5", f"{DAY}10:00:10 btc 4"])
    assert (got["btc"].first_price, got["btc"].current_price) == (4.0, 5.0)


def test_injection_text_is_plain_text(spark):
    store = spark.createDataFrame([("btc_T", "btc", 1.0, f"{DAY}10:00:00")], "id string, currency string, price double, ts string")
    ticks = Q.store_ticks(store)
    assert Q.current_quote(ticks, 1, currency="x' or '1'='1").count() == 0
    assert Q.current_quote(ticks, 1, currency="btc").count() == 1


def test_equal_times_break_ties_by_id(spark):
    store = spark.createDataFrame(
        [("a_1", "a", 1.0, f"{DAY}10:00"), ("a_2", "a", 2.0, f"{DAY}10:00:00.000"), ("a_3", "a", 3.0, f"{DAY}10:00:00")],
        "id string, currency string, price double, ts string")
    row = Q.current_quote(Q.store_ticks(store), 1).collect()[0]
    assert (row.first_price, row.current_price, row.ts) == (1.0, 3.0, f"{DAY}10:00:00")


def test_quote_equals_window_functions(spark):
    """The grouped quote equals first/last analytic windows over the lookback's ticks."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for minutes in (1, 15, 60):
        quotes = {tuple(r) for r in R.current_quote(spark, base, minutes).collect()}
        window = R.lookback_filter(spark, base, minutes)
        from pyspark.sql import Window
        w = Window.partitionBy("currency").orderBy("event_time", "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        framed = window.select("currency", F.first("price").over(w).alias("f"), F.last("price").over(w).alias("l"),
                               F.last("ts").over(w).alias("t")).distinct()
        assert quotes == {tuple(r) for r in framed.collect()}


def test_silent_and_quoted_cover_every_symbol(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    quoted = {r.currency for r in R.current_quote(spark, base).collect()}
    silent = {r.currency for r in R.silent_symbols(spark, base).collect()}
    every = {r.currency for r in Q.store_ticks(R._store(spark, base)).select("currency").distinct().collect()}
    assert quoted.isdisjoint(silent) and quoted | silent == every


def test_multi_lookback_laws(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = R.quote_multi_lookback(spark, base).collect()
    by_minutes = {}
    for r in rows:
        by_minutes.setdefault(r.minutes, {})[r.currency] = r
    board = sorted(by_minutes)
    for small, large in zip(board, board[1:]):
        assert set(by_minutes[small]) <= set(by_minutes[large])
        for c, r in by_minutes[small].items():
            assert (r.current_price, r.ts) == (by_minutes[large][c].current_price, by_minutes[large][c].ts)


def test_sample_lines_resolve_and_quote(spark):
    lines = ["2022-09-23T17:38:38.667 btc 18678.5", "2022-09-23T17:38:38.668 btc 18678.35",
             "2022-09-23T17:38:38.671 btc 18677.36", "2022-09-23T17:38:38.671 btc 18677.37"]
    records = spark.createDataFrame(list(enumerate(lines)), "seq bigint, value string")
    resolved = {r.ts: r.price for r in K.last_write_wins(I.project_ticks_all_copies(records)).collect()}
    assert resolved == {"2022-09-23T17:38:38.667": 18678.5, "2022-09-23T17:38:38.668": 18678.35,
                        "2022-09-23T17:38:38.671": 18677.37}
    got = _quotes(spark, lines)["btc"]
    assert (got.first_price, got.current_price, got.ts) == (18678.5, 18677.37, "2022-09-23T17:38:38.671")
    assert got.change_pct == -0.0060 and got.direction == "down"


def test_sample_rows_survive_the_cell_round_trip(spark):
    from tickhouse.operators import cells as C
    rows = [("btc_2022-09-23T17:16:47.818", "btc", 18835.35, "2022-09-23T17:16:47.818"),
            ("btc_2022-09-23T17:16:48.789", "btc", 18837.38, "2022-09-23T17:16:48.789")]
    store = spark.createDataFrame(rows, "id string, currency string, price double, ts string")
    cells = C.export_cells(store, version=1663953498565)
    assert cells.count() == 6
    assert sorted(tuple(r) for r in C.import_cells(cells).collect()) == rows
