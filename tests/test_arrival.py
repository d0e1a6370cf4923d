"""The segmented running maximum equals a brute-force scan in arrival order."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickhouse.operators.arrival import even_width, prior_max, with_neighbours, with_position
from tickhouse.operators.as_of import known_max

BASE = dt.datetime(2025, 3, 4)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["btc", "btc", "btc", "eth", "BTC", ""]), st.integers(0, 500)),
    min_size=1, max_size=60)


def _brute(rows):
    out = {}
    for seq, (currency, t) in enumerate(rows):
        earlier = [u for s, (c, u) in enumerate(rows) if s < seq and c == currency]
        out[seq] = BASE + dt.timedelta(seconds=max(earlier)) if earlier else None
    return out


@settings(max_examples=20, deadline=None)
@given(rows_strategy, st.sampled_from([1, 30, 4096]))
def test_prior_max_matches_brute_force(spark, rows, width):
    frame = spark.createDataFrame(
        [(seq * 7 + 100, c, BASE + dt.timedelta(seconds=t)) for seq, (c, t) in enumerate(rows)],
        "seq bigint, currency string, event_time timestamp")
    got = {(r.seq - 100) // 7: r.prior_max for r in prior_max(frame, width=width).collect()}
    assert got == _brute(rows)


@settings(max_examples=10, deadline=None)
@given(rows_strategy, st.sampled_from([1, 60, 3600]))
def test_neighbours_lie_beyond_the_ends_of_a_stretch(spark, rows, seconds):
    prices = {(c, t): float(i) for i, (c, t) in enumerate(rows)}
    frame = spark.createDataFrame([(c, BASE + dt.timedelta(seconds=t), p) for (c, t), p in prices.items()], "currency string, event_time timestamp, price double")
    got = {r.price: (r.previous, r.following) for r in with_neighbours(frame, seconds=seconds).collect()}
    for (currency, t), price in prices.items():
        earlier = [u for c, u in prices if c == currency and u < t]
        later = [u for c, u in prices if c == currency and u > t]
        assert got[price] == (prices[currency, max(earlier)] if earlier else None, prices[currency, min(later)] if later else None)


@settings(max_examples=10, deadline=None)
@given(rows_strategy, st.sampled_from([1, 100, 4096]))
def test_positions_count_rows_before(spark, rows, width):
    frame = spark.createDataFrame([(seq * 7 - 100, c or None) for seq, (c, _) in enumerate(rows)], "seq bigint, part string")
    got = {r.seq: r.offset for r in with_position(frame, "part", width=width).collect()}
    assert got == {seq * 7 - 100: sum((c or None) == (d or None) for d, _ in rows[:seq]) for seq, (c, _) in enumerate(rows)}


def test_ranges_of_a_brokers_numbers_hold_many_rows(spark):
    rows = spark.range(10_000).select((F.col("id") * 65536 + F.col("id") % 6).alias("seq"))
    width = even_width(rows, most=1000)
    assert 9 <= rows.select(F.floor(F.col("seq") / width)).distinct().count() <= 12
    assert even_width(rows.limit(0)) > 0


@settings(max_examples=10, deadline=None)
@given(rows_strategy, st.lists(st.tuples(st.sampled_from(["btc", "eth", "x"]), st.integers(-10, 600)), min_size=1, max_size=20))
def test_what_was_known_at_a_time(spark, rows, asked):
    ticks = spark.createDataFrame([(c, i, BASE + dt.timedelta(seconds=t)) for i, (c, t) in enumerate(rows)], "currency string, price long, record_ts timestamp")
    requests = spark.createDataFrame([(i, c, BASE + dt.timedelta(seconds=t)) for i, (c, t) in enumerate(asked)], "id int, currency string, requested_at timestamp")
    for by in ((), ("currency",)):
        got = {r.id: r.best for r in known_max(requests, ticks, F.col("price"), "best", by).collect()}
        assert got == {i: max((p for p, (d, u) in enumerate(rows) if u <= t and (not by or c == d)), default=None) for i, (c, t) in enumerate(asked)}
