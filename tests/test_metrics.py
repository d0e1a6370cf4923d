"""Quote metrics: change, rounding with halves up, direction and age labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickhouse.functions import metrics as M


def _eval(spark, expr, values, ddl="x double"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_change_and_zero_first_price(spark):
    df = spark.createDataFrame([(3200.0, 3199.0), (0.0, 5.0), (2.0, 4.0), (100000.0, 100000.01), (5.0, 5.0)],
                               "f double, c double")
    rows = df.select(M.change_raw("f", "c").alias("raw")).select(
        "raw", M.round_half_up("raw").alias("pct"), M.direction("raw").alias("dir")).collect()
    assert rows[0].pct == -0.0312 and rows[0].dir == "down"
    assert rows[1].raw is None and rows[1].pct is None and rows[1].dir is None
    assert rows[2].pct == 100.0 and rows[2].dir == "up"
    assert rows[3].pct == 0.0 and rows[3].dir == "up"
    assert rows[4].pct == 0.0 and rows[4].dir == "down"


def test_halves_go_up(spark):
    assert _eval(spark, M.round_half_up(F.col("x")), [-0.03125, 0.03125, 1.00005, -1.00005]) == [-0.0312, 0.0313, 1.0001, -1.0]


def test_age_labels(spark):
    second, minute, hour, day = 1000, 60_000, 3_600_000, 86_400_000
    ages = [0, 44 * second, 45 * second, 89 * second, 90 * second, 44 * minute, 45 * minute, 89 * minute,
            90 * minute, 21 * hour, 22 * hour, 35 * hour, 36 * hour, 25 * day, 26 * day, 45 * day, 46 * day,
            319 * day, 320 * day, 547 * day, 548 * day, -30 * second, -3 * hour]
    want = ["a few seconds ago", "a few seconds ago", "a minute ago", "a minute ago", "2 minutes ago",
            "44 minutes ago", "an hour ago", "an hour ago", "2 hours ago", "21 hours ago", "a day ago",
            "a day ago", "2 days ago", "25 days ago", "a month ago", "a month ago", "2 months ago",
            "10 months ago", "a year ago", "a year ago", "2 years ago", "in a few seconds", "in 3 hours"]
    assert _eval(spark, M.age_label(F.col("x")), ages, "x bigint") == want


def test_clamp(spark):
    got = _eval(spark, M.clamp_minutes(F.col("x")), [None, -5, 0, 1, 30, 60, 61, 100000], "x int")
    assert got == [1, 1, 1, 1, 30, 60, 60, 60]


def test_age_is_difference_in_ms(spark):
    from tickhouse.operators.quotes import with_age
    df = spark.createDataFrame([(dt.datetime(2025, 3, 16, 23, 59, 0, 500000),)], "event_time timestamp")
    row = with_age(df, "2025-03-17 00:00:00").collect()[0]
    assert row.age_ms == 59_500 and row.age_label == "a minute ago"
