"""Falls, implied rates and exact quantiles against brute force over small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from tickhouse import schemas
from tickhouse.operators.quantiles import exact_quantiles
from tickhouse.plans.market_reports import correlations, drawdowns, hourly_returns, implied_rates

T0 = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)


def test_deepest_fall_over_any_distance(spark):
    rng = random.Random(3)
    ticks = {c: [(T0 + dt.timedelta(minutes=17 * i), float(rng.randint(1, 40))) for i in range(60)] for c in ("btc", "", "BTC")}
    ticks["up"] = [(T0 + dt.timedelta(hours=i), float(i + 1)) for i in range(5)]
    rows = [(c, t, p) for c, prices in ticks.items() for t, p in prices]
    got = {r.currency: r for r in drawdowns(spark.createDataFrame(rows, "currency string, event_time timestamp, price double")).collect()}
    assert set(got) == {"btc", "", "BTC"}
    for currency, found in got.items():
        prices = [p for _, p in ticks[currency]]
        want = max((a - b) / a * 100 for i, a in enumerate(prices) for b in prices[i + 1:])
        assert math.isclose(found.fall_pct, want) and found.peak_time < found.trough_time
        assert math.isclose((found.peak_price - found.trough_price) / found.peak_price * 100, want)


def test_quantiles_equal_sorted_values(spark):
    rng = random.Random(5)
    groups = {"ties": [7] * 50 + [8] * 50, "one": [-3], "wide": [rng.randint(-10**9, 10**9) for _ in range(333)],
              "near": [rng.randint(-70_000, 70_000) for _ in range(200)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v bigint"), "g", "v", (0, 50, 99, 100)).collect()
    got = {(r.g, r.percent): (r.n, r.v) for r in found}
    want = {(g, p): (len(values), sorted(values)[max(1, -(-len(values) * p // 100)) - 1]) for g, values in groups.items() for p in (0, 50, 99, 100)}
    assert got == want


def test_a_price_meets_the_latest_known_price_of_its_symbol(spark):
    channels = [("btc-eur", "btc", "eur", False, None), ("btc-usd", "btc", "usd", True, None), ("eth-usd", "eth", "usd", True, None)]
    feed = [("btc-eur", "9", 0), ("btc-usd", "10", 1), ("btc-usd", "20", 5), ("btc-usd", "40", 5), ("eth-usd", "3", 6), ("btc-usd", "0", 7),
            ("btc-eur", "30", 5), ("btc-eur", " 30", 8), ("btc-eur", "20", 90_000), ("btc-eur", None, 9), ("other", "5", 9)]
    messages = [("m", channel, data, T0 + dt.timedelta(seconds=s), seq) for seq, (channel, data, s) in enumerate(feed)]
    got = implied_rates(spark.createDataFrame(messages + messages[:7], schemas.FEED_MESSAGES), spark.createDataFrame(channels, schemas.CHANNELS))
    assert sorted(tuple(r) for r in got.collect()) == [(6, "btc", 30.0, 40.0, 3, 0, 0.75), (8, "btc", 20.0, 40.0, 3, 89_995_000, 0.5)]


def test_symbols_that_move_together(spark):
    rng = random.Random(7)
    hours = [h for h in range(40) if h != 20]
    base = {h: rng.uniform(5, 50) for h in hours}
    other = {h: rng.uniform(5, 50) for h in hours if h % 13}
    prices = {"a": base, "b": {h: 3 * p for h, p in base.items()}, "c": {h: 1 / p for h, p in base.items()}, "": other,
              "still": dict.fromkeys(hours, 2.0), "short": {h: base[h] for h in range(6)}}
    rows = [(c, T0 + dt.timedelta(hours=h, minutes=m), p * (1 if m == 59 else 9)) for c, closes in prices.items()
            for h, p in closes.items() for m in (0, 59)]
    ticks = spark.createDataFrame(rows, "currency string, event_time timestamp, price double")
    got = {(r.currency_a, r.currency_b): (r.hours, r.correlation) for r in correlations(hourly_returns(ticks), 20).collect()}

    def changes(closes):
        return {h: math.log(p / closes[h - 1]) for h, p in closes.items() if h - 1 in closes}

    x, y = changes(base), changes(other)
    both = sorted(x.keys() & y.keys())
    want = statistics.correlation([x[h] for h in both], [y[h] for h in both])
    assert set(got) == {("", "a"), ("", "b"), ("", "c"), ("a", "b"), ("a", "c"), ("b", "c")}
    assert got["a", "b"][0] == len(x) == 37 and got["", "a"][0] == len(both)
    for pair, r in {("a", "b"): 1, ("a", "c"): -1, ("b", "c"): -1, ("", "a"): want, ("", "b"): want, ("", "c"): -want}.items():
        assert math.isclose(got[pair][1], r, abs_tol=1e-9) and abs(got[pair][1]) <= 1
