"""Bulk request answering equals answering each request on its own."""

from __future__ import annotations

import datetime as dt
import math
import random

from tickhouse.operators import quotes as Q
from tickhouse.plans.request_reports import MAX_LOOKBACK, answer, clamp_requests

BASE = dt.datetime(2025, 3, 16, 22, 0)


def _store(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        cur = rnd.choice(["btc", "btc", "eth", "BTC", "sol", None])
        t = BASE + dt.timedelta(seconds=rnd.randint(0, 7200), milliseconds=rnd.choice([0, 0, 100, 999]))
        text = t.isoformat(timespec="milliseconds") if rnd.random() > 0.05 else "zaaaaabh"
        price = rnd.choice([float(rnd.randint(1, 50)), 0.0, float("nan")]) if rnd.random() < 0.1 else float(rnd.randint(1, 50))
        rows.append((f"{cur}_{text}_{i}", cur, price, text))
    return rows


def _brute(rows, requests):
    ticks = []
    for id_, cur, price, text in rows:
        if cur is None or math.isnan(price) or text == "zaaaaabh":
            continue
        ticks.append((dt.datetime.fromisoformat(text), id_, cur, price, text))
    anchor = math.floor(max(t[0] for t in ticks).replace(tzinfo=dt.timezone.utc).timestamp())
    out = set()
    for rid, cur, minutes in requests:
        cur = "btc" if cur is None else cur
        minutes = min(max(1 if minutes is None else minutes, 1), 60)
        low = anchor - 60 * minutes
        win = sorted(t for t in ticks if t[2] == cur and math.floor(t[0].replace(tzinfo=dt.timezone.utc).timestamp()) >= low)
        if win:
            out.add((rid, cur, minutes, win[0][3], win[-1][3], win[-1][4]))
    return out


def test_bulk_answers_equal_single_answers(spark):
    for seed in (1, 2, 3):
        rows = _store(seed)
        rnd = random.Random(seed)
        # Request texts are made up for the test, including case, space and injection-like variants.
        requests = [(i, rnd.choice(["btc", "eth", "BTC", " btc", "sol", "xrp", None, "x' or '1'='1"]),
                     rnd.choice([None, -5, 0, 1, 2, 5, 30, 59, 60, 61, 100000])) for i in range(80)]
        store = spark.createDataFrame(rows, "id string, currency string, price double, ts string")
        table = clamp_requests(spark.createDataFrame(requests, "request_id bigint, currency string, minutes int"))
        summaries = Q.store_minute_summaries(store, MAX_LOOKBACK)
        got = {(r.request_id, r.currency, r.minutes, r.first_price, r.current_price, r.ts)
               for r in answer(summaries, table).collect()}
        want = _brute(rows, requests)
        assert got == want and len(want) > 20
