"""Polling replay equals a brute-force recomputation at every poll time."""

from __future__ import annotations

import datetime as dt
import math
import random

from tickhouse.operators.replay import replay_quotes

START = dt.datetime(2025, 3, 3)


def _brute(ticks, start, end, every, minutes):
    out = set()
    k = 1
    while start + dt.timedelta(minutes=every * k) <= end:
        t = start + dt.timedelta(minutes=every * k)
        visible = [x for x in ticks if x[4] <= t]
        resolved = {}
        for seq, cur, price, et, _ in visible:
            if (cur, et) not in resolved or seq > resolved[(cur, et)][0]:
                resolved[(cur, et)] = (seq, price)
        if resolved:
            anchor = max(et for _, et in resolved)
            low = math.floor(anchor.timestamp()) - 60 * minutes
            per = {}
            for (cur, et), (seq, price) in resolved.items():
                if math.floor(et.timestamp()) >= low:
                    per.setdefault(cur, []).append((et, price))
            for cur, items in per.items():
                items.sort()
                first, last = items[0][1], items[-1][1]
                raw = None if first == 0 else (last - first) / first * 100
                pct = None if raw is None else math.floor((raw + 2.220446049250313e-16) * 10000 + 0.5) / 10000
                out.add((t, cur, first, last, pct))
        k += 1
    return out


def _ticks(seed):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(120):
        seq += 1
        arrival = START + dt.timedelta(minutes=rnd.randint(0, 600), seconds=rnd.randint(0, 59))
        lateness = dt.timedelta(minutes=rnd.choice([0, 0, 0, 1, 7, 45]))
        et = (arrival - lateness).replace(microsecond=rnd.choice([0, 500000]))
        rows.append((seq, rnd.choice(["btc", "btc", "eth", "BTC"]), float(rnd.randint(0, 9)), et, arrival))
    rows += [(1000 + i, r[1], r[2] + 1, r[3], r[4] + dt.timedelta(minutes=3)) for i, r in enumerate(rows[:15])]
    return rows


def test_replay_matches_brute_force(spark):
    for seed, every, minutes in ((1, 60, 5), (2, 30, 15), (3, 45, 60), (4, 20, 1)):
        rows = _ticks(seed)
        copies = rows + rows[:10]
        frame = spark.createDataFrame(copies, "seq bigint, currency string, price double, event_time timestamp, record_ts timestamp")
        end = START + dt.timedelta(hours=12)
        got = {(r.poll_time, r.currency, r.first_price, r.current_price, r.change_pct)
               for r in replay_quotes(frame, START, end, every, minutes).collect()}
        want = _brute(rows, START, end, every, minutes)
        assert got == want and len(want) >= 5, (seed, every, minutes, len(want))


def test_more_than_a_million_polls(spark):
    frame = spark.createDataFrame([(1, "btc", 5.0, START, START)], "seq bigint, currency string, price double, event_time timestamp, record_ts timestamp")
    got = replay_quotes(frame, START, START + dt.timedelta(minutes=1_100_000), 1, 5)
    assert got.where("first_price = 5 AND current_price = 5").count() == 1_100_000
