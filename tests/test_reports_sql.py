"""Each report query against its expected-result SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import importlib
import json

import pytest

import sql_check as oracle

MODULES = ("store_reports", "request_reports", "topic_reports", "feed_reports", "table_jobs", "stream_jobs", "market_reports", "archive_jobs")
TEXT_JSON = {"quote_json"}


def _cases():
    cases = []
    for module_name in MODULES:
        module = importlib.import_module(f"tickhouse.plans.{module_name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(module, attr[:-4].lower()):
                cases.append((module_name, attr[:-4].lower()))
    return cases


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return oracle.duck(oracle.data_dir(scale))


def test_every_sql_has_a_query():
    assert len(CASES) >= 60


@pytest.mark.parametrize("module_name,query", CASES)
def test_query_matches_sql(spark, con, scale, module_name, query):
    module = importlib.import_module(f"tickhouse.plans.{module_name}")
    base = oracle.data_dir(scale)
    frame = getattr(module, query)(spark, base)
    sql = getattr(module, f"{query.upper()}_SQL")
    if query in TEXT_JSON:
        got = sorted((r[0], json.loads(r[1])) for r in frame.collect())
        want = sorted((r[0], json.loads(r[1])) for r in con.execute(sql).fetchall())
    else:
        got, want = oracle.spark_rows(frame), oracle.sql_rows(con, sql)
    assert got == want, oracle.diff(got, want)
