"""Every report and job runs on empty landed tables and returns no rows (one row for global counts)."""

from __future__ import annotations

import importlib
import os

import pyarrow.parquet as pq

import sql_check as oracle
from tickhouse.session import work_path

MODULES = ("store_reports", "request_reports", "topic_reports", "feed_reports", "table_jobs", "stream_jobs")
ONE_ROW = {"latest_ts", "table_count", "table_count_approx", "stream_table_count"}


def _empty_landing(spark) -> str:
    folder = work_path(spark, "empty").split(":", 1)[-1]
    os.makedirs(folder)
    for name in oracle.TABLES:
        table = pq.read_table(os.path.join(oracle.data_dir("sf0.001"), f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_reports_and_jobs_on_empty_tables(spark):
    base = _empty_landing(spark)
    ran = 0
    for module_name in MODULES:
        module = importlib.import_module(f"tickhouse.plans.{module_name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                name = attr[:-4].lower()
                rows = getattr(module, name)(spark, base).count()
                assert rows == (1 if name in ONE_ROW else 0), name
                ran += 1
    assert ran >= 60
