"""Physical plans: no Python in the hot path, narrow scans, combinable aggregates."""

from __future__ import annotations

import re

import sql_check as oracle
from tickhouse.plans import request_reports as RQ
from tickhouse.plans import store_reports as R
from tickhouse.plans import topic_reports as T

BASE = "sf0.001"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark):
    base = oracle.data_dir(BASE)
    for frame in (R.current_quote(spark, base), RQ.answer_requests(spark, base), T.tick_project(spark, base),
                  T.late_ticks(spark, base), T.symbol_activity(spark, base), R.quote_multi_lookback(spark, base)):
        plan = _plan(frame)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark):
    base = oracle.data_dir(BASE)
    assert "ReadSchema: struct<id:string,ts:string>" in _formatted(R.epoch_seconds(spark, base))
    tick_scan = _formatted(T.tick_project(spark, base))
    assert "ReadSchema: struct<seq:bigint,value:string>" in tick_scan and "record_ts" not in tick_scan
    delay_scan = _formatted(T.ingest_delay_stats(spark, base))
    assert "ReadSchema: struct<seq:bigint,value:string,record_ts:timestamp>" in delay_scan


def test_quote_aggregates_partially_before_shuffle(spark):
    plan = _plan(R.current_quote(spark, oracle.data_dir(BASE)))
    assert "partial_min" in plan and "partial_max" in plan


def test_late_ticks_window_is_split_by_seq_range(spark):
    plan = _plan(T.late_ticks(spark, oracle.data_dir(BASE)))
    assert "_range" in plan


def test_last_write_wins_is_hash_aggregate(spark):
    plan = _plan(T.last_write_wins(spark, oracle.data_dir(BASE)))
    assert "HashAggregate" in plan and "partial_max_by" in plan


def test_stored_quote_prunes_partitions_and_pushes_the_time_bound(spark):
    from pyspark.sql import functions as F

    from tickhouse.operators import ingest as I
    from tickhouse.operators import keyed as K
    from tickhouse.operators import quotes as Q
    from tickhouse.session import work_path
    from tickhouse.sources.tables import read_table

    path = work_path(spark, "keyed")
    records = read_table(spark, oracle.data_dir(BASE), "wire_records")
    K.keyed_rows(I.project_ticks_all_copies(records)).write.partitionBy("dt").parquet(path)
    table = spark.read.parquet(path)
    window = Q.stored_window(table, 1)
    plan = _plan(window)
    assert re.search(r"PartitionFilters: \[isnotnull\(dt#\d+\), \(dt#\d+ >= \d{4}-\d\d-\d\d\)\]", plan), plan
    assert "GreaterThanOrEqual(event_time," in plan
    newest = table.agg(F.max("event_time")).collect()[0][0]
    assert window.agg(F.max("event_time")).collect()[0][0] == newest
    assert table.select("dt").distinct().count() > 2


# Windows without a partition key are allowed only over inputs bounded by a
# parameter: the k rows of a top-k list and the poll table of a replay.
BOUNDED_GLOBAL_WINDOWS = {"top_movers", "quote_replay"}


def _nodes(plan):
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _nodes(plan.inputPlan())
        return
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _report_queries():
    import importlib
    for module_name in ("store_reports", "request_reports", "topic_reports", "feed_reports"):
        module = importlib.import_module(f"tickhouse.plans.{module_name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                yield attr[:-4].lower(), getattr(module, attr[:-4].lower())


def test_no_cartesian_products_or_unbounded_global_windows(spark):
    base = oracle.data_dir(BASE)
    checked, global_windows = 0, set()
    for name, query in _report_queries():
        plan = query(spark, base)._jdf.queryExecution().executedPlan()
        for node in _nodes(plan):
            assert node.nodeName() != "CartesianProduct", name
            if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
                global_windows.add(name)
        checked += 1
    assert checked >= 40
    assert "top_movers" in global_windows and global_windows <= BOUNDED_GLOBAL_WINDOWS


def test_store_quote_pushes_time_text_and_symbol(spark):
    plan = _formatted(RQ.dashboard_quote(spark, oracle.data_dir(BASE)))
    assert "GreaterThanOrEqual(ts," in plan and "EqualTo(currency,btc)" in plan
