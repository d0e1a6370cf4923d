"""Run one report or job from the command line and write its result.

    spark-submit tickhouse/__main__.py store_reports.current_quote /data/landing /data/out/quotes
    python -m tickhouse topic_reports.tick_rejects /data/landing /data/out/rejects --format json

The first argument names a function of ``tickhouse.plans`` taking (spark,
base); its DataFrame is written to the output folder (Parquet by default).
Extra ``--param name=value`` pairs are passed as integer or text arguments.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tickhouse.session import configure


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the named report or job, and write its rows."""
    parser = argparse.ArgumentParser(prog="tickhouse", description="Run one tickhouse report or job.")
    parser.add_argument("query", help="module.function under tickhouse.plans, e.g. store_reports.current_quote")
    parser.add_argument("base", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the function")
    args = parser.parse_args(argv)

    module_name, function_name = args.query.rsplit(".", 1)
    function = getattr(importlib.import_module(f"tickhouse.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    builder = SparkSession.builder.appName(f"tickhouse {args.query}").config("spark.ui.enabled", "false")
    spark = configure(builder.getOrCreate())
    result = function(spark, args.base, **{k: _value(v) for k, v in params.items()})
    result.write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
