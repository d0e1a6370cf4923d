"""Scratch locations come from the session's shared checkpoint directory."""

from __future__ import annotations

from tickhouse.session import checkpoint_root, configure, fresh_database, work_path


def test_work_paths_live_under_the_checkpoint_directory(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = work_path(spark, "job"), work_path(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_databases_are_fresh_and_located_under_the_root(spark):
    name = fresh_database(spark)
    location = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").collect()[0].info_value
    assert checkpoint_root(spark).split(":", 1)[-1] in location
    assert fresh_database(spark) != name


def test_configure_pins_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
