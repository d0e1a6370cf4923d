"""Jobs that write the keyed tick table, its cell export and its quarantines.

Each job function takes a session and the folder holding the landed tables,
writes into a fresh database under the cluster's checkpoint directory, and
returns what a reader of the written table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions import parsing as P
from tickhouse.operators import arrival as A
from tickhouse.operators import cells as C
from tickhouse.operators import ingest as I
from tickhouse.operators import keyed as K
from tickhouse.operators import quotes as Q
from tickhouse.operators import tables as T
from tickhouse.plans import sql_parts as S
from tickhouse.session import configure, fresh_database
from tickhouse.sources import topic as TP
from tickhouse.sources.tables import read_table, table_path
from tickhouse.storage import written

STORE_COLUMNS = ("id", "currency", "price", "ts")
STORE_DDL = "id STRING, currency STRING, price DOUBLE, ts STRING"

# Cell values in DuckDB: the raw 64 bits of an 8-byte big-endian double.
_BITS = "('0x' || hex(value))::UBIGINT"
DECODE_PRICE_SQL = f"""CASE WHEN octet_length(value) = 8 AND (({_BITS} >> 52) & 2047) <> 2047 THEN
  (CASE WHEN ({_BITS} >> 63) = 1 THEN -1.0 ELSE 1.0 END) *
  (CASE WHEN (({_BITS} >> 52) & 2047) = 0 THEN ({_BITS} & 4503599627370495)::DOUBLE * pow(2.0, -1074)
        ELSE (({_BITS} & 4503599627370495) + 4503599627370496)::DOUBLE * pow(2.0, ((({_BITS} >> 52) & 2047)::INTEGER - 1075)) END)
END"""


def _store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tick_store")


def cells_export(spark: SparkSession, base: str, version: int = 0) -> DataFrame:
    """Every stored row as up to three cells of family 'price' with version V."""
    return C.export_cells(_store(spark, base), version)


_A = "abs(CASE WHEN NOT isfinite(price) OR price = 0 THEN 1.0 ELSE price END)"
_E = f"floor(log2({_A}))::BIGINT"
_EXP = f"(CASE WHEN {_A} * pow(2.0, 52 - {_E}) >= 9007199254740992 THEN {_E} + 1 " \
       f"WHEN {_A} * pow(2.0, 52 - {_E}) < 4503599627370496 THEN {_E} - 1 ELSE {_E} END)"
ENCODE_PRICE_SQL = f"""unhex(CASE WHEN lower(price::VARCHAR) LIKE '%nan' THEN '7FF8000000000000' WHEN price = 'inf'::DOUBLE THEN '7FF0000000000000'
  WHEN price = '-inf'::DOUBLE THEN 'FFF0000000000000' WHEN price = 0 THEN '0000000000000000'
  ELSE printf('%016X', (CASE WHEN price < 0 THEN 9223372036854775808::UBIGINT ELSE 0::UBIGINT END)
    + (({_EXP} + 1023)::UBIGINT << 52)
    + (({_A} * pow(2.0, 52 - {_EXP}))::UBIGINT - 4503599627370496::UBIGINT)) END)"""

CELLS_EXPORT_SQL = f"""
WITH encoded AS MATERIALIZED (SELECT id, {ENCODE_PRICE_SQL} AS value FROM tick_store WHERE price IS NOT NULL)
SELECT id AS row_key, 'price' AS family, 'currency' AS qualifier, 0::BIGINT AS version, encode(currency) AS value
FROM tick_store WHERE currency IS NOT NULL
UNION ALL
SELECT id, 'price', 'datetime', 0, encode(ts) FROM tick_store WHERE ts IS NOT NULL
UNION ALL
SELECT id, 'price', 'price', 0, value FROM encoded"""


def cells_import(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows from the newest version of each cell of family 'price'."""
    return C.import_cells(read_table(spark, base, "price_cells"))


NEWEST_SQL = """
newest AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value
  FROM price_cells WHERE family = 'price' AND qualifier IN ('currency', 'datetime', 'price')
  GROUP BY row_key, qualifier)"""

CELLS_IMPORT_SQL = f"""
WITH {NEWEST_SQL}
SELECT row_key AS id,
       decode(max(value) FILTER (WHERE qualifier = 'currency')) AS currency,
       max({DECODE_PRICE_SQL}) FILTER (WHERE qualifier = 'price') AS price,
       decode(max(value) FILTER (WHERE qualifier = 'datetime')) AS ts
FROM newest GROUP BY row_key"""


def cells_validation(spark: SparkSession, base: str) -> DataFrame:
    """Issues of a cell export, written as a quarantine table and read back."""
    database = fresh_database(spark)
    table = f"{database}.cell_issues"
    C.validate_cells(read_table(spark, base, "price_cells")).write.saveAsTable(table)
    return spark.table(table)


CELLS_VALIDATION_SQL = f"""
WITH {NEWEST_SQL},
pc AS (SELECT * FROM price_cells WHERE family = 'price'),
keys AS (SELECT DISTINCT row_key FROM pc),
multi AS (SELECT row_key FROM (SELECT row_key, qualifier, count(DISTINCT version) AS n FROM pc GROUP BY 1, 2) WHERE n > 1),
c AS (SELECT row_key, decode(value) AS v FROM newest WHERE qualifier = 'currency'),
d AS (SELECT row_key, decode(value) AS v FROM newest WHERE qualifier = 'datetime'),
p AS (SELECT row_key, value FROM newest WHERE qualifier = 'price')
SELECT row_key, 'missing_currency' AS issue FROM keys WHERE row_key NOT IN (SELECT row_key FROM c)
UNION ALL SELECT row_key, 'missing_datetime' FROM keys WHERE row_key NOT IN (SELECT row_key FROM d)
UNION ALL SELECT row_key, 'missing_price' FROM keys WHERE row_key NOT IN (SELECT row_key FROM p)
UNION ALL SELECT row_key, 'bad_price_bytes' FROM p WHERE octet_length(value) <> 8
UNION ALL SELECT DISTINCT row_key, 'old_versions' FROM multi
UNION ALL SELECT c.row_key, 'key_mismatch' FROM c JOIN d ON c.row_key = d.row_key WHERE c.row_key <> c.v || '_' || d.v"""


def key_scan(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """All cells of the first n row keys in key order."""
    return C.key_scan(read_table(spark, base, "price_cells"), n)


KEY_SCAN_SQL = """
SELECT c.* FROM price_cells c
WHERE c.row_key IN (SELECT DISTINCT row_key FROM price_cells ORDER BY row_key LIMIT 10)"""


def cells_to_table(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """Job: rebuild the relational tick table from a cell export and register it for SQL.

    The table named ``name`` (default: ``ticks`` in a fresh database) is
    replaced if it exists.
    """
    configure(spark)
    name = name or f"{fresh_database(spark)}.ticks"
    cells = spark.read.schema(schemas.PRICE_CELLS).parquet(table_path(base, "price_cells"))
    C.import_cells(cells).write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def store_rows_with_day(store: DataFrame) -> DataFrame:
    """Stored rows with ``dt``: the UTC date of a valid ts, else NULL."""
    return store.select(*STORE_COLUMNS, F.to_date(P.parse_time("ts")).alias("dt"))


def table_create(spark: SparkSession, base: str) -> DataFrame:
    """Drop and create the tick table partitioned by dt, loaded with the stored rows."""
    name = f"{fresh_database(spark)}.ticks"
    return T.create_table(spark, name, store_rows_with_day(_store(spark, base)))


TABLE_CREATE_SQL = f"SELECT id, currency, price, ts, ({S.time_of('ts')})::DATE AS dt FROM tick_store"


def external_table(spark: SparkSession, base: str) -> DataFrame:
    """Expose the stored tick files as a table in place; drop it and expose them again."""
    name = f"{fresh_database(spark)}.tick_store"
    T.register_external(spark, name, table_path(base, "tick_store"), STORE_DDL)
    T.drop_table(spark, name)
    return T.register_external(spark, name, table_path(base, "tick_store"), STORE_DDL)


EXTERNAL_TABLE_SQL = "SELECT id, currency, price, ts FROM tick_store"


def store_validation(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows that quotes ignore, with the reason, written as a quarantine table."""
    name = f"{fresh_database(spark)}.store_rejects"
    Q.store_rejects(_store(spark, base)).write.saveAsTable(name)
    return spark.table(name)


STORE_VALIDATION_SQL = f"""
SELECT id, CASE WHEN currency IS NULL THEN 'no_currency' WHEN price IS NULL THEN 'no_price'
                WHEN NOT isfinite(price) THEN 'bad_price' WHEN ts IS NULL THEN 'no_ts' ELSE 'bad_ts' END AS reason
FROM tick_store
WHERE currency IS NULL OR price IS NULL OR NOT isfinite(price) OR ({S.time_of('ts')}) IS NULL"""


def topic_batch(records: DataFrame) -> DataFrame:
    """Resolved ticks of a topic batch in the keyed table's layout."""
    return K.keyed_rows(I.project_ticks_all_copies(records))


def table_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the topic's resolved ticks into a copy of the stored table.

    The stored table is laid out by the day encoded in its row key, so only
    the days a batch touches are rewritten; repeating the upsert changes
    nothing.
    """
    name = f"{fresh_database(spark)}.tick_store"
    store = _store(spark, base).select(*STORE_COLUMNS, T.key_day().alias("key_day"))
    T.create_table(spark, name, store, partition_by="key_day")
    batch = topic_batch(read_table(spark, base, "wire_records")).select(*STORE_COLUMNS)
    batch = batch.withColumn("key_day", T.key_day())
    T.upsert_by_id(spark, name, batch)
    return spark.table(name).select(*STORE_COLUMNS)


TABLE_UPSERT_SQL = f"""
WITH {S.RESOLVED},
batch AS (SELECT currency || '_' || ts AS id, currency, price, ts FROM resolved)
SELECT * FROM tick_store WHERE id NOT IN (SELECT id FROM batch)
UNION ALL SELECT * FROM batch"""


def create_keyed_table(spark: SparkSession, name: str) -> None:
    """An empty keyed tick table partitioned by dt."""
    configure(spark)
    empty = spark.createDataFrame([], schemas.KEYED_TICKS)
    empty.write.mode("overwrite").format("parquet").partitionBy("dt").saveAsTable(name)


def create_quarantine(spark: SparkSession, name: str) -> None:
    """An empty quarantine table for rejected topic lines: seq, value, reason, and the day they arrived."""
    configure(spark)
    empty = spark.createDataFrame([], "seq bigint, value string, reason string, day date")
    empty.write.mode("overwrite").format("parquet").partitionBy("day").saveAsTable(name)


def consume_topic(spark: SparkSession, records: DataFrame, table: str, quarantine: str) -> None:
    """Consumer batch job: parse, quarantine bad lines, resolve keys, upsert the keyed table.

    Running it again over the same records leaves both tables unchanged.
    """
    parsed = I.parse_narrow(records.select("seq", "value", "record_ts"), keep=("record_ts",)).persist()
    rejects = I.rejects_of(parsed, keep=(F.to_date("record_ts").alias("day"),))
    T.append_new_by(spark, quarantine, rejects.dropDuplicates(["seq"]))
    T.upsert_by_seq(spark, table, I.ticks_of(parsed).withColumn("dt", F.to_date("event_time")))
    parsed.unpersist()


def topic_to_store(spark: SparkSession, base: str) -> DataFrame:
    """Run the consumer job over the topic into a fresh keyed table; return the table."""
    database = fresh_database(spark)
    table, quarantine = f"{database}.ticks", f"{database}.tick_rejects"
    create_keyed_table(spark, table)
    create_quarantine(spark, quarantine)
    records = spark.read.schema(schemas.WIRE_RECORDS).parquet(table_path(base, "wire_records"))
    consume_topic(spark, records, table, quarantine)
    return spark.table(table)


KEYED_SQL = f"""
WITH {S.RESOLVED}
SELECT currency || '_' || ts AS id, currency, price, ts, event_time, seq, event_time::DATE AS dt FROM resolved"""

TOPIC_TO_STORE_SQL = KEYED_SQL


def backfill(spark: SparkSession, records: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Drop and recreate the tick table and its quarantine, then load every record."""
    T.drop_table(spark, table)
    T.drop_table(spark, quarantine)
    create_keyed_table(spark, table)
    create_quarantine(spark, quarantine)
    consume_topic(spark, records, table, quarantine)
    return spark.table(table)


def topic_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Replay the whole topic from its first record into a freshly created tick table."""
    database = fresh_database(spark)
    table, quarantine = f"{database}.ticks", f"{database}.tick_rejects"
    records = TP.read_topic(spark, table_path(base, "wire_records"))
    return backfill(spark, records, table, quarantine)


TOPIC_BACKFILL_SQL = KEYED_SQL

CELLS_TO_TABLE_SQL = CELLS_IMPORT_SQL


def keyed_table_quote(spark: SparkSession, base: str, minutes: int = 1) -> DataFrame:
    """Quotes read from the keyed tick table that the consumer job writes from the topic.

    The table is rebuilt from the topic first; the quote then reads only the
    partitions and row groups inside the window.
    """
    database = fresh_database(spark)
    table, quarantine = f"{database}.ticks", f"{database}.tick_rejects"
    create_keyed_table(spark, table)
    create_quarantine(spark, quarantine)
    consume_topic(spark, spark.read.schema(schemas.WIRE_RECORDS).parquet(table_path(base, "wire_records")),
                  table, quarantine)
    quotes = Q.with_change(Q.stored_quote(spark.table(table), minutes))
    return quotes.select("currency", "first_price", "current_price", "ts", "change_pct", "direction")


KEYED_TABLE_QUOTE_SQL = f"""
WITH {S.RESOLVED},{S.window_quotes('resolved', '1', 'seq')}
SELECT currency, first_price, current_price, ts, {S.change_cols()} FROM quotes"""


def create_recoveries(spark: SparkSession, name: str) -> None:
    """An empty table of recovered lines, by the day they arrived."""
    configure(spark)
    empty = spark.createDataFrame([], "seq bigint, currency string, price double, ts string, event_time timestamp, applied boolean, day date")
    empty.write.mode("overwrite").format("parquet").partitionBy("day").saveAsTable(name)


def recover_rejects(spark: SparkSession, table: str, quarantine: str, recoveries: str) -> None:
    """Job: store the ticks of quarantined lines that only had too much white space.

    White space at both ends of a line goes, and every other run of it becomes one
    space. If the line is a tick then, it is upserted into ``table`` (a newer write
    of its key stays), logged in ``recoveries``, and leaves ``quarantine``, in this
    order. Each step can be repeated, so a run that stops anywhere is finished by
    the next one.
    """
    held = spark.table(quarantine)
    trimmed = F.regexp_replace(F.regexp_replace("value", r"^[\t-\r ]+|[\t-\r ]+\z", ""), r"[\t-\r ]+", " ")
    ticks = written(I.ticks_of(I.parse_lines(held.select("seq", trimmed.alias("value"), "day")), keep=("day",)), "recovered-ticks")
    T.upsert_by_seq(spark, table, ticks.select("currency", "event_time", "price", "seq", F.to_date("event_time").alias("dt")))
    stored = spark.table(table).join(ticks.select(F.to_date("event_time").alias("dt")).distinct(), "dt", "left_semi")
    winners = stored.select("currency", "event_time", F.col("seq").alias("winner"))
    applied = ticks.join(winners, ["currency", "event_time"]).withColumn("applied", F.col("seq") == F.col("winner"))
    T.append_new_by(spark, recoveries, applied)
    T.remove_by(spark, quarantine, ticks)


def reject_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Fill a keyed table and its quarantine from the topic, then recover what only had too much white space."""
    database = fresh_database(spark)
    table, quarantine, recoveries = (f"{database}.{name}" for name in ("ticks", "tick_rejects", "recoveries"))
    create_keyed_table(spark, table)
    create_quarantine(spark, quarantine)
    create_recoveries(spark, recoveries)
    consume_topic(spark, read_table(spark, base, "wire_records"), table, quarantine)
    recover_rejects(spark, table, quarantine, recoveries)
    return spark.table(recoveries).drop("day")


REJECT_RECOVERY_SQL = f"""
WITH {S.TOPIC_TICKS},
trimmed AS (
  SELECT seq, string_split(regexp_replace(regexp_replace(value, '^[\\t-\\r ]+|[\\t-\\r ]+$', '', 'g'), '[\\t-\\r ]+', ' ', 'g'), ' ') AS tokens
  FROM parsed WHERE reason IS NOT NULL AND value IS NOT NULL),
again AS (
  SELECT seq, tokens[2] AS currency, {S.price_of('tokens[3]')} AS price, {S.time_of('tokens[1]')} AS event_time FROM trimmed WHERE len(tokens) >= 3),
recovered AS (SELECT * FROM again WHERE price IS NOT NULL AND event_time IS NOT NULL),
newest AS (
  SELECT currency, event_time, max(seq) AS newest
  FROM (SELECT currency, event_time, seq FROM ticks UNION ALL SELECT currency, event_time, seq FROM recovered) GROUP BY currency, event_time)
SELECT seq, currency, price, {S.render('event_time')} AS ts, event_time, seq = newest AS applied
FROM recovered JOIN newest USING (currency, event_time)"""


def partitioned_topic_to_store(spark: SparkSession, base: str) -> DataFrame:
    """Job: the keyed tick table of a topic whose partitions each count their own offsets.

    A key's tick with the highest offset of its partition wins; of several
    partitions' winners, the one appended last.
    """
    parsed = I.parse_lines(read_table(spark, base, "wire_records")).select(
        "seq", "topic_partition", "record_ts", "currency", "event_time", "price", F.col("reason").isNull().alias("valid"))
    records = written(parsed.dropDuplicates(["seq"]), "partitioned-records")
    ticks = A.with_position(records, "topic_partition", width=A.even_width(records)).where("valid")
    winners = ticks.groupBy("currency", "event_time", "topic_partition").agg(F.max(F.struct("offset", "record_ts", "price")).alias("w"))
    keyed = winners.groupBy("currency", "event_time").agg(F.max(F.struct("w.record_ts", "topic_partition", "w.price", "w.offset")).alias("w"))
    name = f"{fresh_database(spark)}.ticks"
    rows = keyed.select("currency", "event_time", "w.price", P.render_time("event_time").alias("ts"), "w.topic_partition", "w.offset",
                        F.to_date("event_time").alias("dt"))
    return T.create_table(spark, name, rows).drop("dt")


PARTITIONED_TOPIC_TO_STORE_SQL = f"""
WITH {S.TOPIC_TICKS},
numbered AS (SELECT seq, topic_partition, row_number() OVER (PARTITION BY topic_partition ORDER BY seq) - 1 AS "offset" FROM records),
ranked AS (
  SELECT t.*, n.topic_partition, n."offset",
         row_number() OVER (PARTITION BY currency, event_time, topic_partition ORDER BY n."offset" DESC) AS in_partition
  FROM ticks t JOIN numbered n USING (seq)),
winners AS (
  SELECT *, row_number() OVER (PARTITION BY currency, event_time ORDER BY record_ts DESC, topic_partition DESC) AS r FROM ranked WHERE in_partition = 1)
SELECT currency, event_time, price, ts, topic_partition, "offset" FROM winners WHERE r = 1"""
