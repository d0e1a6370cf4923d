"""Topic lines to typed ticks and rejects.

A line ``<ts> <symbol> <price>`` is split on single spaces; it needs three
tokens, a finite decimal price and a real ISO local date-time. Every distinct
record becomes exactly one tick or one reject. All steps are narrow
(map-side) except the de-duplication of records landed twice, which runs on
the narrow parsed rows, never on the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions import parsing as P
from tickhouse.functions.bind import bind


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per seq. Rows landed twice share their seq and are exact copies."""
    return records.dropDuplicates(["seq"])


def with_tokens(records: DataFrame) -> DataFrame:
    """Add the consumer's token list (NULL for a NULL line)."""
    return records.withColumn("tokens", P.split_line("value"))


def parse_lines(records: DataFrame) -> DataFrame:
    """Add currency, price, event_time and the reject reason to every line.

    ``reason`` is NULL exactly for the lines that are valid ticks.
    """
    # Four parts suffice: three fields and the ignored rest of the line.
    tokens = bind(records, tokens=P.split_line("value", 4))
    raw = bind(tokens, currency=F.get("tokens", 1), raw_price=P.decimal_value(F.get("tokens", 2)),
               event_time=P.parse_time(F.get("tokens", 0)))
    parsed = bind(raw, price=P.finite_or_null("raw_price")).drop("raw_price")
    reasoned = parsed.withColumn("reason", P.reject_reason("value", "tokens", "price", "event_time"))
    return reasoned.drop("tokens")


def parse_narrow(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed lines with only what ticks and rejects need.

    The raw line is kept for rejects only, so a persisted copy stays narrow
    even when valid lines carry kilobytes of trailing junk.
    """
    parsed = parse_lines(records)
    return parsed.select("seq", "currency", "price", "event_time", "reason",
                         F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), *keep)


def ticks_of(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tick rows of parsed lines (copies landed twice not removed)."""
    return parsed.where(F.col("reason").isNull()).select(
        "seq", "currency", "price", P.render_time("event_time").alias("ts"), "event_time", *keep)


def rejects_of(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reject rows of parsed lines (copies landed twice not removed)."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "value", "reason", *keep)


def arity_filter(tokens: DataFrame) -> DataFrame:
    """Keep lines with at least three tokens (a NULL line has none)."""
    return tokens.where(F.col("tokens").isNotNull() & (F.size("tokens") >= 3))


def project_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as typed ticks, one per distinct seq.

    Columns: seq, currency, price, ts (rendered), event_time, plus ``keep``.
    """
    return ticks_of(parse_lines(records), keep).dropDuplicates(["seq"])


def project_ticks_all_copies(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`project_ticks` but without removing copies landed twice.

    For aggregations that are indifferent to exact copies (max, min, max_by,
    distinct keys), skipping the de-duplication saves a shuffle.
    """
    return ticks_of(parse_lines(records), keep)


def reject_lines(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that cannot become ticks, one per distinct seq, with the first failing reason."""
    return rejects_of(parse_lines(records), keep).dropDuplicates(["seq"])


def with_row_key(ticks: DataFrame) -> DataFrame:
    """Add ``id = currency + '_' + ts``."""
    return ticks.withColumn("id", P.row_key("currency", "ts"))


def with_day(ticks: DataFrame, column: str = "event_time", name: str = "dt") -> DataFrame:
    """Add the UTC date of a time column."""
    return ticks.withColumn(name, F.to_date(F.col(column)))
