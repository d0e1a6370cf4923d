"""DuckDB SQL fragments shared by the expected-result SQL of the report queries.

The expected-result SQL states, table by table, what a query returns; tests run it
in DuckDB over the same Parquet tables and compare with the Spark result.
Each fragment mirrors one definition of the library (a valid time text, a
finite decimal price, the rendered time, the tick and reject split).
"""

# A real ISO local date-time, hours 00-23 (DuckDB alone would accept 24:00).
VALID_TIME = (r"(regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?')"
              r" AND substr({t}, 12, 2) < '24')")

TIME_OF = "CASE WHEN " + VALID_TIME + " THEN date_trunc('millisecond', try_cast({t} AS TIMESTAMP)) END"

PRICE_OF = (r"CASE WHEN regexp_full_match({p}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
            r" AND isfinite(try_cast({p} AS DOUBLE)) THEN try_cast({p} AS DOUBLE) END")

RENDER = r"regexp_replace(strftime({e}, '%Y-%m-%dT%H:%M:%S.%g'), '(:00)?\.000$', '')"


def time_of(t: str) -> str:
    """SQL for the millisecond timestamp of a valid time text, else NULL."""
    return TIME_OF.format(t=t)


def price_of(p: str) -> str:
    """SQL for the finite double of a decimal text, else NULL."""
    return PRICE_OF.format(p=p)


def render(e: str) -> str:
    """SQL for the shortest ISO text of a millisecond timestamp."""
    return RENDER.format(e=e)


# Store ticks: tick_store rows that quotes use, with event_time.
STORE_TICKS = f"""
store_ticks AS (
  SELECT id, currency, price, ts, event_time FROM (
    SELECT id, currency, price, ts, {time_of('ts')} AS event_time FROM tick_store)
  WHERE currency IS NOT NULL AND price IS NOT NULL AND isfinite(price) AND event_time IS NOT NULL)"""

# Parsed topic lines: one row per distinct seq with tokens, fields and reason.
PARSED_LINES = f"""
records AS (SELECT DISTINCT ON (seq) * FROM wire_records),
tokenized AS (
  SELECT seq, value, timezone('UTC', record_ts) AS record_ts,
         CASE WHEN value IS NOT NULL THEN string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM records),
fields AS (
  SELECT *, tokens[2] AS currency, {price_of('tokens[3]')} AS price, {time_of('tokens[1]')} AS event_time
  FROM tokenized),
parsed AS (
  SELECT *, CASE WHEN value IS NULL OR len(tokens) < 3 THEN 'short'
                 WHEN price IS NULL THEN 'bad_price'
                 WHEN event_time IS NULL THEN 'bad_ts' END AS reason
  FROM fields)"""

# Ticks of the topic, one per distinct seq.
TOPIC_TICKS = PARSED_LINES + f""",
ticks AS (
  SELECT seq, currency, price, {render('event_time')} AS ts, event_time, record_ts
  FROM parsed WHERE reason IS NULL)"""

# Last write wins over the topic ticks.
RESOLVED = TOPIC_TICKS + """,
resolved AS (
  SELECT currency, event_time, arg_max(price, seq) AS price, max(seq) AS seq, any_value(ts) AS ts
  FROM ticks GROUP BY currency, event_time)"""


def window_quotes(ticks: str, minutes: str, order: str = "id") -> str:
    """CTEs anchor, win, ranked and quotes over the CTE named ``ticks``."""
    return f"""
anchor AS (SELECT max(event_time) AS a FROM {ticks}),
win AS (
  SELECT t.* FROM {ticks} t, anchor
  WHERE epoch_ms(t.event_time) // 1000 >= epoch_ms(anchor.a) // 1000 - 60 * ({minutes})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY event_time, {order}) AS r_first,
            row_number() OVER (PARTITION BY currency ORDER BY event_time DESC, {order} DESC) AS r_last
  FROM win),
quotes AS (
  SELECT f.currency, f.price AS first_price, l.price AS current_price, l.ts, l.event_time
  FROM ranked f JOIN ranked l ON f.currency = l.currency AND f.r_first = 1 AND l.r_last = 1)"""


CHANGE_RAW = "CASE WHEN {f} = 0 THEN NULL ELSE ({c} - {f}) / {f} * 100 END"
ROUND4 = "floor(({x} + 2.220446049250313e-16) * 10000 + 0.5) / 10000"
DIRECTION = "CASE WHEN {x} > 0 THEN 'up' WHEN {x} <= 0 THEN 'down' END"


def change_cols(first: str = "first_price", current: str = "current_price") -> str:
    """SQL select items for change_pct and direction of a quote."""
    raw = CHANGE_RAW.format(f=first, c=current)
    return f"{ROUND4.format(x=raw)} AS change_pct, {DIRECTION.format(x=raw)} AS direction"
