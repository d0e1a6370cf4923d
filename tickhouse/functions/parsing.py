"""Column expressions that parse wire lines and render tick times.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and are safe in any evaluation order (nothing raises on bad
input; bad input gives NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time token: date, 'T', hours and minutes, then optional seconds with an
# optional 1-9 digit fraction. Zones and other separators are not accepted.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"

# A price token: a number in decimal notation with optional sign, point and
# exponent. Words such as NaN or Infinity, grouping commas and hex fail.
# Both end in \z, because $ also matches before a final line break.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Rendered tick times: milliseconds, with a zero fraction dropped and then
# zero seconds dropped, as ISO local date-time text prints them.
RENDER_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
RENDER_TRIM = r"(:00)?\.000$"

REASON_SHORT = "short"
REASON_BAD_PRICE = "bad_price"
REASON_BAD_TS = "bad_ts"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_line(value, limit: int = -1) -> Column:
    """Tokens of a wire line: trailing spaces removed, split at every space.

    Empty tokens before or between spaces are kept; tabs are ordinary text.
    With a positive ``limit`` the last token holds the unsplit rest of the
    line, which is all parsing needs (only the first three tokens count).
    """
    return F.split(F.rtrim(_col(value)), " ", limit)


def is_finite(x) -> Column:
    """True for a number that is neither NaN nor infinite (NULL stays NULL)."""
    x = _col(x)
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def decimal_value(text) -> Column:
    """The double of decimal text (possibly infinite), else NULL."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def finite_or_null(x) -> Column:
    """The value when finite, else NULL."""
    x = _col(x)
    return F.when(is_finite(x), x)


def parse_price(text) -> Column:
    """A finite double from decimal text, else NULL."""
    return finite_or_null(decimal_value(text))


def parse_time(text) -> Column:
    """A UTC timestamp cut to milliseconds from ISO local date-time text, else NULL."""
    text = _col(text)
    parsed = F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp"))
    return F.timestamp_millis(F.unix_millis(parsed))


def render_time(event_time) -> Column:
    """The shortest ISO text of a millisecond timestamp."""
    return F.regexp_replace(F.date_format(_col(event_time), RENDER_FORMAT), RENDER_TRIM, "")


def row_key(currency, ts) -> Column:
    """The keyed table's row key ``<currency>_<ts>``; NULL if either part is."""
    return F.concat(_col(currency), F.lit("_"), _col(ts))


def reject_reason(value, tokens, price, event_time) -> Column:
    """The first failing check of a line, or NULL for a valid tick."""
    value, tokens = _col(value), _col(tokens)
    return (F.when(value.isNull() | (F.size(tokens) < 3), F.lit(REASON_SHORT))
            .when(_col(price).isNull(), F.lit(REASON_BAD_PRICE))
            .when(_col(event_time).isNull(), F.lit(REASON_BAD_TS)))
