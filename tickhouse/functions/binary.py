"""Binary cell values: prices as 8-byte big-endian IEEE 754 doubles, text as UTF-8.

Spark has no cast between a double and its bytes, so both directions go
through the raw 64-bit pattern with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_MASK = 4503599627370495  # 2^52 - 1
_IMPLICIT_BIT = 4503599627370496  # 2^52


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_to_bytes(price) -> Column:
    """The 8 big-endian bytes of a double's stored bit pattern; NULL stays NULL."""
    bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), _col(price)).cast("bigint")
    return F.when(_col(price).isNotNull(), F.unhex(F.lpad(F.hex(bits), 16, "0")))


def bytes_to_double(value) -> Column:
    """A finite double from exactly 8 big-endian bytes; NULL for any other length, NaN or infinity."""
    value = _col(value)
    bits = F.conv(F.hex(value), 16, -10).cast("bigint")
    exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(2047))
    mantissa = bits.bitwiseAND(F.lit(_MANTISSA_MASK))
    sign = F.when(bits < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    significand = F.when(exponent == 0, mantissa).otherwise(mantissa + F.lit(_IMPLICIT_BIT)).cast("double")
    magnitude = significand * F.pow(F.lit(2.0), (F.greatest(exponent, F.lit(1)) - F.lit(1075)).cast("double"))
    return F.when((F.octet_length(value) == 8) & (exponent != 2047), sign * magnitude)


def text_to_bytes(text) -> Column:
    """UTF-8 bytes of a text."""
    return F.encode(_col(text), "UTF-8")


def bytes_to_text(value) -> Column:
    """Text of UTF-8 bytes; NULL if they are no valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))
