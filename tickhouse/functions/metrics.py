"""Quote metrics: percent change, its rounding, direction and age labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickhouse.functions.parsing import finite_or_null

# Smallest double step above 1, added before rounding so that halves round
# towards plus infinity even after a tiny representation error.
EPSILON = 2.220446049250313e-16

# Relative-time thresholds: (unit, size in milliseconds).
_SECOND = 1000
_MINUTE = 60 * _SECOND
_HOUR = 60 * _MINUTE
_DAY = 24 * _HOUR
# A month is 146097 / 4800 days and a year 146097 / 400 days.
_MONTH_DAYS = 146097 / 4800
_YEAR_DAYS = 146097 / 400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def change_raw(first_price, current_price) -> Column:
    """(current - first) / first * 100; NULL when the first price is zero or the result is no finite number."""
    first, current = _col(first_price), _col(current_price)
    return finite_or_null(F.try_divide(current - first, first) * F.lit(100.0))


def round_half_up(x, places: int = 4) -> Column:
    """Round to ``places`` decimals with halves going towards plus infinity."""
    scale = float(10 ** places)
    scaled = (_col(x) + F.lit(EPSILON)) * F.lit(scale) + F.lit(0.5)
    # Doubles this large have no more decimals; floor would overflow a long.
    return F.when(F.abs(scaled) < F.lit(1e15), F.floor(scaled).cast("double") / F.lit(scale)).otherwise(_col(x))


def direction(raw) -> Column:
    """'up' for a positive unrounded change, 'down' for zero or less."""
    raw = _col(raw)
    return F.when(raw > 0, F.lit("up")).when(raw <= 0, F.lit("down"))


def _round_units(abs_ms: Column, unit_ms: float) -> Column:
    return F.floor(abs_ms / F.lit(float(unit_ms)) + F.lit(0.5))


def age_label(age_ms) -> Column:
    """A relative-time label such as 'a few seconds ago' or 'in 3 hours'."""
    age = _col(age_ms)
    a = F.abs(age).cast("double")
    seconds = _round_units(a, _SECOND)
    minutes = _round_units(a, _MINUTE)
    hours = _round_units(a, _HOUR)
    days = _round_units(a, _DAY)
    months = _round_units(a, _DAY * _MONTH_DAYS)
    years = _round_units(a, _DAY * _YEAR_DAYS)
    text = (F.when(seconds < 45, F.lit("a few seconds"))
            .when(minutes <= 1, F.lit("a minute"))
            .when(minutes < 45, F.concat(minutes.cast("string"), F.lit(" minutes")))
            .when(hours <= 1, F.lit("an hour"))
            .when(hours < 22, F.concat(hours.cast("string"), F.lit(" hours")))
            .when(days <= 1, F.lit("a day"))
            .when(days < 26, F.concat(days.cast("string"), F.lit(" days")))
            .when(months <= 1, F.lit("a month"))
            .when(months < 11, F.concat(months.cast("string"), F.lit(" months")))
            .when(years <= 1, F.lit("a year"))
            .otherwise(F.concat(years.cast("string"), F.lit(" years"))))
    return F.when(age.isNull(), F.lit(None)).when(age >= 0, F.concat(text, F.lit(" ago"))).otherwise(F.concat(F.lit("in "), text))


def clamp_minutes(minutes, default: int = 1, low: int = 1, high: int = 60) -> Column:
    """A request's lookback: the default when NULL, then limited to low..high."""
    return F.least(F.greatest(F.coalesce(_col(minutes), F.lit(default)), F.lit(low)), F.lit(high)).cast("int")
