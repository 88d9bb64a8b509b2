"""Column expressions that type raw purchase text.

Every helper returns a ``Column`` built from Spark built-ins, so the typing of
a purchase row runs inside whole-stage code generation next to the scan.
Unreadable text never raises: it becomes ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a delimited export uses for a missing value.
NULL_TOKENS = ("NA", "NULL", "null", "N/A")

MICROS_PER_DAY = 86_400_000_000

_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_COUNT_PATTERN = r"^[0-9]+\z"

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """``NULL`` for empty text or one of the missing-value tokens, else the text."""
    c = _col(c)
    return F.when((c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def parse_day_first_date(c: Column | str) -> Column:
    """Day/month/four-digit-year text, leading zeros optional, as a ``DATE``.

    Text of another shape, or a day that is not on the calendar such as
    ``31/02/2024``, gives ``NULL``.
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_time_parts(c: Column | str) -> Column:
    """``[hour, minute, second]`` of ``H:m:s`` text as integers, or ``NULL`` if malformed."""
    c = _col(c)
    return F.when(c.rlike(_TIME_PATTERN), F.transform(F.split(c, ":"), lambda x: x.cast("int")))


def timestamp_at(date: Column | str, parts: Column | str) -> Column:
    """A date at ``[hour, minute, second]``, as ``TIMESTAMP_NTZ``; ``NULL`` if either is missing or out of range."""
    d = _col(date)
    t = _col(parts)
    h, m, s = t.getItem(0), t.getItem(1), t.getItem(2)
    valid = d.isNotNull() & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(
        F.coalesce(valid, F.lit(False)),
        F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, m, s),
    )


def parse_purchase_datetime(date: Column | str, time_text: Column | str) -> Column:
    """A parsed date at a 24-hour ``H:m:s`` time of day, as ``TIMESTAMP_NTZ``.

    ``NULL`` when the date is null or the time is absent, malformed or out of
    range (``25:10:00``, ``8h30``). For whole tables prefer computing the date
    and :func:`parse_time_parts` in one projection and :func:`timestamp_at`
    in the next, so each is evaluated once per row.
    """
    return timestamp_at(date, parse_time_parts(time_text))


def parse_amount(c: Column | str) -> Column:
    """Money text as ``DECIMAL(18,2)``.

    Only an optional minus, digits, and optionally a point with one or two
    digits are read. A decimal comma, currency text, ``NaN`` or empty text
    gives ``NULL``, as does an amount too large for the type.
    """
    c = _col(c)
    return F.when(c.rlike(_AMOUNT_PATTERN), c.try_cast(MONEY))


def parse_count(c: Column | str) -> Column:
    """Digit-only text as ``INT``; anything else is ``NULL``."""
    c = _col(c)
    return F.when(c.rlike(_COUNT_PATTERN), c.try_cast("int"))


def route_key(origin: Column | str, destination: Column | str, sep: str = " - ") -> Column:
    """Directional route name, exactly as the places are written.

    ``concat`` (not ``concat_ws``) so that a missing place gives a missing route.
    """
    return F.concat(_col(origin), F.lit(sep), _col(destination))


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when ``end`` is earlier).

    18:00 the day before gives 0 and 06:00 on the day gives -1, unlike
    ``datediff`` (calendar days) or ``timestampdiff(DAY)`` (truncation).
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Round halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), scale)


def map_labels(c: Column | str, mapping: dict, default: Column | None = None) -> Column:
    """Replace values by ``mapping``; unmapped values pass through as text."""
    c = _col(c)
    out = default if default is not None else c.cast("string")
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)).otherwise(out)
    return out
