"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. None depends on the session time zone:
local dates come from the wall-clock text and durations from the UTC instant
that the text's own offset gives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseframe.functions import vocab

# Export time text: local wall time followed by the UTC offset in force.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}\z"
# A number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"

# Exact decimal used for sums that must not depend on summation order.
EXACT_DECIMAL = "decimal(38,14)"
# Larger values are summed as doubles beside the exact sum.
EXACT_BELOW = 1e18


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time text


def is_time_text(text: str | Column) -> Column:
    """True when the text has the exact 'YYYY-MM-DD HH:MM:SS +HHMM' shape."""
    return F.coalesce(col(text).rlike(TIME_TEXT_PATTERN), F.lit(False))


def parse_time(text: str | Column) -> Column:
    """Parse a time text once into struct<local: TIMESTAMP_NTZ, epoch: BIGINT, offset: STRING>.

    ``local`` is the wall-clock time as written, ``epoch`` the UTC instant in
    whole seconds (wall time minus the text's own offset) and ``offset`` the
    trailing '+HHMM'. All three are null when the text does not have the exact
    shape or names an impossible date or time. Only a shape check, string
    slicing, casts and integer arithmetic are used, so the session time zone
    never enters (wall times inside a daylight-saving gap of the session's
    zone included); every field derives from one shared ``local`` value,
    which subexpression elimination evaluates once per row.
    """
    t = col(text)
    local = F.when(is_time_text(t), F.substring(t, 1, 19).try_cast("timestamp_ntz"))
    sign = F.when(F.substring(t, 21, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (F.substring(t, 22, 2).try_cast("int") * 60 + F.substring(t, 24, 2).try_cast("int"))
    # Wall-clock seconds from the text's own digits (validated by the cast
    # above): no function that could consult the session time zone is used.
    wall = (F.unix_date(F.to_date(local)).cast("long") * 86400
            + F.substring(t, 12, 2).try_cast("long") * 3600
            + F.substring(t, 15, 2).try_cast("long") * 60 + F.substring(t, 18, 2).try_cast("long"))
    epoch = wall - offset_minutes.cast("long") * 60
    return F.struct(local.alias("local"), epoch.alias("epoch"),
                    F.when(local.isNotNull(), F.substring(t, 21, 5)).alias("offset"))


def is_readable_time(text: str | Column) -> Column:
    """True when a time text parses (see :func:`parse_time`)."""
    return parse_time(text)["local"].isNotNull()


def time_instant(text: str | Column) -> Column:
    """UTC instant (TIMESTAMP) of a time text, or null when it cannot be read."""
    return F.timestamp_seconds(parse_time(text)["epoch"])


def local_time(text: str | Column) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of a time text, or null when unreadable."""
    return parse_time(text)["local"]


def epoch_seconds(text: str | Column) -> Column:
    """Whole seconds since the epoch of a time text's instant, or null."""
    return parse_time(text)["epoch"]


def utc_offset(text: str | Column) -> Column:
    """The trailing '+HHMM' of a readable time text, or null."""
    return parse_time(text)["offset"]


def local_date(text: str | Column) -> Column:
    """Local calendar date of a time text, no sleep shift; null when unreadable."""
    return F.to_date(local_time(text))


def shift_hours(ts: Column, hours: int, when: Column) -> Column:
    """Move a local time forward by whole hours on rows where ``when`` holds."""
    return F.when(when, ts + F.make_dt_interval(F.lit(0), F.lit(hours))).otherwise(ts)


# ----------------------------------------------------------------- numbers


def is_number(text: str | Column) -> Column:
    return F.coalesce(col(text).rlike(NUMBER_PATTERN), F.lit(False))


def number(text: str | Column) -> Column:
    """The text as a double when it is a number, else null."""
    t = col(text)
    return F.when(is_number(t), t.try_cast("double"))


def rint(x: Column) -> Column:
    """Round half to even to a whole number (stays a double)."""
    return F.rint(x)


def round1(x: Column) -> Column:
    """Round to one decimal, half to even: rint(10x) / 10."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def whole_minutes(text: str | Column) -> Column:
    """Duration text rounded half to even to a whole number (BIGINT), null if unreadable."""
    return rint(number(text)).try_cast("long")


def exact(x: Column) -> Column:
    """Cast a double to the exact decimal used for order-independent sums."""
    return x.cast(EXACT_DECIMAL)


def exact_sum(x: Column, whole: bool = False) -> Column:
    """Sum of a double column, as a double: exact for values below ``EXACT_BELOW``, to which larger ones are added.

    ``whole`` rounds the sum half to even.
    """
    small = F.sum(F.when(F.abs(x) < EXACT_BELOW, exact(x)))
    small = (F.bround(small, 0) if whole else small).cast("double")
    large = F.sum(F.when(F.abs(x) >= EXACT_BELOW, x))
    return F.when(small.isNull(), large).otherwise(small + F.coalesce(large, F.lit(0.0)))


# -------------------------------------------------------------------- text


def strip_prefix(text: str | Column, length: int) -> Column:
    """Drop the first ``length`` characters, whatever they are (null stays null)."""
    t = col(text)
    return F.substring(t, length + 1, 1 << 30)


def record_kind(type_text: str | Column = "type") -> Column:
    """Record type without its 24-character identifier prefix."""
    return strip_prefix(type_text, vocab.RECORD_TYPE_PREFIX_LEN)


def activity_name(type_text: str | Column = "workout_activity_type") -> Column:
    """Workout activity without its 21-character prefix."""
    return strip_prefix(type_text, vocab.ACTIVITY_PREFIX_LEN)


def relabel(c: str | Column, mapping: dict[str, str]) -> Column:
    """Exact-match relabelling of text values; other values pass unchanged."""
    out = col(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(out == F.lit(old), F.lit(new)) if expr is None
                else expr.when(out == F.lit(old), F.lit(new)))
    return out if expr is None else expr.otherwise(out)


def is_sleep_value(value: str | Column, sleep_values: Iterable[str] = vocab.SLEEP_VALUES) -> Column:
    return F.coalesce(col(value).isin(list(sleep_values)), F.lit(False))


def split_number_unit(text: str | Column) -> tuple[Column, Column]:
    """Split 'number unit' text at its first space; the unit is null without a space."""
    t = col(text)
    parts = F.split(t, " ", 2)
    head = F.when(t.isNotNull(), F.get(parts, 0))
    unit = F.get(parts, 1)
    return head, unit


# ---------------------------------------------------------------- calendar


def weekday_name(d: str | Column) -> Column:
    """Full English day name, Monday to Sunday."""
    return F.date_format(col(d), "EEEE")


def week_ending(d: str | Column) -> Column:
    """The Sunday on or after the date (the date itself on Sundays)."""
    c = col(d)
    return F.date_add(c, F.lit(6) - F.weekday(c))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


# ------------------------------------------------------------ nested arrays


def last_matching(array: str | Column, predicate) -> Column:
    """Last element of an array that satisfies ``predicate``, or null."""
    return F.try_element_at(F.filter(col(array), predicate), F.lit(-1))
