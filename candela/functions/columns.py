"""Column expressions used across the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def normalize_name_col(name: Column) -> Column:
    """Column-name rule of the cleaner: lower case, each space becomes ``_``, nothing trimmed."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def finite_or_null(c: Column) -> Column:
    """NaN and +/- infinity become null; every other value, 0 included, is kept."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def lenient_day(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """The calendar day written in the first ten characters; anything unparseable is null.

    The time of day and UTC offset that follow are ignored, so the day as written is
    kept whatever the session time zone.
    """
    return F.try_to_date(F.substring(text, 1, 10), fmt)


def empty_to_null(text: Column) -> Column:
    return F.when(F.length(text) > 0, text)


def parse_double(text: Column) -> Column:
    """Price text to double; empty or malformed text is null."""
    return empty_to_null(text).try_cast("double")


def parse_volume(text: Column) -> Column:
    """Integer text, or integral text such as ``123.0``, to bigint; anything else is null."""
    dec = empty_to_null(text).try_cast("decimal(38,6)")
    return F.when(dec == F.floor(dec), dec.cast("bigint"))


def local_day(ts: Column, timezone: Column) -> Column:
    """Calendar day of instant ``ts`` in the IANA ``timezone``, independent of the session zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset; the day is then taken
    from the shifted epoch microseconds with integer arithmetic.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(ts, timezone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def local_day_in_zones(ts: Column, timezone: Column, zones: list[str]) -> Column:
    """``local_day`` with the conversion specialized for each zone named in ``zones``.

    A zone given as a literal is resolved once per task instead of once per row; rows in
    any other zone take the general form. ``zones`` comes from a dimension table, and
    the number of time zones is bounded by the zone database, not by the data.
    """
    out = local_day(ts, timezone)
    for zone in sorted(set(zones), reverse=True):
        out = F.when(timezone == F.lit(zone), local_day(ts, F.lit(zone))).otherwise(out)
    return out


def safe_ratio_minus_one(num: Column, den: Column) -> Column:
    """``num / den - 1``; null when either side is null or ``den`` is 0."""
    return F.try_divide(num, den) - F.lit(1.0)
