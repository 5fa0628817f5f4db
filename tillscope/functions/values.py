"""Column expressions that read numbers, times and flags from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Wall-clock times as the transactions stage writes them.
STAGE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

# Spellings of a true excise flag, after trimming and lower-casing.
TRUE_SPELLINGS = ["true", "1", "yes"]


def plain_decimal(col: Column | str) -> Column:
    """Text holding a plain decimal number (white space around it allowed) as a double."""
    number = strip_ws(col)
    return F.when(number.rlike(PLAIN_DECIMAL), number.try_cast("double"))


def dotted_amount(col: Column | str) -> Column:
    """A receipt amount with dots as thousands separators, as a whole number.

    Dots are dropped, never read as decimals; nothing left reads as 0.
    """
    digits = F.replace(col, F.lit("."), F.lit(""))
    return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def stage_wallclock(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time, as timestamp_ntz."""
    col = F.col(col) if isinstance(col, str) else col

    def part(start: int, length: int) -> Column:
        return F.substring(col, start, length).cast("int")

    real = col.rlike(STAGE_TIME) & (part(18, 2) < 60)
    return F.when(
        real, F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    )


def receipt_wallclock(day: Column, month: Column, year2: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Receipt header time from two-digit fields; years 69-99 are 19xx.

    Second 60 rolls into the next minute; impossible times are null.
    """
    yy = year2.try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    return F.try_make_timestamp_ntz(
        year,
        month.try_cast("int"),
        day.try_cast("int"),
        hour.try_cast("int"),
        minute.try_cast("int"),
        second.try_cast("int"),
    )


def excise_flag_from_text(col: Column | str) -> Column:
    """True exactly for ``true``, ``1`` or ``yes`` (trimmed, any case); null is false."""
    return F.coalesce(F.lower(strip_ws(col)).isin(TRUE_SPELLINGS), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
