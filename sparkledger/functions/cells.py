"""Conversions of spreadsheet cell values into ledger types, as Column expressions.

A decoded cell is a struct ``(kind, num, text)``: ``kind`` is one of
:data:`CELL_KINDS`, ``num`` the numeric value (serial day number for dates,
days for durations, 0/1 for booleans) and ``text`` the stored literal.

Each conversion has the corrected default and, where legacy ingest did
something else, that behaviour as an option:

* money: the stored literal rounded to the cent, halves away from zero
  (``cents="round"``), or the legacy ``trunc(num * 100)`` in binary floating
  point, which turns 19.99 into 19.98 (``cents="truncate"``);
* dates: the calendar day of the serial whatever the time of day, in the
  workbook's 1900 or 1904 date system (``day="calendar"``), or the legacy
  ``floor(t - 25568.5)``, which moves times from noon onward to the next day
  and ignores the 1904 system (``day="nearest"``);
* durations: days converted to whole milliseconds (``unit="days"``), or the
  legacy reading of the day count itself as milliseconds (``unit="ms"``).

Money that does not fit ``decimal(10,2)`` becomes null here; ingest turns that
into a rejection instead of silently dropping the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkledger.schema import MONEY_LIMIT, MONEY_TYPE_NAME

CELL_KINDS = ("int", "float", "string", "bool", "datetime", "duration", "other")
NUMBER_KINDS = ("int", "float")

# Serial day numbers of 1970-01-01 in the 1900 and 1904 spreadsheet date systems.
EPOCH_SERIAL_1900 = 25569
EPOCH_SERIAL_1904 = 24107
# Offset of the legacy date formula, half a day short of the 1900 epoch.
NEAREST_DAY_OFFSET = 25568.5
MS_PER_DAY = 86_400_000

MONEY_MODES = ("round", "truncate")
DAY_MODES = ("calendar", "nearest")
DURATION_UNITS = ("days", "ms")


def _check(value: str, allowed: tuple[str, ...], what: str) -> str:
    if value not in allowed:
        raise ValueError(f"unknown {what} {value!r}; use one of {allowed}")
    return value


def money_from_text(text: Column) -> Column:
    """The literal read as an exact decimal, rounded to the cent; null if it does not fit."""
    return text.try_cast(MONEY_TYPE_NAME)


def money_from_double(x: Column) -> Column:
    """A double's shortest decimal form rounded to the cent; null if it does not fit."""
    return x.try_cast(MONEY_TYPE_NAME)


def money_truncated(num: Column) -> Column:
    """``num * 100`` in double arithmetic, truncated toward zero, as cents; null beyond 10**10 cents."""
    scaled = num * F.lit(100.0)
    cents = scaled.cast("long")
    fits = F.abs(scaled) < F.lit(float(MONEY_LIMIT * 100))
    return F.when(fits, (cents.cast("decimal(12,0)") / F.lit(100)).cast(MONEY_TYPE_NAME))


def to_money(num: Column, text: Column, cents: str = "round") -> Column:
    """Money of a number cell by the chosen rounding mode."""
    if _check(cents, MONEY_MODES, "cents mode") == "round":
        return money_from_text(text)
    return money_truncated(num)


def serial_to_date(num: Column, date1904: Column | bool = False, day: str = "calendar") -> Column:
    """The date of a serial day number."""
    if _check(day, DAY_MODES, "day mode") == "nearest":
        days = F.floor(num - F.lit(NEAREST_DAY_OFFSET))
    else:
        flag = F.lit(date1904) if isinstance(date1904, bool) else date1904
        epoch = F.when(flag, F.lit(EPOCH_SERIAL_1904)).otherwise(F.lit(EPOCH_SERIAL_1900))
        days = F.floor(num) - epoch
    return F.date_from_unix_date(days.try_cast("int"))


def serial_to_duration_ms(num: Column, unit: str = "days") -> Column:
    """Whole milliseconds of a duration cell, rounded with halves away from zero."""
    if _check(unit, DURATION_UNITS, "duration unit") == "days":
        return F.round(num * F.lit(MS_PER_DAY)).try_cast("long")
    return F.round(num).try_cast("long")


def serial_to_interval(num: Column, unit: str = "days") -> Column:
    """A duration cell as a Spark day-time interval, via its whole milliseconds."""
    seconds = (serial_to_duration_ms(num, unit).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def cell_values(cell: Column, date1904: Column | bool = False) -> dict[str, Column]:
    """Typed values of one decoded cell; only the field of its kind is set."""
    kind, num, text = cell["kind"], cell["num"], cell["text"]
    return {
        "as_long": F.when(kind == "int", num.try_cast("long")),
        "as_bool": F.when(kind == "bool", num != F.lit(0.0)),
        "as_text": F.when(kind == "string", text),
        "as_money": F.when(kind.isin(*NUMBER_KINDS), money_from_text(text)),
        "as_date": F.when(kind == "datetime", serial_to_date(num, date1904)),
        "as_duration_ms": F.when(kind == "duration", serial_to_duration_ms(num)),
    }
