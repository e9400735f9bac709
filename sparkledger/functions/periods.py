"""Time buckets for period reports.

Every grain is a tumbling window: windows do not overlap, each is labelled by
its first day, and a date belongs to the window ``[start, next start)``.  The
bucket is a plain date expression, so grouping by it is an ordinary hash
aggregate with partial (map-side) aggregation and no sort.

* ``weekly``: weeks starting on Monday.
* ``biweekly``: 14-day windows on a fixed grid through an anchor Monday
  (default 1970-01-05), so every account shares the same fortnights.
* ``monthly``: calendar months.
* ``quarterly``: **four**-month windows starting in January, May and
  September, three a year.  This is the ledger's historical meaning of
  "quarterly"; use ``calendar_quarter`` for three-month quarters.
* ``calendar_quarter``: January, April, July and October quarters.
"""

from __future__ import annotations

import datetime as dt
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monday that anchors the default fortnight grid.
DEFAULT_ANCHOR = dt.date(1970, 1, 5)


class Grain(str, Enum):
    WEEKLY = "weekly"
    BIWEEKLY = "biweekly"
    MONTHLY = "monthly"
    QUARTERLY = "quarterly"
    CALENDAR_QUARTER = "calendar_quarter"

    @classmethod
    def parse(cls, value: "Grain | str") -> "Grain":
        try:
            return cls(value)
        except ValueError:
            raise ValueError(f"unknown grain {value!r}; use one of {[g.value for g in cls]}") from None


ALL_GRAINS = tuple(Grain)


def _as_col(date: Column | str) -> Column:
    return F.col(date) if isinstance(date, str) else date


def days_window_start(date: Column | str, days: int, anchor: dt.date | Column) -> Column:
    """Start of the ``days``-long window holding ``date`` on a grid through ``anchor``."""
    d = _as_col(date)
    a = F.lit(anchor) if isinstance(anchor, dt.date) else anchor
    return F.date_sub(d, F.pmod(F.datediff(d, a), F.lit(days)).cast("int"))


def period_start(date: Column | str, grain: Grain | str, anchor: dt.date = DEFAULT_ANCHOR) -> Column:
    """The first day of the ``grain`` window holding ``date`` (a DateType column)."""
    d = _as_col(date)
    g = Grain.parse(grain)
    if g is Grain.WEEKLY:
        return F.trunc(d, "week")
    if g is Grain.BIWEEKLY:
        return days_window_start(d, 14, anchor)
    if g is Grain.MONTHLY:
        return F.trunc(d, "month")
    if g is Grain.QUARTERLY:
        return F.add_months(F.trunc(d, "month"), -F.pmod(F.month(d) - 1, F.lit(4)))
    return F.trunc(d, "quarter")
