"""Time expressions on zone-less (``timestamp_ntz``) market stamps.

Every expression here works on wall-clock market time and never passes through
the session time zone, so results do not change with
``spark.sql.session.timeZone``. Buckets are computed from microseconds since a
zone-less epoch with exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmarket.config import INTERVAL_MINUTES

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_MINUTE = 60_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``YYYY-MM-DD HH:MM:SS`` text."""
    text = str(text).replace("/", "-").replace("T", " ")
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def epoch_micros(ts) -> Column:
    """Microseconds from the zone-less epoch to ``ts``."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col_(ts))


def from_epoch_micros(us) -> Column:
    return F.timestamp_add("MICROSECOND", col_(us), F.expr(_EPOCH))


def minus_minutes(ts, minutes: int) -> Column:
    return col_(ts) - F.expr(f"INTERVAL {int(minutes)} MINUTES")


def plus_minutes(ts, minutes: int) -> Column:
    return col_(ts) + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def interval_start(ts) -> Column:
    """Start of the dispatch interval whose end is ``ts``."""
    return minus_minutes(ts, INTERVAL_MINUTES)


def floor_to(ts, minutes: int) -> Column:
    """Latest stamp at or before ``ts`` on a grid of ``minutes`` from midnight."""
    step = int(minutes) * MICROS_PER_MINUTE
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, F.lit(step)))


def ceil_to(ts, minutes: int) -> Column:
    """Earliest stamp at or after ``ts`` on a grid of ``minutes`` from midnight."""
    step = int(minutes) * MICROS_PER_MINUTE
    us = epoch_micros(ts)
    rem = F.pmod(us, F.lit(step))
    return from_epoch_micros(F.when(rem == 0, us).otherwise(us - rem + step))


def trading_date(ts) -> Column:
    """Calendar date of the interval's start (the stamp minus one interval)."""
    return F.to_date(interval_start(ts))


def month_start(ts_or_date) -> Column:
    """First day of the calendar month holding the given stamp or date."""
    return F.trunc(F.to_date(col_(ts_or_date)), "month")


def trading_month(ts) -> Column:
    """First day of the month holding the interval's start."""
    return month_start(interval_start(ts))


def time_bucket(ts, minutes: int = 60) -> Column:
    """Start of the bucket of ``minutes`` (an hour by default) holding the interval's start."""
    return floor_to(interval_start(ts), minutes)


def interval_energy(power) -> Column:
    """Energy in MWh of one dispatch interval at ``power`` MW: power x 5 / 60."""
    return col_(power) * F.lit(float(INTERVAL_MINUTES)) / F.lit(60.0)
