"""Calendar parts of an epoch-seconds column, computed without the session time zone.

Every part is derived from integer arithmetic on the epoch and from a
``DateType`` built with ``date_from_unix_date``, so the result is the UTC
calendar whatever ``spark.sql.session.timeZone`` says, and all of it stays
inside whole-stage code generation. A null epoch gives null in every part.
"""

from __future__ import annotations

from datetime import datetime, timezone

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# The eight calendar parts the nine-input network takes after carpark_id, in order.
CALENDAR_PARTS = ("dayOfWeek", "dayOfMonth", "weekOfMonth", "year", "month", "hour", "minute", "second")

# The compact parts of the refined export, in order.
REFINED_PARTS = ("dayOfWeek", "year", "month", "timeOfDay")

ALL_PARTS = CALENDAR_PARTS + ("timeOfDay",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_of_day(epoch: Column | str) -> Column:
    """Seconds since UTC midnight, 0 to 86399, also for negative epochs."""
    return F.pmod(_col(epoch).cast("long"), F.lit(SECONDS_PER_DAY))


def utc_date(epoch: Column | str) -> Column:
    """The UTC calendar date of an epoch in seconds."""
    e = _col(epoch).cast("long")
    days = ((e - seconds_of_day(e)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp instant; timestamps pass through unchanged."""
    return _col(c).cast("timestamp")


def day_of_week(epoch: Column | str) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(utc_date(epoch))


def day_of_month(epoch: Column | str) -> Column:
    return F.dayofmonth(utc_date(epoch))


def week_of_month(epoch: Column | str) -> Column:
    """Calendar week in the month, 1 to 6: weeks start on Sunday and week 1 holds the 1st."""
    d = utc_date(epoch)
    first_dow = F.dayofweek(F.trunc(d, "MM"))
    return (F.floor((F.dayofmonth(d) + first_dow - F.lit(2)) / F.lit(7)) + F.lit(1)).cast("int")


def year(epoch: Column | str) -> Column:
    return F.year(utc_date(epoch))


def month(epoch: Column | str) -> Column:
    return F.month(utc_date(epoch))


def hour(epoch: Column | str) -> Column:
    return F.floor(seconds_of_day(epoch) / F.lit(3600)).cast("int")


def minute(epoch: Column | str) -> Column:
    return F.floor(F.pmod(seconds_of_day(epoch), F.lit(3600)) / F.lit(60)).cast("int")


def second(epoch: Column | str) -> Column:
    return F.pmod(seconds_of_day(epoch), F.lit(60)).cast("int")


def time_of_day(epoch: Column | str) -> Column:
    """Clock time as the integer HHMM: 12:34 gives 1234, 00:05 gives 5."""
    return (hour(epoch) * F.lit(100) + minute(epoch)).cast("int")


PART_FUNCTIONS = {
    "dayOfWeek": day_of_week,
    "dayOfMonth": day_of_month,
    "weekOfMonth": week_of_month,
    "year": year,
    "month": month,
    "hour": hour,
    "minute": minute,
    "second": second,
    "timeOfDay": time_of_day,
}


def calendar_columns(epoch: Column | str, parts: Sequence[str] = CALENDAR_PARTS) -> dict[str, Column]:
    """Named calendar-part expressions of ``epoch``, as integers, in the order given."""
    unknown = [p for p in parts if p not in PART_FUNCTIONS]
    if unknown:
        raise ValueError(f"unknown calendar parts: {unknown}")
    return {p: PART_FUNCTIONS[p](epoch).cast("int") for p in parts}


def with_calendar(df: DataFrame, epoch_col: str, parts: Sequence[str] = CALENDAR_PARTS, drop: bool = True) -> DataFrame:
    """Append calendar parts of ``epoch_col`` in one projection, optionally dropping the time column."""
    out = df.withColumns(calendar_columns(epoch_col, parts))
    return out.drop(epoch_col) if drop else out


def utc_instant(text: str):
    """A timestamp literal for ``text`` read as UTC wall-clock time, whatever the session zone."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))
