"""Time expressions. Days are UTC calendar days, whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (whole or fractional) to a timestamp."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


def epoch_to_day(c: Column | str) -> Column:
    """The UTC calendar day of epoch seconds, exact for negative and fractional values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(col / F.lit(86400)).cast("int"))


def floor_seconds(c: Column | str) -> Column:
    """Whole seconds (floor) of fractional epoch seconds."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col).cast("bigint")


def parse_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def day_number(c: Column | str) -> Column:
    """Days since 1970-01-01, the x axis of trend lines."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month and day of a date, as a mapping for ``withColumns``."""
    col = F.col(c) if isinstance(c, str) else c
    return {"year": F.year(col), "month": F.month(col), "day": F.dayofmonth(col)}
