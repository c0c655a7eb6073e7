"""Day-first timestamp parsing.

Sensor exports write local reading times as ``dd-MM-yyyy HH:mm``; older firmware
writes ``d/M/yyyy H:mm``.  Both are accepted after trimming spaces: one- or
two-digit day, month and hour, a four-digit year and a two-digit minute, with
one separator used throughout.  Anything else -- impossible calendar dates,
ISO text, ``NA``, empty or null -- becomes null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day, separator, month, (same separator), year, hour, minute
DAY_FIRST_PATTERN = r"^(\d{1,2})([-/])(\d{1,2})\2(\d{4}) (\d{1,2}):(\d{2})\z"


def _days_in_month(year: Column, month: Column) -> Column:
    """Days of ``month`` (1-12) in ``year`` of the proleptic Gregorian calendar."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def parse_day_first(text: Column | str) -> Column:
    """Parse day-first text to ``timestamp_ntz``; null when it is not a real minute.

    One regular-expression test validates the shape; the fields are then cut
    at the separators.  Impossible dates (31 February) are rejected by
    arithmetic before the timestamp is built, so no row takes the slow
    exception path of a failed datetime construction.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    fields = F.split(F.translate(t, "/: ", "---"), "-")

    def part(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i)).try_cast("int")

    day, month, year, hour, minute = (part(i) for i in range(1, 6))
    real = (
        t.rlike(DAY_FIRST_PATTERN)
        & year.between(1, 9999)
        & month.between(1, 12)
        & day.between(F.lit(1), _days_in_month(year, month))
        & hour.between(0, 23)
        & minute.between(0, 59)
    )
    return F.when(real, F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))
