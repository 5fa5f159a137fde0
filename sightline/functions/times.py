"""Time-of-day parsing and observation durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.common import as_column

# hours:minutes or hours:minutes:seconds, each field one or two digits, with
# the ranges (hours 0-23, minutes and seconds 0-59) checked by the pattern.
TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9])?\z"


def parse_time_of_day(col: Column | str) -> Column:
    """Read time text as a zero-padded ``HH:mm:ss`` string, else NULL.

    Accepts ``H:m`` and ``H:m:s`` with one- or two-digit fields, hours 0 to 23
    and minutes and seconds 0 to 59; missing seconds are 00. Text is not
    trimmed first, so surrounding spaces make it invalid, as do ``24:00``,
    ``7:05 AM``, ``0640`` and full date-time text. One pattern match decides
    validity; the fields are then padded as text.
    """
    c = as_column(col)

    def field(i: int) -> Column:
        return F.lpad(F.split_part(c, F.lit(":"), F.lit(i)), 2, "0")

    seconds = F.when(F.split_part(c, F.lit(":"), F.lit(3)) == "", F.lit("00")).otherwise(field(3))
    return F.when(c.rlike(TIME_PATTERN), F.concat_ws(":", field(1), field(2), seconds))


def minute_of_day(hhmmss: Column | str) -> Column:
    """Minutes since midnight of an ``HH:mm:ss`` string, seconds dropped."""
    c = as_column(hhmmss)
    return F.substring(c, 1, 2).try_cast("int") * 60 + F.substring(c, 4, 2).try_cast("int")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """End minus start in whole minutes of the day; NULL if negative or unknown.

    Seconds are dropped on each side before subtracting, zero is a valid
    duration and there is no wrap past midnight.
    """
    d = minute_of_day(end) - minute_of_day(start)
    return F.when(d >= 0, d).cast("int")
