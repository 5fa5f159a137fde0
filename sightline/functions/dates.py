"""Survey date parsing and the calendar parts derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.common import as_column

# A survey date is ISO text, optionally with a time of day; anything else
# (other orders, month names, empty text) is not a date.
DATE_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def parse_survey_date(col: Column | str) -> Column:
    """Parse survey date text to a zone-less timestamp; bad text gives NULL.

    The text must have exactly the ISO shape; the cast then rejects impossible
    calendar dates such as 2018-02-30. Casting to ``timestamp_ntz`` avoids any
    session time zone or daylight-saving shift.
    """
    c = as_column(col)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def month_number(ts: Column | str) -> Column:
    return F.month(as_column(ts))


def month_name(ts: Column | str) -> Column:
    """Full English month name, such as ``June``."""
    return F.date_format(as_column(ts), "MMMM")


def season(month: Column | str) -> Column:
    """Meteorological season of a month number; NULL stays NULL.

    December to February is Winter, March to May Spring, June to August Summer,
    and September to November Fall. The year is not consulted, so December
    stays in the Winter of its own year.
    """
    m = as_column(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isNotNull(), F.lit("Fall"))
    )


def calendar_day(ts: Column | str) -> Column:
    """The date part of a timestamp."""
    return F.to_date(as_column(ts))
