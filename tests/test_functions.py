"""Column functions on literal values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sightline.functions import (
    bin_lower_edge_right_closed,
    duration_minutes,
    equal_width_bin_start,
    month_name,
    parse_survey_date,
    parse_time_of_day,
    right_closed_label,
    season,
    strip_text,
)
from sightline.schema import TEMPERATURE_BIN_EDGES


def _col(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_survey_dates(spark):
    values = ["2018-05-07", "2018-05-07 00:00:00", "2018-02-30", "31/05/2019", "June 3 2020", "", None,
              "2018-5-7", "2018-05-07 24:00:00", "2018-05-07T00:00:00", " 2018-05-07", "2018-05-07\n", "TBD"]
    got = _col(spark, values, "string", parse_survey_date)
    assert got[:2] == [dt.datetime(2018, 5, 7), dt.datetime(2018, 5, 7)]
    assert got[2:] == [None] * (len(values) - 2)


def test_month_name_and_season(spark):
    ts = [dt.datetime(2018, m, 1) for m in (12, 2, 3, 8, 9)] + [None]
    assert _col(spark, ts, "timestamp_ntz", month_name) == ["December", "February", "March", "August",
                                                             "September", None]
    months = [12, 2, 3, 8, 9, None]
    assert _col(spark, months, "int", season) == ["Winter", "Winter", "Spring", "Summer", "Fall", None]


def test_time_of_day(spark):
    values = ["07:05:30", "7:05", "24:00", "7:05 AM", "0640", "dawn", "", " 7:05", "06:61", "0:0", "7:5:3",
              "2018-05-07 07:00:00", None]
    assert _col(spark, values, "string", parse_time_of_day) == [
        "07:05:30", "07:05:00", None, None, None, None, None, None, None, "00:00:00", "07:05:03", None, None]


def test_duration_drops_seconds_and_never_wraps(spark):
    df = spark.createDataFrame(
        [("07:00:59", "07:01:00"), ("07:00:45", "07:00:15"), ("23:55:00", "00:05:00"), (None, "07:00:00")],
        "s string, e string",
    )
    assert [r[0] for r in df.select(duration_minutes("s", "e")).collect()] == [1, 0, None, None]


def test_strip_keeps_blank_as_empty(spark):
    values = [None, "  ", "\tMale", "Visual　", "\xa0B. Name", "in ner", "​zero-width"]
    assert _col(spark, values, "string", strip_text) == [None, "", "Male", "Visual", "B. Name", "in ner",
                                                          "​zero-width"]


def test_right_closed_temperature_bins(spark):
    lows = _col(spark, [10.0, 10.1, 13.0, 37.0, 37.1, None], "double",
                lambda c: bin_lower_edge_right_closed(c, TEMPERATURE_BIN_EDGES))
    assert lows == [None, 10, 10, 34, None, None]
    labels = _col(spark, [10, 34], "int", lambda c: right_closed_label(c, 3))
    assert labels == ["(10, 13]", "(34, 37]"]


def test_equal_width_bins_start_at_multiples(spark):
    assert _col(spark, [-5.0, -0.5, 0.0, 4.99, 100.0, 999.0], "double",
                lambda c: equal_width_bin_start(c, 5.0)) == [-5.0, -5.0, 0.0, 0.0, 100.0, 995.0]
