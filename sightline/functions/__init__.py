"""Column functions: ``Column -> Column`` building blocks for cleaning and analysis."""

from sightline.functions.binning import (
    bin_lower_edge_right_closed,
    equal_width_bin_start,
    right_closed_label,
)
from sightline.functions.dates import calendar_day, month_name, month_number, parse_survey_date, season
from sightline.functions.text import label_with_initial, strip_text
from sightline.functions.times import duration_minutes, minute_of_day, parse_time_of_day

__all__ = [
    "bin_lower_edge_right_closed",
    "calendar_day",
    "duration_minutes",
    "equal_width_bin_start",
    "label_with_initial",
    "minute_of_day",
    "month_name",
    "month_number",
    "parse_survey_date",
    "parse_time_of_day",
    "right_closed_label",
    "season",
    "strip_text",
]
