"""Point counts, sessions, quantiles and names against plain Python over the same cleaned rows."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from builders import forest, grassland, park_units
from conftest import data_dir
from sightline import jobs
from sightline.plans import fieldwork, names
from sightline.plans.cleaning import clean_observations
from sightline.plans.consolidate import consolidate


@pytest.fixture(scope="module")
def obs(spark):
    return jobs.cleaned_observations(spark, data_dir("odd")).cache()


def _cleaned(spark, *rows):
    return clean_observations(consolidate({"Forest": forest(spark, *rows), "Grassland": grassland(spark, {"Observer": None})}), park_units(spark))


def test_sessions_equal_a_sequential_pass(obs):
    days = defaultdict(list)
    for r in obs.where("Observer is not null and Date is not null and End_Time >= Start_Time").collect():
        days[r.Observer, r.Date.date()].append(r)
    second = lambda t: int(t[:2]) * 3600 + int(t[3:5]) * 60 + int(t[6:])
    expected = set()
    for (observer, day), rows in days.items():
        sessions = []
        for r in sorted(rows, key=lambda r: r.Start_Time):
            if not sessions or second(r.Start_Time) - max(second(x.End_Time) for x in sessions[-1]) > 1800:
                sessions.append([])
            sessions[-1].append(r)
        for s in sessions:
            start, end = min(r.Start_Time for r in s), max(r.End_Time for r in s)
            plots = {(r.Location_Type, r.Plot_Name) for r in s if r.Plot_Name is not None}
            expected.add((observer, day, start, end, second(end) // 60 - second(start) // 60, len(plots), len(s)))
    assert {tuple(r) for r in fieldwork.observer_sessions(obs).collect()} == expected


def test_sessions_end_after_a_pause_to_the_second(spark):
    times = [("07:00:00", "08:00:00"), ("07:10:00", "07:20:00"), ("08:30:00", "08:30:00"), ("09:00:01", "09:10:00")]
    rows = _cleaned(spark, *[{"Start_Time": a, "End_Time": b} for a, b in times])
    assert sorted((r.session_start, r.session_end) for r in fieldwork.observer_sessions(rows).collect()) == [("07:00:00", "08:30:00"), ("09:00:01", "09:10:00")]


def test_quantiles_lie_within_one_percent_of_ranks(obs):
    groups = defaultdict(list)
    for r in obs.select("Location_Type", "Admin_Unit_Sheet", "Temperature", "Humidity").collect():
        for measure in ("Temperature", "Humidity"):
            if r[measure] is not None:
                groups[r.Location_Type, r.Admin_Unit_Sheet, measure].append(float("inf") if r[measure] != r[measure] else r[measure])
    found = fieldwork.weather_quantiles(obs).collect()
    assert len(found) == len(groups)
    for r in found:
        values = groups[r.Location_Type, r.Admin_Unit_Sheet, r.measure]
        assert r.readings == len(values)
        for name, share in fieldwork.SHARES.items():
            at = float("inf") if r[name] != r[name] else r[name]
            assert sum(v < at for v in values) <= (share + 0.01) * len(values) and sum(v <= at for v in values) >= (share - 0.01) * len(values)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("made_up", [False, True])
def test_misspelt_names_are_all_close_pairs(spark, obs, made_up):
    if made_up:
        close = ["A", "", "ab", "Élan Noir", "Élan noir", "élan nior", "elan noirs", "Bo Ash", "Bo Ashe", "Ob Ash", "bo ash", "Bo  Ashes", "aaaa", "aaaaaa", "aaaaaaa"]
        obs = _cleaned(spark, *[{"Observer": name, "Visit": i} for name in close for i in range(1 + len(name) % 3)])
    rows = obs.select(names.NAME_FIELDS).collect()
    expected = {}
    for field in names.NAME_FIELDS:
        counts = Counter(r[field] for r in rows if r[field] is not None)
        for a, b in combinations(sorted(counts, key=lambda n: (counts[n], n)), 2):
            distance = _distance(*(unicodedata.normalize("NFC", x.lower()) for x in (a, b)))
            if distance <= 2:
                expected[field, a, b] = (distance, counts[a], counts[b])
    found = names.likely_misspelt_names(obs).collect()
    assert {(r.field, r.name, r.likely_name): (r.distance, r.name_rows, r.likely_rows) for r in found} == expected and len(found) == len(expected)
    assert expected or not made_up
