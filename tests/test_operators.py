"""Generic operators on small literal frames (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from sightline.operators.aggregations import crosstab_over_domain, histogram, histograms
from sightline.operators.joins import align_to_domain, lookup_enrich
from sightline.operators.ranking import order_by_category, top_k, top_n_per_group
from sightline.operators.sets import drop_exact_duplicates, one_of_equal_rows


def test_align_to_domain_keeps_order_and_marks_absent_labels(spark):
    df = spark.createDataFrame([("b", 2), ("z", 9), ("a", 1)], "k string, n long")
    assert [tuple(r) for r in align_to_domain(df, "k", ["a", "b", "c"], drop_absent=False).collect()] == [
        ("a", 1), ("b", 2), ("c", None)]
    assert [tuple(r) for r in align_to_domain(df, "k", ["c", "b", "a"], drop_absent=True).collect()] == [
        ("b", 2), ("a", 1)]


def test_crosstab_over_domain(spark):
    df = spark.createDataFrame([("x", "F"), ("x", "F"), ("y", "G"), ("w", "F")], "k string, h string")
    got = [tuple(r) for r in crosstab_over_domain(df, "k", ["y", "x", "v"], "h", ["F", "G"]).collect()]
    assert got == [("y", 0, 1), ("x", 2, 0), ("v", None, None)]


def test_histograms_match_single_histograms(spark):
    df = spark.createDataFrame([("F", 1.5, 99.0), ("F", -0.5, None), ("G", None, 100.0)], "h string, t double, u double")
    many = {tuple(r) for r in histograms(df, {"t": 1.0, "u": 5.0}, ["h"]).collect()}
    single = {("t", *r) for r in histogram(df, "t", ["h"], 1.0).select("h", "bin_lo", "bin_hi", "count").collect()}
    single |= {("u", *r) for r in histogram(df, "u", ["h"], 5.0).select("h", "bin_lo", "bin_hi", "count").collect()}
    assert many == single == {("t", "F", 1.0, 2.0, 1), ("t", "F", -1.0, 0.0, 1), ("u", "F", 95.0, 100.0, 1),
                              ("u", "G", 100.0, 105.0, 1)}


def test_rankings_and_category_order(spark):
    df = spark.createDataFrame([("g", "a", 3), ("g", "b", 3), ("g", "c", 1), ("h", None, 5)], "g string, k string, n long")
    order = [F.col("n").desc(), F.col("k").asc_nulls_last()]
    assert [r.k for r in top_n_per_group(df, ["g"], order, 1).orderBy("g").collect()] == ["a", None]
    assert [r.k for r in top_k(df, order, 2).collect()] == [None, "a"]
    assert [r.k for r in order_by_category(df, "k", ["c", "a"]).collect()] == ["c", "a", "b", None]


def test_lookup_keeps_misses(spark):
    facts = spark.createDataFrame([("A",), ("B",), (None,)], "code string")
    dim = spark.createDataFrame([("A", "Alpha")], "c string, name string")
    got = {r.code: r.label for r in lookup_enrich(facts, dim, "code", "c", "name", "label").collect()}
    assert got == {"A": "Alpha", "B": None, None: None}


def test_repeats_are_dropped_whatever_their_text_holds(spark):
    # Made up for the test: text with quotes, brackets, control characters and line breaks.
    texts = [None, "", " ", "null", '["a",null]', 'a"b\\', "a\nb\r\t", "\x01\x1f", "é 😀"]
    rows = [(a, b, n, x, f"file {i}") for i in (1, 2) for a in texts for b in texts for n, x in ((1, 0.5), (None, None))]
    df = spark.createDataFrame(rows, "a string, b string, n int, x double, file string")
    expected = sorted({r[:4] for r in rows}, key=repr)
    for kept in (drop_exact_duplicates(df, ["file"]), drop_exact_duplicates(df, ["file"], gather_by=["b", "n"]), one_of_equal_rows(df, ["file"])):
        assert kept.columns == ["a", "b", "n", "x"]
        assert sorted(map(tuple, kept.collect()), key=repr) == expected


def test_dropping_repeats_shuffles_no_more_than_it_must(spark):
    df = spark.createDataFrame([("a", "b", "c")], "a string, b string, c string")
    optimized = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in optimized(drop_exact_duplicates(df)).split("\n") if "Aggregate" in line)
    assert "Aggregate [_texts#" in grouped and "a#" not in grouped
    assert "first(b" in optimized(one_of_equal_rows(df).select("b")) and "first(c" not in optimized(one_of_equal_rows(df).select("b"))


def test_rows_are_shuffled_once_and_compared_afterwards(spark):
    df = spark.createDataFrame([("a", 1, 0.0), ("a", 1, -0.0), ("b", None, None)], "a string, n int, x double")
    for kept in (drop_exact_duplicates(df), drop_exact_duplicates(df, gather_by=["a", "n"]), one_of_equal_rows(df)):
        steps = kept._jdf.queryExecution().executedPlan().toString()
        assert steps.count("Exchange hashpartitioning") == 1 and "Aggregate" not in steps.split("Exchange hashpartitioning")[1]
        assert kept.count() == 2


def test_tasks_hold_each_row_once_when_they_gather_rows(spark):
    df = spark.createDataFrame([("F", 2018, 0.5, "a"), ("F", 2018, 0.5, "a"), ("G", None, None, None)], "h string, y int, x double, t string")
    kept = drop_exact_duplicates(df, gather_by=["h", "y"])
    steps = kept._jdf.queryExecution().executedPlan().toString()
    assert steps.count("Sort [") == 1 and "HashAggregate" not in steps
    assert kept.count() == 2
    # Rows that are gathered by columns come sorted by them, as a partitioned write needs them.
    assert kept.sortWithinPartitions("h", "y")._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
