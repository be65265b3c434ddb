"""Grading chosen results, loading exam periods and pass rates over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from academica.functions.text import parse_date
from academica.plans import grading, reports


def test_dates_are_plain_calendar_dates(spark):
    good = {"2024-12-09": dt.datetime(2024, 12, 9), " 2024-02-29 ": dt.datetime(2024, 2, 29), "0001-01-01": dt.datetime(1, 1, 1)}
    bad = ["2024-11-31", "09.12.2024", "2025-1-13", "2024-12-09 00:00", "2024-12-09\n", "٢٠٢٤-12-09", "0000-01-01", "", None, "\t2024-12-09"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", parse_date("t").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == good | dict.fromkeys(bad)


def test_chosen_ids_are_graded_or_have_an_error(spark, small_dir):
    letters = {r.id: r.letter_grade for r in grading.letter_grades(spark, small_dir).collect()}
    aside = {r.id for r in grading.exam_result_quarantine(spark, small_dir).collect()}
    got = grading.grade_chosen_results(spark, small_dir).collect()
    assert len({r.id for r in got}) == len(got) > 0
    for r in got:
        assert r.letter_grade == letters.get(r.id) and (r.error is None) == (r.id in letters)
        assert r.error in (None, "KEY_CONFLICT", "BAD_SCORE") if r.id in letters or r.id in aside else r.error == "UNKNOWN_ID"


def test_pass_rates_add_up_to_the_course_summary(spark, small_dir):
    rates = reports.course_pass_rates(spark, small_dir)
    total = rates.groupBy("course_id").agg(F.sum("pass_count").alias("p"), F.sum("fail_count").alias("f"))
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, reports.course_summary(spark, small_dir).collect()))
    assert rates.filter("pass_rate < 0 OR pass_rate > 1").count() == 0
