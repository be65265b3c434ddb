"""Small hand-built cases for the grading, gate, warning, report and monitoring rules.

Names and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from academica.functions.grading import (letter_grade, pad_char, parse_score,
                                         register_letter_grade_function)
from academica.functions.text import registration_payload
from academica.operators.quality import check_length, check_not_null
from academica.plans import discipline, enrolment, grading, monitoring, reports
from academica.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 10, 1, 9, 0, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_letter_grade_bands_and_null(spark):
    scores = [49, 50, 59, 60, 69, 70, 79, 80, 89, 90, None, -3, 104]
    df = spark.createDataFrame([(s,) for s in scores], "score int")
    got = [r.g for r in df.select(letter_grade("score").alias("g")).collect()]
    assert got == ["F", "C", "C", "D", "D", "B", "B", "B+", "B+", "A+", "A+", "F", "A+"]


def test_letter_grade_sql_function_equals_column(spark):
    name = register_letter_grade_function(spark)
    df = spark.createDataFrame([(s,) for s in [None, 0, 49, 50, 79, 100]], "score int")
    rows = df.select(letter_grade("score").alias("a"),
                     F.call_function(name, F.col("score")).alias("b"),
                     pad_char(letter_grade("score")).alias("c")).collect()
    assert all(r.a == r.b for r in rows)
    assert [r.c for r in rows] == ["A+", "F ", "F ", "C ", "B ", "A+"]


def test_parse_score_accepts_only_plain_whole_numbers(spark):
    texts = ["100", " 79 ", "079", "-3", "104", "", "   ", None, "79.5", "7 9", "abs",
             "٧٩", "７９", "--"]
    df = spark.createDataFrame([(t,) for t in texts], "score string")
    got = [r.v for r in df.select(parse_score("score").alias("v")).collect()]
    assert got == [100, 79, 79, -3, 104] + [None] * 9


def test_exam_result_load_sets_aside_conflicts_and_bad_scores(spark):
    raw = frame(spark, "exam_result", [
        (1, 10, "100", None, "PASS"), (1, 10, "100", None, "PASS"),   # exact copy: kept once
        (2, 11, "79", None, "PASS"), (2, 11, "80", None, "PASS"),     # corrected: conflict
        (3, 12, "7 9", None, "FAIL"), (4, 13, " ", None, None)])
    loaded, quarantine = grading.load_exam_results(raw)
    assert sorted(loaded.collect()) == [(1, 10, 100, None, "PASS"), (4, 13, None, None, None)]
    reasons = sorted((r.id, r.reason) for r in quarantine.collect())
    assert reasons == [(2, "KEY_CONFLICT"), (2, "KEY_CONFLICT"), (3, "BAD_SCORE")]


def _gate(spark, courses, registrations, results, requests):
    changes = frame(spark, "register_change",
                    [(cid, "INSERT", None, s, c, T0) for cid, s, c in requests])
    return {r.change_id: r.verdict for r in enrolment.gate(
        changes, frame(spark, "course", courses), frame(spark, "registration", registrations),
        frame(spark, "exam_result", results)).collect()}


def test_gate_verdicts(spark):
    courses = [(1, "c1", 3, None, None), (2, "c2", 3, 1, None), (3, "c3", 3, 2, None)]
    registrations = [(100, 1, 1), (101, 1, 1), (102, 2, 1), (103, 3, 1), (104, 4, 2)]
    results = [(1, 100, "90", None, "PASS"), (2, 101, "95", None, "PASS"),   # two passes
               (3, 102, "10", None, "FAIL"), (4, 102, "70", None, "PASS"),   # fail then pass
               (5, 103, "70", None, "pass"),                                 # lower case only
               (6, 104, "70", None, "PASS")]                                 # passed 2, not 1
    verdicts = _gate(spark, courses, registrations, results, [
        (1, 1, 2), (2, 2, 2), (3, 3, 2), (4, 4, 3), (5, 5, None), (6, 5, 99), (7, 5, 1),
        (8, None, 2)])
    assert verdicts == {1: "PREREQUISITE_MET", 2: "PREREQUISITE_MET",
                        3: "PREREQUISITE_NOT_MET", 4: "PREREQUISITE_MET",
                        5: "UNKNOWN_COURSE", 6: "UNKNOWN_COURSE", 7: "NO_PREREQUISITE",
                        8: "PREREQUISITE_NOT_MET"}


def test_gate_batch_from_seed_rows(spark):
    courses = [(1, "c1", 3, None, None), (2, "c2", 3, 1, None), (3, "c3", 3, 2, None)]
    verdicts = _gate(spark, courses, [], [], [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 1),
                                              (5, 5, 2)])
    eligible = sorted(k for k, v in verdicts.items() if v == "NO_PREREQUISITE")
    assert eligible == [1, 4]


def test_strict_batches_commit_only_clean_days(spark):
    judged = spark.createDataFrame(
        [(1, T0, True), (1, T0, False), (2, T0, True), (None, T0, True)],
        "student_id bigint, ts timestamp_ntz, eligible boolean")
    got = {r.student_id: (r.requests, r.rejected, r.committed)
           for r in enrolment.strict_batches(judged).collect()}
    assert got == {1: (2, 1, False), 2: (1, 0, True), None: (1, 0, True)}


def test_warning_counts_fail_rows_per_student(spark):
    registrations = [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 1), (5, 3, 2), (6, None, 1),
                     (7, None, 2)]
    results = [(1, 1, "1", None, "FAIL"), (2, 1, "2", None, "FAIL"),     # two in one course
               (3, 3, "1", None, "FAIL"),                                  # only one
               (4, 4, "1", None, "FAIL"), (5, 5, "1", None, None),         # FAIL and NULL
               (6, 6, "1", None, "FAIL"), (7, 7, "1", None, "FAIL")]       # NULL student
    rows = discipline.failing_students(frame(spark, "exam_result", results),
                                       frame(spark, "registration", registrations)).collect()
    assert sorted((r.student_id or 0, r.warning_reason) for r in rows) == [
        (0, "fail in2course"), (1, "fail in2course")]


def test_suspension_counts_every_warning_and_reprocesses(spark):
    students = frame(spark, "student", [(1, "student-a", "active", 10),
                                        (2, "student-b", "Suspended", 10),
                                        (3, "student-c", "suspended", 10)])
    warnings = frame(spark, "student_warning", [
        (1, 1, "r", T0), (2, 1, "r", T0),                                   # two: unchanged
        (3, 2, "r", T0), (4, 2, "r", T0), (5, 2, None, T0 + dt.timedelta(days=1))])
    chosen = discipline.candidates(students, warnings)
    assert [(r.student_id, r.old_status, r.warnings) for r in chosen.collect()] == [
        (2, "Suspended", 3)]
    table = {r.id: r.academic_status for r in discipline.suspend(students, chosen).collect()}
    assert table == {1: "active", 2: "Suspended", 3: "suspended"}
    audit = discipline.suspension_audit_rows(chosen).collect()
    assert [(a.audit_id, a.old_data, a.new_data) for a in audit] == [
        (5, "2024-10-02 09:00:00", "2025-01-01 00:00:00")]


def test_course_summary_counts_null_status_as_fail(spark):
    registrations = frame(spark, "registration", [(1, 1, 3), (2, 2, 3), (3, 3, 3)])
    results = frame(spark, "exam_result", [(1, 1, "1", 5, "PASS"), (2, 2, "1", 5, "FAIL"),
                                           (3, 3, "1", 5, None)])
    row = reports.summary_for_course(registrations, results, 3).collect()
    assert [tuple(r) for r in row] == [(3, 1, 2)]
    empty = reports.summary_for_course(registrations, results, 4).collect()
    assert [tuple(r) for r in empty] == [(4, 0, 0)]


def test_exam_schedule_text_empty_message(spark):
    exams = frame(spark, "exam", [(1, None, T0, "Final")])
    courses = frame(spark, "course", [(1, "c1", 3, None, None)])
    lines = reports.exam_schedule_lines(exams, courses).collect()
    assert [r.line for r in lines] == ["No exams are scheduled."]


def test_course_report_text_has_header_rows_and_totals(spark):
    registrations = frame(spark, "registration", [(1, 7, 3), (2, 8, 3)])
    results = frame(spark, "exam_result", [(1, 1, "1", 91, "PASS"), (2, 2, "1", None, None)])
    lines = [r.line for r in sorted(reports.course_report_lines(registrations, results, 3)
                                    .collect())]
    assert lines[0].startswith("Course 3")
    assert lines[1:3] == ["7  91  PASS", "8    "]
    assert lines[3:] == ["Students passed: 1", "Students failed: 1"]


def test_grade_updates_last_position_wins_and_empty_batch_commits(spark):
    results = frame(spark, "exam_result", [(1, 1, "1", None, "PASS"), (2, 1, "1", 40, "PASS")])
    batches = frame(spark, "grade_update", [
        (1, T0, [1, 1], [70, 80]),          # id 1 twice: position 2 wins
        (2, T0, [], []),                    # empty: commits, changes nothing
        (3, T0, [2, 9], [50, 60]),          # unknown id 9: nothing changes
        (4, T0, [2], [None]),               # NULL grade: nothing changes
        (5, T0, [2, 1], [55])])             # unequal lists: nothing changes
    judged = {r.batch_id: (r.items, r.committed, r.missing_ids)
              for r in grading.judge_batches(batches, results).collect()}
    assert judged == {1: (2, True, []), 2: (0, True, []), 3: (2, False, [9]),
                      4: (1, False, []), 5: (2, False, [])}
    table = {r.id: r.grade for r in grading.apply_grade_updates(batches, results).collect()}
    assert table == {1: 80, 2: 40}


def test_grade_update_items_pad_shorter_list(spark):
    batches = frame(spark, "grade_update", [(5, T0, [2, 1], [55]), (6, T0, [], [])])
    items = [tuple(r) for r in grading.grade_update_items_of(batches).collect()]
    assert items == [(5, 1, 2, 55), (5, 2, 1, None)]


def test_audit_payload_keeps_null_as_empty(spark):
    df = spark.createDataFrame([(1, None), (None, 4)], "s bigint, c bigint")
    got = [r.p for r in df.select(registration_payload("s", "c").alias("p")).collect()]
    assert got == ["STUDENT ID = 1 ,COURCE ID = ", "STUDENT ID =  ,COURCE ID = 4"]


def test_registration_audit_skips_updates(spark):
    changes = frame(spark, "register_change", [
        (1, "INSERT", 4, 1, 4, T0), (2, "DELETE", 4, 1, 4, T0), (3, "UPDATE", 4, 1, 5, T0),
        (4, "insert", 5, 1, 5, T0)])
    rows = enrolment.audit_rows(enrolment.distinct_changes(changes)).collect()
    assert sorted((r.operation, r.old_data, r.new_data) for r in rows) == [
        ("DELETING", "STUDENT ID = 1 ,COURCE ID = 4", None),
        ("INSERTING", None, "STUDENT ID = 1 ,COURCE ID = 4")]


def test_checks_count_bytes_and_empty_strings(spark):
    students = frame(spark, "student", [
        (1, "é" * 128, "active", 1), (2, "a" * 255, "active", 1),
        (3, "", "active", 1), (4, " ", "active", 1)])
    long = check_length(students, "student", {"name": 255}).collect()
    assert [(r.row_id, r.byte_length) for r in long] == [(1, 256)]
    missing = check_not_null(students, "student", ["id", "name"]).collect()
    assert [(r.row_id, r.column_name) for r in missing] == [(3, "name")]


def test_waiting_sessions_match_within_snapshot(spark, tmp_path):
    t1, t2 = T0, T0 + dt.timedelta(minutes=1)
    rows = [(t1, 1, 10, 1, "ACTIVE", "U1", 20), (t1, 1, 20, 2, "ACTIVE", "U2", None),
            (t2, 1, 10, 1, "ACTIVE", "U1", None)]
    path = str(tmp_path / "session_snapshot.parquet")
    frame(spark, "session_snapshot", rows).write.parquet(path)
    got = monitoring.waiting_sessions(spark, str(tmp_path)).collect()
    assert [(r.snapshot_ts, r.sid) for r in got] == [(t1, 10)]


def test_run_time_literal_ignores_time_zones(spark):
    from academica.functions.text import timestamp_text, wall_clock
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(timestamp_text(wall_clock(T0)).alias("t")).collect()[0]
            assert row.t == "2024-10-01 09:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_checkpoint_folder_comes_from_the_session(spark):
    from academica.session import checkpoint_root
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")
    assert spark.sparkContext.getCheckpointDir() is not None
