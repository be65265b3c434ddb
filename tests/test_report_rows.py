"""Reports, session queries and integrity checks over a few rows written by hand.

All names, accounts and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from academica.plans import curriculum, enrolment, grading, integrity, monitoring, reports
from academica.sources.schemas import SCHEMAS

DAY, NINE = dt.datetime(2024, 6, 3), dt.datetime(2024, 6, 3, 9)
LATER = dt.datetime(2024, 6, 4)

ROWS = {
    "student": [(1, "Ada", "Active", 10), (2, "", "Active", 0), (3, "Cy", "Active", 5)],
    "professor": [(1, "Pim", "Maths"), (2, "Quin", "Art")],
    "course": [(1, "Algebra", 3, None, 1), (2, "Analysis", 3, 1, 1), (3, "Drawing", 2, 99, None),
               (4, "x" * 256, 2, 2, 77)],
    "exam": [(1, 1, NINE, "Final"), (2, 2, NINE, "Final"), (3, 3, DAY, "Oral"), (4, 1, DAY, "Oral"),
             (5, None, NINE, "Final"), (6, 88, NINE, "Final")],
    # Student 1 is in course 1 twice; a registration without a student, one without a course.
    "registration": [(10, 1, 1), (11, 1, 1), (12, 1, 3), (13, 2, 2), (14, 2, 1), (15, None, 1), (16, 3, None)],
    "exam_result": [(1, 10, "91", None, "PASS"), (2, 13, "49", 50, "FAIL"), (3, 14, " 60 ", None, "pass"),
                    (4, 555, "70", None, "PASS"), (None, None, "1", None, None), (6, 10, "abs", None, "FAIL")],
    "student_warning": [(1, 1, "fail in2course", DAY), (1, 9, "fail in2course", DAY)],
    "register_change": [(1, "DELETE", 10, None, None, DAY), (2, "DELETE", 11, None, None, DAY),
                        (3, "UPDATE", 13, 1, 1, DAY)],
    "grade_update": [],
    # S2 waits on S1, S3 on S2; one row came twice.
    "session_snapshot": [(DAY, 1, 1, 7, "ACTIVE", "ANN", None), (DAY, 1, 2, 7, "ACTIVE", "BOB", 1),
                         (DAY, 1, 2, 7, "ACTIVE", "BOB", 1), (DAY, 1, 3, 7, "ACTIVE", "BOB", 2),
                         (LATER, 1, 2, 8, "INACTIVE", "BOB", 9), (LATER, 1, 4, 8, "ACTIVE", None, None)],
    "db_account": [("ANN", "OPEN", DAY), ("BOB", "LOCKED", DAY)],
    "privilege_grant": [("ANN", "CREATE SESSION", "NO"), ("ANN", "ALTER USER", "YES"),
                        ("ANN", "ALTER USER", "YES"), ("CLERKS", "CREATE SESSION", "NO")],
}

EXPECTED = {
    reports.student_exam_timetable: [
        (1, 1, 1, "Algebra", NINE, "Final"), (1, 4, 1, "Algebra", DAY, "Oral"), (1, 3, 3, "Drawing", DAY, "Oral"),
        (2, 2, 2, "Analysis", NINE, "Final"), (2, 1, 1, "Algebra", NINE, "Final"), (2, 4, 1, "Algebra", DAY, "Oral")],
    reports.exam_clashes: [(1, DAY, 2, [3, 4], False), (2, NINE, 2, [1, 2], True)],
    reports.professor_course_load: [(1, "Pim", "Maths", 2, 5, 2), (2, "Quin", "Art", 0, 0, 0),
                                    (None, None, None, 2, 1, 1)],
    enrolment.duplicate_registrations: [(1, 1, 2, [10, 11])],
    enrolment.check_delete_restrict_query: [(1, 10, 2)],
    grading.student_transcript: [
        (1, "Ada", 1, "Algebra", 1, 91, "A+", "PASS"), (2, "", 2, "Analysis", 2, 49, "F", "FAIL"),
        (2, "", 1, "Algebra", 3, 60, "D", "pass")],
    # A pass must read exactly PASS, so only student 1 may go on, with course 2.
    curriculum.next_courses: [(1, 2, "Analysis", 1)],
    monitoring.blocker_sessions: [(DAY, 1, 1, 7, "ACTIVE", "ANN", True, 1), (DAY, 1, 2, 7, "ACTIVE", "BOB", True, 1),
                                  (LATER, 1, 9, None, None, None, False, 1)],
    monitoring.root_blockers: [(DAY, 1, 2, 1, 1, False), (DAY, 1, 3, 1, 2, False), (LATER, 1, 2, 9, 1, False)],
    monitoring.privilege_report: [("ANN", ["ALTER USER", "CREATE SESSION"], ["ALTER USER"], "OPEN"),
                                  ("CLERKS", ["CREATE SESSION"], [], None)],
    monitoring.sessions_without_create_session: [("BOB", 3, DAY, LATER)],
    monitoring.locked_account_sessions: [("BOB", "LOCKED", 3, DAY, LATER)],
    integrity.check_primary_key_query: [("student_warning", 1, 2), ("exam_result", None, 1)],
    integrity.check_foreign_key_query: [
        ("course", "prerequisite_course_id", 3, 99), ("course", "professor_id", 4, 77), ("exam", "course_id", 6, 88),
        ("student_warning", "student_id", 1, 9), ("exam_result", "registration_id", 4, 555)],
    integrity.check_not_null_query: [("student", "name", 2), ("exam_result", "id", None)],
    integrity.check_length_query: [("course", "name", 4, 256)],
    integrity.load_academic_tables: [("student", 2, 1), ("professor", 2, 0), ("course", 3, 1), ("registration", 7, 0),
                                     ("exam", 6, 0), ("exam_result", 5, 1), ("student_warning", 0, 2)],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, folder, job):
    assert sorted(map(str, map(tuple, job(spark, folder).collect()))) == sorted(map(str, EXPECTED[job]))


def test_report_counts_every_check(spark, folder):
    counts = {(r.table_name, r.check_name): r.violations for r in integrity.integrity_report(spark, folder).collect()}
    assert len(counts) == len(integrity.COVERAGE)
    assert {k: n for k, n in counts.items() if n} == {
        ("student", "not_null"): 1, ("exam_result", "not_null"): 1, ("course", "length"): 1,
        ("student_warning", "primary_key"): 1, ("exam_result", "primary_key"): 1, ("course", "foreign_key"): 2,
        ("exam", "foreign_key"): 1, ("student_warning", "foreign_key"): 1, ("exam_result", "foreign_key"): 1}
