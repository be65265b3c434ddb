"""Warnings and suspensions.

A student with two or more FAIL results is warned; a student with three or more
warnings of any reason or age is suspended, and each suspension is audited
with the latest warning date and the run time.  Every aggregate is one partial
aggregation and one shuffle on the student id, so students holding most of the
warnings cost a counter per partition, not a task of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.functions.text import timestamp_text, wall_clock, warning_reason
from academica.operators.ids import assign_ids, assign_ids_after, run_id as make_run_id
from academica.operators.keyed import update_by_key
from academica.sources.schemas import AUDIT_TRAIL, GRADED_RESULT, SCHEMAS
from academica.sources.store import APPEND, REPLACE, Run, TableStore
from academica.sources.tables import Tables

AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
MIN_FAILS = 2
MIN_WARNINGS = 3
SUSPENDED = "Suspended"
FIRST_SUSPENSION_AUDIT_ID = 5


def now() -> dt.datetime:
    """The run time of a writer that is given none: UTC, whole seconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def fail_counts(exam_result: DataFrame, registration: DataFrame) -> DataFrame:
    """(student_id, fail_count) for each student with a FAIL result.

    Counts distinct result rows with status exactly 'FAIL' per registration's
    student; a NULL student forms its own group.  The count is of results, not
    of courses.
    """
    fails = (exam_result.filter(F.col("status") == "FAIL").dropDuplicates()
             .select(F.col("registration_id").alias("id")))
    return (fails.join(registration.select("id", "student_id"), "id").groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("fail_count")))


def failing_students(exam_result: DataFrame, registration: DataFrame,
                     as_of: dt.datetime = AS_OF, min_fails: int = MIN_FAILS) -> DataFrame:
    """(student_id, fail_count, warning_reason, warning_date) for each new warning."""
    return (fail_counts(exam_result, registration).filter(F.col("fail_count") >= min_fails)
            .select("student_id", "fail_count",
                    warning_reason("fail_count").alias("warning_reason"),
                    wall_clock(as_of).alias("warning_date")))


def warning_issuance(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """New warnings for students with two or more FAIL results, dated ``as_of``."""
    t = Tables(spark, root)
    return failing_students(t.exam_result, t.registration, as_of)


def candidates(student: DataFrame, warning: DataFrame, min_warnings: int = MIN_WARNINGS
               ) -> DataFrame:
    """(student_id, old_status, warnings, latest_warning) for students to suspend.

    Warnings are counted per non-NULL student, every row counting (a repeated
    warning counts again); students already suspended are included again.
    """
    counts = (warning.filter(F.col("student_id").isNotNull())
              .groupBy("student_id")
              .agg(F.count(F.lit(1)).alias("warnings"),
                   F.max("warning_date").alias("latest_warning"))
              .filter(F.col("warnings") >= min_warnings))
    students = student.select(F.col("id").alias("student_id"),
                              F.col("academic_status").alias("old_status"))
    return counts.join(students, "student_id").select(
        "student_id", "old_status", "warnings", "latest_warning")


def suspension_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Students with three or more warnings, with status and latest warning date."""
    t = Tables(spark, root)
    return candidates(t.student, t.student_warning)


def suspend(student: DataFrame, chosen: DataFrame) -> DataFrame:
    """The student table with academic_status 'Suspended' for the chosen students."""
    changes = chosen.select(F.col("student_id").alias("id"),
                            F.lit(SUSPENDED).alias("academic_status"))
    return update_by_key(student, changes, "id", ["academic_status"]).select(
        *SCHEMAS["student"].fieldNames())


def student_suspension(spark: SparkSession, root: str) -> DataFrame:
    """The student table with every suspension candidate set to 'Suspended'."""
    t = Tables(spark, root)
    return suspend(t.student, candidates(t.student, t.student_warning))


def suspension_audit_rows(chosen: DataFrame, as_of: dt.datetime = AS_OF,
                          first_id: int | object = FIRST_SUSPENSION_AUDIT_ID) -> DataFrame:
    """One 'Student' / 'UPDATE' audit row per chosen student.

    old_data is the latest warning date and new_data the run time, both as
    'yyyy-MM-dd HH:mm:ss'; audit ids are consecutive from ``first_id`` in
    student order.  student_id and old_status are returned for checking only.
    """
    when = wall_clock(as_of)
    rows = chosen.select("student_id", "old_status",
                         F.lit("Student").alias("table_name"),
                         F.lit("UPDATE").alias("operation"),
                         timestamp_text("latest_warning").alias("old_data"),
                         timestamp_text(when).alias("new_data"),
                         when.alias("logged_at"))
    return assign_ids(rows, ["student_id"], "audit_id", start=first_id).select(
        "student_id", "old_status", "audit_id", "table_name", "operation", "old_data",
        "new_data", "logged_at")


def suspension_audit(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One audit row per suspended student, ids from 5 upward."""
    t = Tables(spark, root)
    return suspension_audit_rows(candidates(t.student, t.student_warning), as_of)


def warn_then_suspend_rows(exam_result: DataFrame, registration: DataFrame,
                           student: DataFrame, warning: DataFrame,
                           as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """(new warnings, students suspended in this run with ``new_warning``).

    New warnings are dated ``as_of`` and counted together with the old ones, so
    a new warning can lift a student to the threshold.
    """
    new = failing_students(exam_result, registration, as_of)
    enlarged = warning.select("student_id", "warning_date").unionByName(
        new.select("student_id", "warning_date"))
    flagged = new.filter(F.col("student_id").isNotNull()).select(
        "student_id", F.lit(True).alias("new_warning"))
    chosen = (candidates(student, enlarged).join(flagged, "student_id", "left")
              .withColumn("new_warning", F.coalesce("new_warning", F.lit(False))))
    return new, chosen


def warn_then_suspend(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Students suspended when this run's new warnings join the old ones."""
    t = Tables(spark, root)
    return warn_then_suspend_rows(t.exam_result, t.registration, t.student, t.student_warning,
                                  as_of)[1]


# ---------------------------------------------------------------- writers

def stored_results(run: Run, t: Tables) -> tuple[DataFrame, DataFrame]:
    """(exam results, registrations) as the store has them by now, else as given.

    Results that were loaded count as loaded, without the rows that the load sets aside.
    """
    results = (run.read("graded_result", GRADED_RESULT) if run.holds("graded_result")
               else run.read("exam_result", SCHEMAS["exam_result"], t.exam_result))
    return results, run.read("registration", SCHEMAS["registration"], t.registration)


def _put_warnings(run: Run, new: DataFrame, warnings: DataFrame) -> None:
    """Append new warnings, with ids after the largest."""
    run.put("student_warning", APPEND, assign_ids_after(new, ["student_id"], "id", warnings.select("id")).select(
        *SCHEMAS["student_warning"].fieldNames()))


def put_suspension_audit(run: Run, chosen: DataFrame, as_of: dt.datetime) -> None:
    """Append one audit row for each suspended student, with ids after the stored trail's."""
    first = F.coalesce(run.read("audit_trail", AUDIT_TRAIL).agg(F.max("audit_id")).scalar() + F.lit(1),
                       F.lit(FIRST_SUSPENSION_AUDIT_ID))
    run.put("audit_trail", APPEND,
            suspension_audit_rows(chosen, as_of, first).select(*AUDIT_TRAIL.fieldNames()))


def _put_suspensions(run: Run, students: DataFrame, chosen: DataFrame, as_of: dt.datetime) -> None:
    """Put the student table with its suspensions, and append their audit rows."""
    put_suspension_audit(run, chosen, as_of)
    run.put("student", REPLACE, suspend(students, chosen))


def warn_and_suspend_into(run: Run, t: Tables, as_of: dt.datetime) -> None:
    """Put new warnings, then suspensions over old and new ones, with their audit rows."""
    warnings = run.read("student_warning", SCHEMAS["student_warning"], t.student_warning)
    students = run.read("student", SCHEMAS["student"], t.student)
    new, chosen = warn_then_suspend_rows(*stored_results(run, t), students, warnings, as_of)
    _put_warnings(run, new, warnings)
    _put_suspensions(run, students, chosen, as_of)


def write_warnings(spark: SparkSession, root: str, store_root: str,
                   as_of: dt.datetime | None = None) -> bool:
    """Append this run's warnings, from the stored enrolments and results if there are any.

    Each new ``as_of`` is a new run and appends again; a retry of the same run
    finds it committed and appends nothing more.
    """
    as_of = as_of or now()
    run, t = TableStore(spark, store_root).begin(make_run_id("warnings", as_of.isoformat())), Tables(spark, root)
    if run is None:
        return False
    warnings = run.read("student_warning", SCHEMAS["student_warning"], t.student_warning)
    _put_warnings(run, failing_students(*stored_results(run, t), as_of), warnings)
    run.commit(as_of)
    return True


def write_suspensions(spark: SparkSession, root: str, store_root: str,
                      as_of: dt.datetime | None = None) -> bool:
    """Rewrite the student table with suspensions and append their audit rows, as one run."""
    as_of = as_of or now()
    run, t = TableStore(spark, store_root).begin(make_run_id("suspension", as_of.isoformat())), Tables(spark, root)
    if run is None:
        return False
    students = run.read("student", SCHEMAS["student"], t.student)
    warnings = run.read("student_warning", SCHEMAS["student_warning"], t.student_warning)
    _put_suspensions(run, students, candidates(students, warnings), as_of)
    run.commit(as_of)
    return True


def write_warn_then_suspend(spark: SparkSession, root: str, store_root: str,
                            as_of: dt.datetime | None = None) -> bool:
    """Append warnings, rewrite students and append audit rows as one committed run."""
    as_of = as_of or now()
    run = TableStore(spark, store_root).begin(make_run_id("warn_then_suspend", as_of.isoformat()))
    if run is None:
        return False
    warn_and_suspend_into(run, Tables(spark, root), as_of)
    run.commit(as_of)
    return True


# ---------------------------------------------------------------- reference SQL
# Each statement states a job's result over the raw tables, for comparison in tests.

_WARNINGS_CTE = """
new_warnings AS (
  SELECT r.student_id, count(*)::BIGINT AS fail_count,
         concat('fail in', count(*), 'course') AS warning_reason,
         TIMESTAMP '2025-01-01 00:00:00' AS warning_date
  FROM (SELECT DISTINCT * FROM exam_result WHERE status = 'FAIL') e
  JOIN registration r ON r.id = e.registration_id
  GROUP BY r.student_id HAVING count(*) >= 2)"""

_CANDIDATES_CTE = """
candidates AS (
  SELECT w.student_id, s.academic_status AS old_status, w.warnings, w.latest_warning
  FROM (SELECT student_id, count(*)::BIGINT AS warnings, max(warning_date) AS latest_warning
        FROM student_warning WHERE student_id IS NOT NULL
        GROUP BY student_id HAVING count(*) >= 3) w
  JOIN student s ON s.id = w.student_id)"""

WARNING_ISSUANCE_SQL = f"WITH {_WARNINGS_CTE} SELECT * FROM new_warnings"

SUSPENSION_CANDIDATES_SQL = f"WITH {_CANDIDATES_CTE} SELECT * FROM candidates"

STUDENT_SUSPENSION_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT s.id, s.name,
       CASE WHEN c.student_id IS NOT NULL THEN 'Suspended' ELSE s.academic_status END
         AS academic_status,
       s.total_credits
FROM student s LEFT JOIN candidates c ON c.student_id = s.id"""

SUSPENSION_AUDIT_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT student_id, old_status, (4 + row_number() OVER (ORDER BY student_id))::BIGINT AS audit_id,
       'Student' AS table_name, 'UPDATE' AS operation,
       strftime(latest_warning, '%Y-%m-%d %H:%M:%S') AS old_data,
       '2025-01-01 00:00:00' AS new_data, TIMESTAMP '2025-01-01 00:00:00' AS logged_at
FROM candidates"""

WARN_THEN_SUSPEND_SQL = f"""WITH {_WARNINGS_CTE},
enlarged AS (
  SELECT student_id, warning_date FROM student_warning
  UNION ALL SELECT student_id, warning_date FROM new_warnings),
counted AS (
  SELECT student_id, count(*)::BIGINT AS warnings, max(warning_date) AS latest_warning
  FROM enlarged WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) >= 3)
SELECT c.student_id, s.academic_status AS old_status, c.warnings, c.latest_warning,
       c.student_id IN (SELECT student_id FROM new_warnings WHERE student_id IS NOT NULL)
         AS new_warning
FROM counted c JOIN student s ON s.id = c.student_id"""
