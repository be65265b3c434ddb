"""Course reports, the exam schedule, timetables and student lookups.

Reports are DataFrames first; the printable forms render them as numbered text
lines with ``report_lines``.  Row order is not part of any report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.functions.text import concat_text
from academica.operators.render import report_lines, stored_once
from academica.plans.grading import result_period_load
from academica.sources.tables import Tables


def course_results(registration: DataFrame, exam_result: DataFrame,
                   course_id: int | None = None) -> DataFrame:
    """(course_id, student_id, result_id, grade, status), one row per distinct result row.

    Results join the registration they name; results without one, and those of
    registrations with a NULL course, are left out.  With ``course_id`` the
    filter is on the registration's course and reaches the Parquet scan.
    """
    reg = registration.filter(F.col("course_id").isNotNull())
    if course_id is not None:
        reg = reg.filter(F.col("course_id") == F.lit(course_id).cast("bigint"))
    reg = reg.select(F.col("id").alias("registration_id"), "course_id", "student_id")
    # Joined first: results of other courses need no de-duplication, and copies meet in one partition.
    return (exam_result.join(reg, "registration_id").dropDuplicates()
            .select("course_id", "student_id", F.col("id").alias("result_id"), "grade", "status"))


def course_report(spark: SparkSession, root: str) -> DataFrame:
    """Every result by course, with student, grade and status."""
    t = Tables(spark, root)
    return course_results(t.registration, t.exam_result)


def course_report_for_course(spark: SparkSession, root: str, course_id: int = 2) -> DataFrame:
    """The results of one course."""
    t = Tables(spark, root)
    return course_results(t.registration, t.exam_result, course_id)


def _pass_fail() -> list:
    """PASS means status exactly 'PASS'; every other row, NULL included, counts as a fail."""
    return [F.count_if(F.col("status") == "PASS").cast("bigint").alias("pass_count"),
            (F.count(F.lit(1)) - F.count_if(F.col("status") == "PASS")).cast("bigint")
            .alias("fail_count")]


def course_summary(spark: SparkSession, root: str) -> DataFrame:
    """(course_id, pass_count, fail_count) for every course with results."""
    return course_report(spark, root).groupBy("course_id").agg(*_pass_fail())


def course_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pass and fail counts and the share of PASS results per course and exam period (NULL: unknown)."""
    periods = result_period_load(spark, root).select("result_id", "period_start")
    return (course_report(spark, root).join(periods, "result_id", "left")
            .groupBy("course_id", "period_start").agg(*_pass_fail())
            .withColumn("pass_rate", F.col("pass_count") / (F.col("pass_count") + F.col("fail_count"))))


def summary_for_course(registration: DataFrame, exam_result: DataFrame,
                       course_id: int) -> DataFrame:
    """Exactly one row: the course with its pass and fail totals (0 and 0 when none)."""
    rows = course_results(registration, exam_result, course_id)
    return rows.agg(*_pass_fail()).select(
        F.lit(course_id).cast("bigint").alias("course_id"), "pass_count", "fail_count")


def course_summary_for_course(spark: SparkSession, root: str, course_id: int = 2) -> DataFrame:
    """Pass and fail totals of one course (0 and 0 when it has none)."""
    t = Tables(spark, root)
    return summary_for_course(t.registration, t.exam_result, course_id)


def course_report_lines(registration: DataFrame, exam_result: DataFrame,
                        course_id: int) -> DataFrame:
    """One course's report as (line_no, line): header, a line per result, two totals."""
    rows = stored_once(course_results(registration, exam_result, course_id))
    line = concat_text(F.col("student_id"), "  ", F.col("grade"), "  ", F.col("status"))
    totals = rows.agg(*_pass_fail())
    passed = totals.select("pass_count").scalar()
    failed = totals.select("fail_count").scalar()
    # Result ids can repeat (corrected rows), so every printed column orders the
    # lines: rows that tie print the same text, and numbering stays repeatable.
    return report_lines(rows, line, ["result_id", "student_id", "grade", "status"],
                        header=f"Course {course_id}: student_id  grade  status",
                        footer=[concat_text("Students passed: ", passed),
                                concat_text("Students failed: ", failed)])


def course_report_text(spark: SparkSession, root: str, course_id: int = 2) -> DataFrame:
    """One course's report as numbered printable lines."""
    t = Tables(spark, root)
    return course_report_lines(t.registration, t.exam_result, course_id)


def schedule(exam: DataFrame, course: DataFrame) -> DataFrame:
    """(exam_id, course_name, exam_date, exam_type) for exams of known courses, past ones too."""
    names = course.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    return (exam.filter(F.col("course_id").isNotNull()).join(names, "course_id")
            .select(F.col("id").alias("exam_id"), "course_name", "exam_date", "exam_type"))


def exam_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every exam of a known course, with course name, date and type."""
    t = Tables(spark, root)
    return schedule(t.exam, t.course)


def exam_schedule_lines(exam: DataFrame, course: DataFrame) -> DataFrame:
    """The schedule as (line_no, line), or the single line 'No exams are scheduled.'."""
    rows = stored_once(schedule(exam, course))
    line = concat_text(F.col("course_name"), "  ",
                       F.date_format("exam_date", "yyyy-MM-dd HH:mm:ss"), "  ", F.col("exam_type"))
    return report_lines(rows, line, ["exam_id"], header="Course  Exam date  Exam type",
                        empty_text="No exams are scheduled.")


def exam_schedule_text(spark: SparkSession, root: str) -> DataFrame:
    """The exam schedule as numbered printable lines, or a no-exams message."""
    t = Tables(spark, root)
    return exam_schedule_lines(t.exam, t.course)


def student_exam_timetable(spark: SparkSession, root: str) -> DataFrame:
    """(student_id, exam_id, course_id, course_name, exam_date, exam_type) per enrolled exam.

    Registrations are reduced to distinct (student, course) pairs before the
    join, so repeated enrolments do not multiply the exams.
    """
    t = Tables(spark, root)
    enrolled = (t.registration.filter(F.col("student_id").isNotNull()
                                      & F.col("course_id").isNotNull())
                .select("student_id", "course_id").distinct())
    names = t.course.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    exams = (t.exam.filter(F.col("course_id").isNotNull()).join(names, "course_id")
             .select(F.col("id").alias("exam_id"), "course_id", "course_name", "exam_date",
                     "exam_type"))
    return (enrolled.join(exams, "course_id")
            .select("student_id", "exam_id", "course_id", "course_name", "exam_date",
                    "exam_type"))


def exam_clashes(spark: SparkSession, root: str) -> DataFrame:
    """(student_id, exam_date, exams, exam_ids, time_known): two or more of a student's exams at one time.

    A date at midnight states no time of day: those exams fall on one day, and
    ``time_known`` is false.
    Built on the timetable (distinct student and exam pairs); partial
    aggregation per (student, time) runs before the shuffle.
    """
    return (student_exam_timetable(spark, root).groupBy("student_id", "exam_date")
            .agg(F.count(F.lit(1)).alias("exams"),
                 F.array_sort(F.collect_list("exam_id")).alias("exam_ids"))
            .filter(F.col("exams") >= 2)
            .withColumn("time_known", F.col("exam_date") != F.date_trunc("day", "exam_date").cast("timestamp_ntz")))


def professor_course_load(spark: SparkSession, root: str) -> DataFrame:
    """(professor_id, name, department, courses, registrations, students) per professor.

    Every professor appears, with zeros when teaching nothing; courses whose
    professor_id is NULL or names no professor are counted on one row with a
    NULL professor_id.  Registrations are counted per course first (partial
    aggregation), so a popular course adds one row to the join, not many.
    """
    t = Tables(spark, root)
    per_course = (t.registration.filter(F.col("course_id").isNotNull())
                  .groupBy("course_id")
                  .agg(F.count(F.lit(1)).alias("regs")))
    pairs = (t.registration.filter(F.col("course_id").isNotNull()
                                   & F.col("student_id").isNotNull())
             .select("course_id", "student_id").distinct())
    professors = t.professor.select(F.col("id").alias("professor_id"), "name", "department")
    known = professors.select("professor_id", F.lit(True).alias("_known"))
    courses = (t.course.select(F.col("id").alias("course_id"), "professor_id")
               .join(known, "professor_id", "left")
               .withColumn("professor_id",
                           F.when(F.col("_known"), F.col("professor_id"))).drop("_known"))
    load = (courses.join(per_course, "course_id", "left")
            .groupBy("professor_id")
            .agg(F.count(F.lit(1)).alias("courses"),
                 F.coalesce(F.sum("regs"), F.lit(0)).cast("bigint").alias("registrations")))
    students = (courses.join(pairs, "course_id").groupBy("professor_id")
                .agg(F.count_distinct("student_id").alias("students"))
                .withColumnRenamed("professor_id", "_pid"))
    # Null-safe match, so the unassigned row (NULL professor_id) keeps its count.
    with_counts = (load.join(students, load["professor_id"].eqNullSafe(students["_pid"]), "left")
                   .drop("_pid"))
    staff = (professors.join(with_counts.filter(F.col("professor_id").isNotNull()),
                             "professor_id", "left"))
    unassigned = (with_counts.filter(F.col("professor_id").isNull())
                  .select("professor_id", F.lit(None).cast("string").alias("name"),
                          F.lit(None).cast("string").alias("department"), "courses",
                          "registrations", "students"))
    cols = ["professor_id", "name", "department", "courses", "registrations", "students"]
    return (staff.select(*cols).unionByName(unassigned.select(*cols))
            .select("professor_id", "name", "department",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("courses", "registrations", "students")]))


def students_named(student: DataFrame, name: str) -> DataFrame:
    """Students whose name equals ``name`` exactly: no trimming, case folding or normalising."""
    return student.filter(F.col("name") == F.lit(name))


def student_lookup_by_name(spark: SparkSession, root: str, name: str = "") -> DataFrame:
    """Students whose name equals ``name`` exactly."""
    return students_named(Tables(spark, root).student, name)


# ---------------------------------------------------------------- reference SQL
# Each statement states a job's result over the raw tables, for comparison in tests.

_REPORT_CTE = """
report AS (
  SELECT r.course_id, r.student_id, e.id AS result_id, e.grade, e.status
  FROM (SELECT DISTINCT * FROM exam_result) e JOIN registration r ON r.id = e.registration_id
  WHERE r.course_id IS NOT NULL)"""

COURSE_REPORT_SQL = f"WITH {_REPORT_CTE} SELECT * FROM report"

COURSE_REPORT_FOR_COURSE_SQL = f"WITH {_REPORT_CTE} SELECT * FROM report WHERE course_id = 2"

COURSE_SUMMARY_SQL = f"""WITH {_REPORT_CTE}
SELECT course_id, count_if(status = 'PASS')::BIGINT AS pass_count,
       (count(*) - count_if(status = 'PASS'))::BIGINT AS fail_count
FROM report GROUP BY course_id"""

COURSE_SUMMARY_FOR_COURSE_SQL = f"""WITH {_REPORT_CTE}
SELECT 2::BIGINT AS course_id, count_if(status = 'PASS')::BIGINT AS pass_count,
       (count(*) - count_if(status = 'PASS'))::BIGINT AS fail_count
FROM report WHERE course_id = 2"""

EXAM_SCHEDULE_SQL = """
SELECT e.id AS exam_id, c.name AS course_name, e.exam_date, e.exam_type
FROM exam e JOIN course c ON c.id = e.course_id"""

STUDENT_EXAM_TIMETABLE_SQL = """
SELECT DISTINCT r.student_id, e.id AS exam_id, e.course_id, c.name AS course_name,
       e.exam_date, e.exam_type
FROM registration r JOIN exam e ON e.course_id = r.course_id JOIN course c ON c.id = e.course_id
WHERE r.student_id IS NOT NULL"""

EXAM_CLASHES_SQL = f"""WITH timetable AS ({STUDENT_EXAM_TIMETABLE_SQL})
SELECT student_id, exam_date, count(*)::BIGINT AS exams, list_sort(list(exam_id)) AS exam_ids,
       exam_date <> date_trunc('day', exam_date) AS time_known
FROM timetable GROUP BY ALL HAVING count(*) >= 2"""

PROFESSOR_COURSE_LOAD_SQL = """
WITH c AS (
  SELECT co.id AS course_id, p.id AS professor_id
  FROM course co LEFT JOIN professor p ON p.id = co.professor_id),
per AS (
  SELECT c.professor_id, count(DISTINCT c.course_id) AS courses, count(r.id) AS registrations,
         count(DISTINCT r.student_id) AS students
  FROM c LEFT JOIN registration r ON r.course_id = c.course_id
  GROUP BY c.professor_id)
SELECT p.id AS professor_id, p.name, p.department, coalesce(per.courses, 0)::BIGINT AS courses,
       coalesce(per.registrations, 0)::BIGINT AS registrations,
       coalesce(per.students, 0)::BIGINT AS students
FROM professor p LEFT JOIN per ON per.professor_id = p.id
UNION ALL
SELECT NULL, NULL, NULL, courses::BIGINT, registrations::BIGINT, students::BIGINT
FROM per WHERE professor_id IS NULL"""

COURSE_REPORT_TEXT_SQL = f"""WITH {_REPORT_CTE},
r AS (SELECT * FROM report WHERE course_id = 2),
n AS (SELECT count(*) AS total, count_if(status = 'PASS') AS passed FROM r)
SELECT 0::BIGINT AS line_no, 'Course 2: student_id  grade  status' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY result_id, student_id NULLS FIRST, grade NULLS FIRST,
                                   status NULLS FIRST)::BIGINT,
       concat(student_id, '  ', grade, '  ', status) FROM r
UNION ALL SELECT (total + 1)::BIGINT, concat('Students passed: ', passed) FROM n
UNION ALL SELECT (total + 2)::BIGINT, concat('Students failed: ', total - passed) FROM n"""

EXAM_SCHEDULE_TEXT_SQL = f"""WITH s AS ({EXAM_SCHEDULE_SQL}),
n AS (SELECT count(*) AS total FROM s)
SELECT 0::BIGINT AS line_no, 'No exams are scheduled.' AS line FROM n WHERE total = 0
UNION ALL
SELECT 0::BIGINT, 'Course  Exam date  Exam type' FROM n WHERE total > 0
UNION ALL
SELECT row_number() OVER (ORDER BY exam_id)::BIGINT,
       concat(course_name, '  ', strftime(exam_date, '%Y-%m-%d %H:%M:%S'), '  ', exam_type)
FROM s"""

STUDENT_LOOKUP_BY_NAME_SQL = "SELECT * FROM student WHERE name = ''"
