"""Streams over arriving exam results: who has passed what, and warnings at the second FAIL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from academica.functions.text import wall_clock, warning_reason
from academica.operators.ids import assign_ids_after
from academica.plans.discipline import MIN_WARNINGS, now, put_suspension_audit, suspend
from academica.sources.schemas import SCHEMAS
from academica.sources.store import APPEND, REPLACE, Buckets, Run, TableStore
from academica.sources.tables import Tables, table_path
from academica.streaming.jobs import PASSED, each_batch, scratch_folder, stored_registration

# The one FAIL result of a student who is not warned yet, or that the student is warned.
FAILS = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("warned", T.BooleanType())]
                     + SCHEMAS["exam_result"].fields)
NOTICE = T.StructType([SCHEMAS["student_warning"][c] for c in ("student_id", "warning_reason", "warning_date")]
                      + [T.StructField("warnings", T.LongType()), T.StructField("suspended", T.BooleanType())])


def _with_students(run: Run, t: Tables, results: DataFrame) -> DataFrame:
    """Results with their registration's student and course, from the stored registrations if there are any."""
    rows = stored_registration(run, t.registration, results.select(F.col("registration_id").alias("id")))
    return results.join(rows.withColumnRenamed("id", "registration_id"), "registration_id")


def start_passed_courses(spark: SparkSession, source: str, lookup_root: str, store_root: str, checkpoint: str,
                         available_now: bool = False, interval: str = "1 minute",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``passed_course`` current: one row per student and course passed, with the smallest result id.

    The table is kept in buckets of the student, and a batch rewrites those that it
    touches.  The smallest id is the same however often and in what order results arrive.
    """
    def smallest(rows: DataFrame, new: DataFrame) -> DataFrame:
        return rows.unionByName(new).groupBy("student_id", "course_id").agg(F.min("result_id").alias("result_id"))

    def add(batch: DataFrame) -> None:
        run = TableStore(batch.sparkSession, store_root).begin_next("passes")
        passes = _with_students(run, Tables(batch.sparkSession, lookup_root), batch.filter("status = 'PASS'"))
        run.change("passed_course", PASSED, "student_id", passes.filter(
            "student_id IS NOT NULL AND course_id IS NOT NULL").select("student_id", "course_id",
                                                                      F.col("id").alias("result_id")), smallest)
        run.commit()

    return each_batch(spark, source, "exam_result", checkpoint, add, available_now, interval, max_files_per_trigger)


def warn_at_second_fail(batch: DataFrame, lookup_root: str, store_root: str, as_of: dt.datetime | None = None) -> None:
    """Warn students whose second distinct FAIL result is in the batch, and suspend those with enough warnings.

    Of a student, only the first FAIL is remembered until there is a second, and then
    just the warning.  Warnings, student statuses, audit rows and this memory change in one commit.
    """
    as_of = as_of or now()
    t, run = Tables(batch.sparkSession, lookup_root), TableStore(batch.sparkSession, store_root).begin_next("discipline")
    columns = SCHEMAS["exam_result"].fieldNames()
    arrived = _with_students(run, t, batch.filter("status = 'FAIL'").select(*columns)).select(
        "student_id", F.lit(False).alias("warned"), *columns)
    touched = run.touched("first_fail", arrived, "student_id")
    before = run.read("first_fail", FAILS, buckets=touched)
    # Copies of one result count once.  Two rows of a student tell all that matters.
    rows = F.struct(*columns)
    seen = (before.unionByName(arrived).groupBy("student_id")
            .agg(F.max("warned").alias("warned"), F.min(rows).alias("least"), F.max(rows).alias("most")))
    second = ~F.col("least").eqNullSafe(F.col("most"))
    run.put("fail_seen", REPLACE, seen.select(
        "student_id", (F.col("warned") | second).alias("warned"), (~F.col("warned") & second).alias("new"),
        "least.*"))
    state = run.read("fail_seen", T.StructType(FAILS.fields + [T.StructField("new", T.BooleanType())]))
    run.put("first_fail", Buckets("student_id", touched), state.select(*FAILS.fieldNames()))

    warnings = run.read("student_warning", SCHEMAS["student_warning"], t.student_warning)
    warned = state.filter("new").select("student_id")
    students = run.read("student", SCHEMAS["student"], t.student,
                        run.touched("student", warned.select(F.col("student_id").alias("id")), "id"))
    old = (warnings.join(warned, "student_id", "left_semi").groupBy("student_id")
           .agg(F.count("*").alias("old")))
    known = students.select(F.col("id").alias("student_id"), F.col("academic_status").alias("old_status"))
    notices = (warned.join(old, "student_id", "left").join(known, "student_id", "left")
               .withColumn("warnings", F.coalesce("old", F.lit(0)) + F.lit(1))
               .select("student_id", warning_reason(F.lit(2)).alias("warning_reason"),
                       wall_clock(as_of).alias("warning_date"), "warnings",
                       (F.col("old_status").isNotNull() & (F.col("warnings") >= MIN_WARNINGS)).alias("suspended")))
    run.put("discipline_notice", APPEND, notices)
    issued = batch.sparkSession.read.schema(NOTICE).parquet(
        run.store.folder("discipline_notice", run.outputs[-1].folder))
    run.put("student_warning", APPEND, assign_ids_after(
        issued.select("student_id", "warning_reason", "warning_date"), ["student_id"], "id",
        warnings.select("id")).select(*SCHEMAS["student_warning"].fieldNames()))
    chosen = issued.filter("suspended").join(known, "student_id").select(
        "student_id", "old_status", "warnings", F.col("warning_date").alias("latest_warning"))
    put_suspension_audit(run, chosen, as_of)
    run.change("student", SCHEMAS["student"], "id", chosen.withColumn("id", F.col("student_id")), suspend, t.student)
    run.commit(as_of)


def start_discipline(spark: SparkSession, source: str, lookup_root: str, store_root: str, checkpoint: str,
                     available_now: bool = False, interval: str = "1 minute",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Warn and suspend students as their results arrive (see ``warn_at_second_fail``)."""
    return each_batch(spark, source, "exam_result", checkpoint,
                       lambda batch: warn_at_second_fail(batch, lookup_root, store_root), available_now, interval,
                       max_files_per_trigger)


def passed_courses_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream of passes over the whole exam_result table; return who has passed what."""
    base = scratch_folder(spark, "passed_courses_stream")
    start_passed_courses(spark, table_path(root, "exam_result"), root, f"{base}/store", f"{base}/checkpoint",
                         available_now=True).awaitTermination()
    return TableStore(spark, f"{base}/store").read("passed_course", PASSED)


def discipline_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream of warnings over the whole exam_result table; return every warning with its consequence."""
    base = scratch_folder(spark, "discipline_stream")
    start_discipline(spark, table_path(root, "exam_result"), root, f"{base}/store", f"{base}/checkpoint",
                     available_now=True).awaitTermination()
    return TableStore(spark, f"{base}/store").read("discipline_notice", NOTICE)


# ---------------------------------------------------------------- reference SQL

PASSED_COURSES_SQL = """
SELECT r.student_id, r.course_id, min(e.id) AS result_id
FROM exam_result e JOIN registration r ON r.id = e.registration_id
WHERE e.status = 'PASS' AND r.student_id IS NOT NULL AND r.course_id IS NOT NULL GROUP BY ALL"""
