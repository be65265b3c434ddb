"""Closing a term, and rebuilding the audit trail from its sources.

Closing runs the term's jobs in order.  Each reads what the one before it has staged,
and all their tables become visible together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.operators.ids import assign_ids, run_id as make_run_id
from academica.plans.discipline import (AS_OF, MIN_FAILS, MIN_WARNINGS, SUSPENDED, candidates, fail_counts, now,
                                        suspension_audit_rows, warn_and_suspend_into)
from academica.plans.enrolment import APPLIED_CHANGES_CTE, merge_changes, merge_into
from academica.plans.grading import LOADED_CTE, correct_into, load_exam_results, load_into
from academica.sources.schemas import AUDIT_TRAIL
from academica.sources.store import APPEND, DROPPED, TableStore
from academica.sources.tables import Tables


def student_outcomes(student: DataFrame, exam_result: DataFrame, registration: DataFrame, warning: DataFrame
                     ) -> DataFrame:
    """One row per student: FAIL results, whether they bring a warning, all warnings, and the status they lead to."""
    warned = F.coalesce(F.col("fail_count") >= MIN_FAILS, F.lit(False))
    counts = warning.filter("student_id IS NOT NULL").groupBy("student_id").agg(F.count("*").alias("old"))
    return (student.select(F.col("id").alias("student_id"), "academic_status")
            .join(fail_counts(exam_result, registration), "student_id", "left").join(counts, "student_id", "left")
            .withColumn("warned", warned)
            .withColumn("warnings", F.coalesce("old", F.lit(0)) + F.col("warned").cast("long"))
            .withColumn("suspended", F.col("warnings") >= MIN_WARNINGS)
            .select("student_id", F.coalesce("fail_count", F.lit(0)).alias("fail_count"), "warned", "warnings",
                    "suspended", F.when(F.col("suspended"), F.lit(SUSPENDED)).otherwise(F.col("academic_status"))
                    .alias("academic_status")))


def term_close(spark: SparkSession, root: str) -> DataFrame:
    """Each student's outcome after the term's enrolment changes, results, warnings and suspensions."""
    t = Tables(spark, root)
    registration = merge_changes(t.register_change, t.registration, t.course, t.exam_result)[0]
    return student_outcomes(t.student, load_exam_results(t.exam_result)[0], registration, t.student_warning)


def write_term_close(spark: SparkSession, root: str, store_root: str, as_of: dt.datetime | None = None) -> bool:
    """Close the term: every table that its jobs change becomes visible in one commit.

    The jobs are the enrolment merge, the load of results, grade corrections, warnings
    and suspensions.  A retry with the same ``as_of`` changes nothing more.
    """
    as_of = as_of or now()
    run = TableStore(spark, store_root).begin(make_run_id("term_close", as_of.isoformat()))
    if run is None:
        return False
    t = Tables(spark, root)
    merge_into(run, t)
    load_into(run, t)
    correct_into(run, t)
    warn_and_suspend_into(run, t, as_of)
    run.commit(as_of)
    return True


def audit_trail_rebuild(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The audit trail of all applied enrolment changes and all suspensions, numbered from 1 without gaps."""
    t = Tables(spark, root)
    changes = merge_changes(t.register_change, t.registration, t.course, t.exam_result)[1]
    # Ids follow change and student ids; suspensions come second where these are equal.
    rows = (changes.withColumnRenamed("change_id", "source_id").withColumn("source", F.lit(1))
            .unionByName(suspension_audit_rows(candidates(t.student, t.student_warning), as_of).drop("old_status")
                         .withColumnRenamed("student_id", "source_id").withColumn("source", F.lit(2))))
    bounds = t.register_change.select(F.col("change_id").alias("source_id"))
    return assign_ids(rows.drop("audit_id"), ["source_id", "source"], "audit_id", bounds_from=bounds).select(
        *AUDIT_TRAIL.fieldNames())


def write_audit_trail_rebuild(spark: SparkSession, root: str, store_root: str,
                              as_of: dt.datetime | None = None) -> bool:
    """Drop the stored audit trail, if any, and store the rebuilt one; later rows continue its ids."""
    as_of = as_of or now()
    run = TableStore(spark, store_root).begin(make_run_id("audit_trail_rebuild", as_of.isoformat()))
    if run is None:
        return False
    if run.holds("audit_trail"):
        run.put("audit_trail", DROPPED)
    run.put("audit_trail", APPEND, audit_trail_rebuild(spark, root, as_of))
    run.commit(as_of)
    return True


# ---------------------------------------------------------------- reference SQL

TERM_CLOSE_SQL = f"""WITH {APPLIED_CHANGES_CTE}, {LOADED_CTE},
steps AS (
  SELECT id, student_id, NULL::BIGINT AS change_id, 'ROW' AS op FROM registration
  UNION ALL SELECT id, student_id, change_id, op FROM applied WHERE done),
merged AS (
  SELECT id, max_by({{'s': student_id, 'op': op}},
         coalesce(change_id, -1)) AS newest
  FROM steps GROUP BY id),
fails AS (
  SELECT m.newest.s AS student_id, count(*) AS n FROM loaded l JOIN merged m ON m.id = l.registration_id
  WHERE l.status = 'FAIL' AND m.newest.op <> 'DELETE' GROUP BY ALL),
counted AS (
  SELECT s.id AS student_id, s.academic_status, coalesce(f.n, 0)::BIGINT AS fail_count,
         coalesce(f.n, 0) >= 2 AS warned,
         (SELECT count(*) FROM student_warning w WHERE w.student_id = s.id) + (coalesce(f.n, 0) >= 2)::BIGINT
           AS warnings
  FROM student s LEFT JOIN fails f ON f.student_id = s.id)
SELECT student_id, fail_count, warned, warnings, warnings >= 3 AS suspended,
       CASE WHEN warnings >= 3 THEN 'Suspended' ELSE academic_status END AS academic_status
FROM counted"""
