"""Who was enrolled in what and when, and whom an exam result belongs to.

An enrolment can move to another student or course after an exam was taken.
The versions of each registration tell what it was at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academica.plans.enrolment import APPLIED_CHANGES_CTE, change_events, replay, versions
from academica.plans.grading import LOADED_CTE, load_exam_results, load_result_periods
from academica.sources.tables import Tables


def registration_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every registration, with the changes that began and ended it."""
    t = Tables(spark, root)
    events = change_events(t.register_change, t.registration, t.course, t.exam_result)
    return versions(replay(events, t.registration, t.exam_result))


def attribute(results: DataFrame, history: DataFrame) -> DataFrame:
    """(result_id, period_start, student_id, course_id, enrolled, moved) for each result.

    ``results`` has (result_id, registration_id, period_start).  Of the versions that had
    begun by the period's start, the one with the greatest change id counts; for a
    result without a period, of all versions.  ``moved`` marks results whose
    registration names another student or course today.

    Results and versions are sorted together by time within each registration, and a
    running maximum carries the version along: one shuffle, and no pairs of results and versions.
    """
    row = F.struct("student_id", "course_id")
    starts = history.select("registration_id", F.col("from_ts").alias("at"), F.lit(0).alias("kind"),
                            F.struct(F.coalesce("from_change_id", F.lit(-1 << 63)).alias("change_id"), row.alias("row"))
                            .alias("version"),
                            F.when(F.col("to_change_id").isNull(), row).alias("now"))
    end = F.to_timestamp_ntz(F.lit("9999-12-31 23:59:59"))
    asked = results.filter("registration_id IS NOT NULL").select(
        "registration_id", F.coalesce("period_start", end).alias("at"), F.lit(1).alias("kind"), "result_id",
        "period_start")
    registration = Window.partitionBy("registration_id")
    so_far = registration.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (asked.unionByName(starts, allowMissingColumns=True)
             .withColumn("then", F.max("version").over(so_far)["row"])
             .withColumn("now", F.max("now").over(registration)).filter("kind = 1"))
    known = found.select("result_id", "period_start", "then", "now").unionByName(
        results.filter("registration_id IS NULL").select("result_id", "period_start"), allowMissingColumns=True)
    same = (F.col("then.student_id").eqNullSafe(F.col("now.student_id"))
            & F.col("then.course_id").eqNullSafe(F.col("now.course_id")))
    return known.select("result_id", "period_start", "then.student_id", "then.course_id",
                        F.col("then").isNotNull().alias("enrolled"),
                        (F.col("period_start").isNotNull() & ~same).alias("moved"))


def result_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The student and course of each loaded result, as its registration was when the exam period began."""
    t = Tables(spark, root)
    periods = load_result_periods(t.result_period).select(F.col("result_id").alias("id"), "period_start")
    results = load_exam_results(t.exam_result)[0].select("id", "registration_id").join(periods, "id", "left")
    return attribute(results.withColumnRenamed("id", "result_id"), registration_history(spark, root))


# ---------------------------------------------------------------- reference SQL

_HISTORY_CTE = f"""{APPLIED_CHANGES_CTE},
steps AS (
  SELECT id, student_id, course_id, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS ts, 'ROW' AS op FROM registration
  UNION ALL SELECT id, student_id, course_id, change_id, ts, op FROM applied WHERE done),
history AS (
  SELECT id AS registration_id, student_id, course_id, change_id AS from_change_id, ts AS from_ts, op,
         lead(change_id) OVER w AS to_change_id, lead(ts) OVER w AS to_ts
  FROM steps WINDOW w AS (PARTITION BY id ORDER BY change_id NULLS FIRST))"""

REGISTRATION_HISTORY_SQL = f"WITH {_HISTORY_CTE} SELECT * EXCLUDE op FROM history WHERE op <> 'DELETE'"

RESULT_ATTRIBUTION_SQL = f"""WITH {_HISTORY_CTE}, {LOADED_CTE},
periods AS (
  SELECT DISTINCT result_id, CASE WHEN regexp_full_match(trim(period_start, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                  THEN TRY_CAST(trim(period_start, ' ') AS TIMESTAMP) END AS period_start
  FROM result_period),
pairs AS (
  SELECT l.id, p.period_start, h.registration_id, h.student_id, h.course_id,
         row_number() OVER (PARTITION BY l.id ORDER BY h.from_change_id DESC NULLS LAST) AS n
  FROM loaded l LEFT JOIN periods p ON p.result_id = l.id
  LEFT JOIN history h ON h.registration_id = l.registration_id AND h.op <> 'DELETE'
    AND (h.from_ts IS NULL OR p.period_start IS NULL OR h.from_ts <= p.period_start))
SELECT p.id AS result_id, p.period_start, p.student_id, p.course_id, p.registration_id IS NOT NULL AS enrolled,
       p.period_start IS NOT NULL AND (p.student_id IS DISTINCT FROM c.student_id
                                       OR p.course_id IS DISTINCT FROM c.course_id) AS moved
FROM pairs p LEFT JOIN loaded l ON l.id = p.id
LEFT JOIN history c ON c.registration_id = l.registration_id AND c.to_change_id IS NULL AND c.op <> 'DELETE'
WHERE p.n = 1"""
