"""Prerequisite chains: every course's direct and indirect prerequisites, and cycles.

A course names at most one prerequisite, so the courses form chains that may
close into cycles (a course naming itself or a later course).  A chain ends at
NULL or at an id that is not a course.  The registration gate itself checks
only the direct prerequisite; these jobs serve curriculum planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.operators.chains import chain_closure, cycle_members
from academica.plans.enrolment import GATE_CTE, PREREQUISITE_NOT_MET, gate, passed_pairs
from academica.sources.tables import Tables


def prerequisite_edges(course: DataFrame) -> DataFrame:
    """(id, prerequisite_course_id) where the prerequisite is a known course."""
    known = course.select(F.col("id").alias("prerequisite_course_id"))
    return (course.filter(F.col("prerequisite_course_id").isNotNull())
            .select("id", "prerequisite_course_id")
            .join(known, "prerequisite_course_id", "left_semi"))


def closure(course: DataFrame) -> DataFrame:
    """(course_id, required_course_id, depth): every reachable prerequisite, fewest steps."""
    pairs = chain_closure(prerequisite_edges(course), "id", "prerequisite_course_id")
    return pairs.select(F.col("node").alias("course_id"),
                        F.col("reached").alias("required_course_id"),
                        F.col("depth").cast("int").alias("depth"))


def prerequisite_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every course's direct and indirect prerequisites with the fewest steps to each."""
    return closure(Tables(spark, root).course)


def cycles(course: DataFrame) -> DataFrame:
    """(course_id, cycle_length, cycle_min_id) for courses lying on a prerequisite cycle."""
    return cycle_members(course, "id", "prerequisite_course_id").select(
        F.col("node").alias("course_id"), F.col("cycle_size").cast("int").alias("cycle_length"),
        F.col("cycle_min").alias("cycle_min_id"))


def prerequisite_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Courses lying on a prerequisite cycle, with the cycle's length and smallest id."""
    return cycles(Tables(spark, root).course)


def opened_courses(student: DataFrame, course: DataFrame, registration: DataFrame,
                   exam_result: DataFrame) -> DataFrame:
    """(student_id, course_id, course_name, prerequisite_course_id): courses a student may go on with.

    The student passed the course's direct prerequisite and is not registered in the
    course.  Courses without a prerequisite are open to everyone and left out.
    """
    passed = (passed_pairs(registration, exam_result)
              .join(student.select(F.col("id").alias("student_id")), "student_id")
              .withColumnRenamed("course_id", "prerequisite_course_id"))
    follow_ups = course.filter(F.col("prerequisite_course_id").isNotNull()).select(
        F.col("id").alias("course_id"), F.col("name").alias("course_name"), "prerequisite_course_id")
    return (passed.join(follow_ups, "prerequisite_course_id")
            .join(registration.select("student_id", "course_id"), ["student_id", "course_id"], "left_anti")
            .select("student_id", "course_id", "course_name", "prerequisite_course_id"))


def next_courses(spark: SparkSession, root: str) -> DataFrame:
    """For study advice: the courses that each student's passed prerequisites have opened."""
    t = Tables(spark, root)
    return opened_courses(t.student, t.course, t.registration, t.exam_result)


def prerequisite_routes(course: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, routes) of courses with a prerequisite.

    pairs: (course_id, required_course_id, depth), unknown ids included.  routes:
    (course_id, route, obstacle), the same in order of depth, and UNKNOWN_COURSE or CYCLE
    if the way has no end.
    """
    pairs = chain_closure(course, "id", "prerequisite_course_id").select(
        F.col("node").alias("course_id"), F.col("reached").alias("required_course_id"), "depth")
    known = course.select(F.col("id").alias("required_course_id"), F.lit(True).alias("known"))
    looping = pairs.filter("course_id = required_course_id").select("required_course_id", F.lit(True).alias("loops"))
    obstacle = F.when(F.col("loops"), F.lit("CYCLE")).when(F.col("known").isNull(), F.lit("UNKNOWN_COURSE"))
    routes = (pairs.join(known, "required_course_id", "left").join(looping, "required_course_id", "left")
              .groupBy("course_id").agg(F.sort_array(F.collect_list(F.struct("depth", "required_course_id")))
                                        ["required_course_id"].alias("route"), F.max(obstacle).alias("obstacle")))
    return pairs, routes


def paths_to(refused: DataFrame, course: DataFrame, passed: DataFrame) -> DataFrame:
    """(change_id, student_id, course_id, courses_first, obstacle) for requests refused for a prerequisite.

    The way back from the course ends before the first prerequisite that the student has
    passed, or with the first course that has none.
    """
    pairs, routes = prerequisite_routes(course)
    # Each student and course is looked up once, however often it was requested.
    reached = (refused.select("student_id", "course_id").distinct().join(pairs, "course_id")
               .join(passed.select("student_id", F.col("course_id").alias("required_course_id")),
                     ["student_id", "required_course_id"])
               .groupBy("student_id", "course_id").agg(F.min("depth").alias("depth")))
    blocked = F.col("depth").isNull() & F.col("obstacle").isNotNull()
    steps = F.when(F.col("depth").isNull(), F.col("route")).otherwise(
        F.slice("route", F.lit(1), F.coalesce(F.col("depth") - 1, F.lit(0)).cast("int")))
    return (refused.join(reached, ["student_id", "course_id"], "left").join(routes, "course_id")
            .select("change_id", "student_id", "course_id", F.when(~blocked, F.reverse(steps)).alias("courses_first"),
                    F.when(blocked, F.col("obstacle")).alias("obstacle")))


def enrolment_path(spark: SparkSession, root: str) -> DataFrame:
    """For each request refused for a missing prerequisite, the courses to pass first, in order."""
    t = Tables(spark, root)
    refused = gate(t.register_change, t.course, t.registration, t.exam_result).filter(
        F.col("verdict") == PREREQUISITE_NOT_MET).select("change_id", "student_id", "course_id")
    return paths_to(refused, t.course, passed_pairs(t.registration, t.exam_result))


# ---------------------------------------------------------------- reference SQL
# Each statement states a job's result over the raw tables, for comparison in tests.

_WALK_CTE = """
edges AS (
  SELECT id, prerequisite_course_id AS nxt FROM course
  WHERE prerequisite_course_id IN (SELECT id FROM course)),
walk AS (
  SELECT id AS origin, nxt AS cur, 1 AS depth, least(id, nxt) AS low FROM edges
  UNION ALL
  SELECT w.origin, e.nxt, w.depth + 1, least(w.low, e.nxt)
  FROM walk w JOIN edges e ON e.id = w.cur
  WHERE w.cur <> w.origin AND w.depth < (SELECT count(*) FROM course))"""

PREREQUISITE_CLOSURE_SQL = f"""WITH RECURSIVE {_WALK_CTE}
SELECT origin AS course_id, cur AS required_course_id, min(depth)::INTEGER AS depth
FROM walk GROUP BY ALL"""

PREREQUISITE_CYCLES_SQL = f"""WITH RECURSIVE {_WALK_CTE}
SELECT origin AS course_id, min(depth)::INTEGER AS cycle_length, arg_min(low, depth) AS cycle_min_id
FROM walk WHERE cur = origin GROUP BY origin"""

NEXT_COURSES_SQL = """
SELECT s.id AS student_id, c.id AS course_id, c.name AS course_name, c.prerequisite_course_id
FROM student s JOIN course c ON EXISTS (
  SELECT 1 FROM registration r JOIN exam_result e ON e.registration_id = r.id
  WHERE e.status = 'PASS' AND r.student_id = s.id AND r.course_id = c.prerequisite_course_id)
WHERE NOT EXISTS (SELECT 1 FROM registration r WHERE r.student_id = s.id AND r.course_id = c.id)"""

ENROLMENT_PATH_SQL = f"""WITH RECURSIVE {GATE_CTE},
walk AS (
  SELECT change_id, student_id, course_id, course_id AS at, []::BIGINT[] AS courses_first, NULL::VARCHAR AS obstacle,
         false AS ended
  FROM gated WHERE verdict = 'PREREQUISITE_NOT_MET'
  UNION ALL
  SELECT w.change_id, w.student_id, w.course_id, c.prerequisite_course_id,
         CASE WHEN s.ends OR s.obstacle IS NOT NULL THEN w.courses_first
              ELSE list_prepend(c.prerequisite_course_id, w.courses_first) END,
         s.obstacle, s.ends OR s.obstacle IS NOT NULL
  FROM walk w JOIN course c ON c.id = w.at
  LEFT JOIN passed p ON p.student_id = w.student_id AND p.course_id = c.prerequisite_course_id
  LEFT JOIN course n ON n.id = c.prerequisite_course_id,
  LATERAL (SELECT c.prerequisite_course_id IS NULL OR p.student_id IS NOT NULL AS ends,
                  CASE WHEN c.prerequisite_course_id IS NULL OR p.student_id IS NOT NULL THEN NULL
                       WHEN n.id IS NULL THEN 'UNKNOWN_COURSE'
                       WHEN list_contains(w.courses_first, n.id) OR n.id = w.course_id THEN 'CYCLE' END AS obstacle) s
  WHERE NOT w.ended)
SELECT change_id, student_id, course_id, CASE WHEN obstacle IS NULL THEN courses_first END AS courses_first, obstacle
FROM walk WHERE ended"""
