"""How hard courses grade once the strength of their students is taken out.

Course means and student strengths depend on each other.  Without the strengths, what
remains is a symmetric system with one equation per course, solved by conjugate gradients.
Each step is two joins and two sums over (student, course) cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.plans.grading import load_exam_results
from academica.session import checkpoint_root
from academica.sources.tables import Tables

PRIOR = 5.0
#: Largest error of an adjusted mean, in points of the score.
TOLERANCE = 1e-5


def _through_students(cells: DataFrame, values: DataFrame, value: str, name: str) -> DataFrame:
    """(course_id, name): what the ``value`` of all courses adds up to for each course, by way of shared students."""
    of_students = (cells.join(values.select("course_id", value), "course_id").groupBy("student_id")
                   .agg(F.sum(F.col("n") * F.col(value)).alias("total")))
    return (cells.join(of_students, "student_id").groupBy("course_id")
            .agg(F.sum(F.col("n") * F.col("weight") * F.col("total")).alias(name)))


def adjust_means(scores: DataFrame, prior: float = PRIOR, tolerance: float = TOLERANCE) -> DataFrame:
    """(course_id, results, mean_score, adjusted_mean) from (student_id, course_id, score), none NULL.

    A student's strength is the sum of score minus adjusted mean over the student's
    scores, divided by their number plus ``prior``; an adjusted mean is the mean of score
    minus strength.
    """
    checkpoint_root(scores.sparkSession)
    cells = scores.groupBy("student_id", "course_id").agg(F.count("*").alias("n"), F.sum("score").alias("points"))
    students = cells.groupBy("student_id").agg((1 / (F.sum("n") + prior)).alias("weight"),
                                               F.sum("points").alias("all_points"), F.sum("n").alias("all_n"))
    cells = cells.join(students, "student_id").checkpoint()
    share = F.col("n") * F.col("weight")
    # ``slack``: by how much an equation's own coefficient exceeds all others together.
    state = (cells.groupBy("course_id")
             .agg(F.sum("n").alias("results"), F.sum("points").alias("points"),
                  F.sum(share * F.col("all_points")).alias("expected"), F.sum(share * prior).alias("slack"))
             .withColumn("mean_score", F.col("points") / F.col("results")).withColumn("x", F.col("mean_score")))
    state = (state.join(_through_students(cells, state, "x", "ax"), "course_id")
             .withColumn("r", F.col("points") - F.col("expected") - F.col("results") * F.col("x") + F.col("ax"))
             .withColumn("p", F.col("r") / F.col("results")).drop("ax", "points", "expected").checkpoint())

    def total(df: DataFrame, what: Column) -> float:
        return df.agg(F.sum(what)).first()[0] or 0.0

    size = total(state, F.col("r") ** 2 / F.col("results"))
    # No mean is further off than the largest remainder by slack.
    while (state.agg(F.max(F.abs("r") / F.col("slack"))).first()[0] or 0.0) > tolerance:
        moved = (state.join(_through_students(cells, state, "p", "ap"), "course_id")
                 .withColumn("ap", F.col("results") * F.col("p") - F.col("ap")).checkpoint())
        step = size / total(moved, F.col("p") * F.col("ap"))
        state = (moved.withColumn("x", F.col("x") + step * F.col("p")).withColumn("r", F.col("r") - step * F.col("ap"))
                 .drop("ap"))
        before, size = size, total(state, F.col("r") ** 2 / F.col("results"))
        state = state.withColumn("p", F.col("r") / F.col("results") + F.lit(size / before) * F.col("p"))
    return state.select("course_id", "results", "mean_score", F.col("x").alias("adjusted_mean"))


def course_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Each course's mean score, plain and adjusted for the strength of its students."""
    t = Tables(spark, root)
    scores = load_exam_results(t.exam_result)[0].filter("score IS NOT NULL").select("registration_id", "score")
    placed = t.registration.filter("student_id IS NOT NULL AND course_id IS NOT NULL").withColumnRenamed(
        "id", "registration_id")
    return adjust_means(scores.join(placed, "registration_id").select("student_id", "course_id", "score"))
