"""Grading jobs: loading raw results, letter grades, and grade corrections.

Raw exam results arrive with score text as typed, exact repeats and corrected
rows that reuse an id.  ``load_exam_results`` sets unusable rows aside; every
other grading job reads its output.  Correction batches apply all or nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.functions.grading import (letter_grade, pad_char, parse_score,
                                         register_letter_grade_function, score_is_valid)
from academica.functions.text import parse_date
from academica.operators.ids import run_id as make_run_id
from academica.operators.keyed import update_by_key
from academica.operators.quality import check_keys_exist
from academica.sources.schemas import GRADED_RESULT, SCHEMAS
from academica.sources.store import APPEND, REPLACE, Run, TableStore
from academica.sources.tables import Tables

KEY_CONFLICT, BAD_SCORE = "KEY_CONFLICT", "BAD_SCORE"


def _classified(exam_result: DataFrame) -> DataFrame:
    """Distinct raw rows with ``reason`` (NULL when loadable).

    Exact copies are removed by hashing whole rows, which spreads the rows of
    any one id over many tasks.  Ids held by two or more distinct rows are found
    with a partial aggregation on the id alone; they are rare, so adaptive
    execution broadcasts them back to the rows without shuffling the rows again.
    """
    rows = exam_result.dropDuplicates()
    conflicts = (rows.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
                 .filter(F.col("_versions") > 1).select("id", F.lit(True).alias("_conflict")))
    return (rows.join(conflicts, "id", "left")
            .withColumn("reason", F.when(F.col("_conflict"), F.lit(KEY_CONFLICT))
                        .when(~score_is_valid("score"), F.lit(BAD_SCORE)))
            .drop("_conflict"))


def load_exam_results(exam_result: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) from raw exam results.

    loaded: one row per usable id -- (id, registration_id, score INT, grade, status).
    quarantine: every distinct unusable row with its reason, score as raw text.
    """
    rows = _classified(exam_result)
    loaded = (rows.filter(F.col("reason").isNull())
              .select("id", "registration_id", parse_score("score").alias("score"),
                      "grade", "status"))
    quarantine = rows.filter(F.col("reason").isNotNull()).select(
        "id", "registration_id", "score", "grade", "status", "reason")
    return loaded, quarantine


def exam_result_load(spark: SparkSession, root: str) -> DataFrame:
    """Loaded exam results (one row per usable id, score parsed)."""
    return load_exam_results(Tables(spark, root).exam_result)[0]


def exam_result_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Exam result rows the load sets aside, with KEY_CONFLICT or BAD_SCORE."""
    return load_exam_results(Tables(spark, root).exam_result)[1]


def with_letter_grades(loaded: DataFrame) -> DataFrame:
    """Loaded results with ``letter_grade`` filled from the score bands."""
    return loaded.withColumn("letter_grade", letter_grade("score"))


def letter_grades(spark: SparkSession, root: str) -> DataFrame:
    """(id, score, letter_grade) for every loaded result."""
    return with_letter_grades(exam_result_load(spark, root)).select("id", "score", "letter_grade")


def letter_grade_rule(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct loaded score (NULL included) with its letter, via the SQL function."""
    name = register_letter_grade_function(spark)
    scores = exam_result_load(spark, root).select("score").distinct()
    return scores.select("score", F.call_function(name, F.col("score")).alias("letter_grade"))


def letter_grade_char2(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct loaded score with its letter padded to two characters ('F ', 'B+')."""
    scores = exam_result_load(spark, root).select("score").distinct()
    return scores.select("score", pad_char(letter_grade("score"), 2).alias("letter"))


def _results_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Loaded, lettered results joined to their registration's course (non-NULL)."""
    t = Tables(spark, root)
    reg = t.registration.filter(F.col("course_id").isNotNull()).select(
        F.col("id").alias("registration_id"), "course_id", "student_id")
    return with_letter_grades(exam_result_load(spark, root)).join(reg, "registration_id")


def letter_grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """(course_id, letter_grade, results): results per course and letter."""
    return (_results_by_course(spark, root).groupBy("course_id", "letter_grade")
            .agg(F.count(F.lit(1)).alias("results")))


def course_score_quantiles_approx(spark: SparkSession, root: str,
                                  accuracy: int = 10000) -> DataFrame:
    """(course_id, n_scores, p50, p90) with approximate quantiles of parsed scores.

    ``percentile_approx`` keeps a bounded summary per course (rank error at most
    n / accuracy), merged map-side, so a very popular course costs no more
    memory than a small one.
    """
    scored = _results_by_course(spark, root).filter(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (scored.groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("_q"))
            .select("course_id", "n_scores", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def student_transcript(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded result with its student's and course's names, score, letter and status."""
    t = Tables(spark, root)
    results = _results_by_course(spark, root).filter(F.col("student_id").isNotNull())
    students = t.student.select(F.col("id").alias("student_id"),
                                F.col("name").alias("student_name"))
    courses = t.course.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    return (results.join(students, "student_id").join(courses, "course_id")
            .select("student_id", "student_name", "course_id", "course_name",
                    F.col("id").alias("result_id"), "score", "letter_grade", "status"))


# ---------------------------------------------------------------- corrections

def grade_update_items_of(grade_update: DataFrame) -> DataFrame:
    """(batch_id, pos, result_id, grade): both lists paired by 1-based position.

    The shorter list is padded with NULL, so a batch yields as many items as its
    longer list; a batch with two empty lists yields none.
    """
    zipped = F.arrays_zip(F.col("result_ids").alias("result_id"),
                          F.col("grades").alias("grade"))
    return (grade_update.select("batch_id", F.posexplode(zipped).alias("pos0", "item"))
            .select("batch_id", (F.col("pos0") + 1).cast("int").alias("pos"),
                    F.col("item.result_id").alias("result_id"),
                    F.col("item.grade").alias("grade")))


def grade_update_items(spark: SparkSession, root: str) -> DataFrame:
    """Every correction batch's (result id, grade) items by position."""
    return grade_update_items_of(Tables(spark, root).grade_update)


def missing_result_items(grade_update: DataFrame, exam_result: DataFrame) -> DataFrame:
    """(batch_id, pos, result_id) for non-NULL items naming no exam result."""
    items = grade_update_items_of(grade_update).select("batch_id", "pos", "result_id")
    return check_keys_exist(items, "result_id", exam_result, "id").select(
        "batch_id", "pos", "result_id")


def check_keys_exist_query(spark: SparkSession, root: str) -> DataFrame:
    """Correction items naming a result id that does not exist."""
    t = Tables(spark, root)
    return missing_result_items(t.grade_update, t.exam_result)


def judge_batches(grade_update: DataFrame, exam_result: DataFrame) -> DataFrame:
    """(batch_id, items, committed, missing_ids) for every correction batch.

    A batch commits unless its lists differ in length, an item is NULL, or an id
    names no exam result.  Batches are judged independently: no batch adds or
    removes results.
    """
    missing = (missing_result_items(grade_update, exam_result)
               .groupBy("batch_id")
               .agg(F.array_sort(F.collect_set("result_id")).alias("_missing")))
    has_null = (F.exists("result_ids", lambda x: x.isNull())
                | F.exists("grades", lambda x: x.isNull()))
    judged = (grade_update.join(missing, "batch_id", "left")
              .select("batch_id", F.size("result_ids").cast("int").alias("items"),
                      F.coalesce("_missing", F.array().cast("array<bigint>")).alias("missing_ids"),
                      (F.size("result_ids") == F.size("grades")).alias("_same_length"),
                      has_null.alias("_has_null")))
    return judged.select(
        "batch_id", "items",
        (F.col("_same_length") & ~F.col("_has_null") & (F.size("missing_ids") == 0))
        .alias("committed"),
        "missing_ids")


def bulk_grade_update(spark: SparkSession, root: str) -> DataFrame:
    """Each correction batch: item count, whether it commits, unknown ids."""
    t = Tables(spark, root)
    return judge_batches(t.grade_update, t.exam_result)


def final_grades(grade_update: DataFrame, exam_result: DataFrame) -> DataFrame:
    """(id, final_grade, last_batch_id) for results changed by committed batches.

    Batches apply in batch_id order and items by position, so the item with the
    greatest (batch_id, pos) wins.  ``max_by`` merges partial maxima map-side,
    so an id corrected very often does not gather its items in one task.
    """
    committed = judge_batches(grade_update, exam_result).filter("committed").select("batch_id")
    items = grade_update_items_of(grade_update.join(committed, "batch_id", "left_semi"))
    order = F.struct("batch_id", "pos")
    return (items.groupBy(F.col("result_id").alias("id"))
            .agg(F.max_by(F.struct(F.col("grade").alias("final_grade"),
                                   F.col("batch_id").alias("last_batch_id")), order).alias("w"))
            .select("id", "w.final_grade", "w.last_batch_id"))


def graded_results_after_updates(spark: SparkSession, root: str) -> DataFrame:
    """Final grade of every result changed by committed batches."""
    t = Tables(spark, root)
    return final_grades(t.grade_update, t.exam_result)


def apply_grade_updates(grade_update: DataFrame, exam_result: DataFrame) -> DataFrame:
    """The exam_result table after all committed batches; status is not recomputed."""
    final = final_grades(grade_update, exam_result).select(
        "id", F.col("final_grade").alias("grade"))
    return update_by_key(exam_result, final, "id", ["grade"]).select(
        *SCHEMAS["exam_result"].fieldNames())


def grade_chosen_results(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """(id, score, letter_grade, error) for chosen result ids, by default all that corrections name.

    An id that can't be graded has an error instead: UNKNOWN_ID, or the reason
    for which the load sets its rows aside.
    """
    t = Tables(spark, root)
    if ids is None:
        chosen = t.grade_update.select(F.explode("result_ids").alias("id"))
    else:
        chosen = spark.createDataFrame([(i,) for i in ids], "id long")
    chosen = chosen.filter("id IS NOT NULL").distinct()
    loaded, quarantine = load_exam_results(t.exam_result)
    graded = with_letter_grades(loaded).select("id", "score", "letter_grade", F.lit(True).alias("_found"))
    reasons = quarantine.groupBy("id").agg(F.max("reason").alias("reason"))
    error = F.when(F.col("_found").isNull(), F.coalesce("reason", F.lit("UNKNOWN_ID")))
    return (chosen.join(graded, "id", "left").join(reasons, "id", "left")
            .select("id", "score", "letter_grade", error.alias("error")))


def load_result_periods(result_period: DataFrame) -> DataFrame:
    """(result_id, period_start, reason, text): exam periods as timestamps; BAD_DATE for text that is no date."""
    start = parse_date("period_start")
    blank = F.coalesce(F.trim("period_start"), F.lit("")) == ""
    return result_period.dropDuplicates().select(
        "result_id", start.alias("period_start"),
        F.when(~blank & start.isNull(), F.lit("BAD_DATE")).alias("reason"), F.col("period_start").alias("text"))


def result_period_load(spark: SparkSession, root: str) -> DataFrame:
    """(result_id, period_start, reason): exam periods as timestamps; BAD_DATE for other text."""
    return load_result_periods(Tables(spark, root).result_period).drop("text")


# ---------------------------------------------------------------- writers

def load_into(run: Run, t: Tables) -> None:
    """Put the loaded results, with letters, and the rows set aside."""
    loaded, quarantine = load_exam_results(t.exam_result)
    run.put("graded_result", REPLACE, with_letter_grades(loaded))
    run.put("exam_result_quarantine", REPLACE, quarantine)


def correct_into(run: Run, t: Tables) -> None:
    """Put the results after all committed correction batches, and the batches' verdicts.

    Corrections apply to the stored table if there is one.  Loaded results with
    letters (``graded_result``), if stored, get the same numeric grades.
    """
    results = run.read("exam_result", SCHEMAS["exam_result"], t.exam_result)
    final = final_grades(t.grade_update, results).select("id", F.col("final_grade").alias("grade"))
    verdicts = judge_batches(t.grade_update, results)
    graded = run.holds("graded_result")
    run.put("grade_update_verdict", REPLACE, verdicts)
    if graded:
        run.put("graded_result", REPLACE, update_by_key(run.read("graded_result", GRADED_RESULT), final, "id", ["grade"]))
    run.put("exam_result", REPLACE, apply_grade_updates(t.grade_update, results))


def _write(spark: SparkSession, root: str, store_root: str, run_id: str, step: Callable[[Run, Tables], None]) -> bool:
    """Commit one step as a run of its own; False if it was committed before."""
    run = TableStore(spark, store_root).begin(run_id)
    if run is None:
        return False
    step(run, Tables(spark, root))
    run.commit()
    return True


def write_exam_result_load(spark: SparkSession, root: str, store_root: str,
                           run_name: str) -> bool:
    """Write the loaded results (with letters) and the quarantine in one committed run."""
    return _write(spark, root, store_root, make_run_id("exam_result_load", run_name), load_into)


def write_grade_updates(spark: SparkSession, root: str, store_root: str,
                        run_name: str) -> bool:
    """Write the corrected results and the batch verdicts together (see ``correct_into``)."""
    return _write(spark, root, store_root, make_run_id("grade_update", run_name), correct_into)


def write_chosen_grades(spark: SparkSession, root: str, store_root: str, run_name: str,
                        ids: list[int] | None = None) -> bool:
    """Store the letter grades of chosen results; all other results stay as they are.

    Results are kept in buckets of their id, and only those that hold a chosen result
    are rewritten.  A first run loads all results, without letters.  Ids that can't be
    graded go to ``grade_error``, with the reason.
    """
    def step(run: Run, t: Tables) -> None:
        chosen = grade_chosen_results(spark, root, ids)
        loaded = load_exam_results(t.exam_result)[0].withColumn("letter_grade", F.lit(None).cast("string"))
        run.change("graded_result", GRADED_RESULT, "id", chosen.filter("error IS NULL"),
                   lambda rows, changes: update_by_key(rows, changes, "id", ["letter_grade"]), base=loaded)
        run.put("grade_error", APPEND, chosen.filter("error IS NOT NULL").select("id", "error"))
    return _write(spark, root, store_root, make_run_id("chosen_grades", run_name), step)


def write_result_periods(spark: SparkSession, root: str, store_root: str, run_name: str) -> bool:
    """Write the results' exam periods to one table, and rows whose text is no date, as given, to a quarantine."""
    def step(run: Run, t: Tables) -> None:
        periods = load_result_periods(t.result_period)
        run.put("result_period", REPLACE, periods.filter("reason IS NULL").select("result_id", "period_start"))
        run.put("result_period_quarantine", REPLACE, periods.filter("reason IS NOT NULL").select(
            "result_id", F.col("text").alias("period_start"), "reason"))
    return _write(spark, root, store_root, make_run_id("result_period_load", run_name), step)


# ---------------------------------------------------------------- reference SQL
# Each statement states a job's result over the raw tables, for comparison in tests.

LOADED_CTE = """
distinct_rows AS (SELECT DISTINCT * FROM exam_result),
classified AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
         score IS NULL OR regexp_matches(score, '^ *$') AS blank,
         CASE WHEN regexp_matches(score, '^ *(-?[0-9]+) *$')
              THEN TRY_CAST(regexp_extract(score, '^ *(-?[0-9]+) *$', 1) AS INTEGER) END AS parsed
  FROM distinct_rows),
loaded AS (
  SELECT id, registration_id, parsed AS score, grade, status FROM classified
  WHERE versions = 1 AND (blank OR parsed IS NOT NULL)),
lettered AS (
  SELECT *, CASE WHEN score < 50 THEN 'F' WHEN score < 60 THEN 'C' WHEN score < 70 THEN 'D'
                 WHEN score < 80 THEN 'B' WHEN score < 90 THEN 'B+' ELSE 'A+' END AS letter_grade
  FROM loaded)"""

EXAM_RESULT_LOAD_SQL = f"WITH {LOADED_CTE} SELECT * FROM loaded"

EXAM_RESULT_QUARANTINE_SQL = f"""WITH {LOADED_CTE}
SELECT id, registration_id, score, grade, status,
       CASE WHEN versions > 1 THEN 'KEY_CONFLICT' ELSE 'BAD_SCORE' END AS reason
FROM classified WHERE versions > 1 OR NOT (blank OR parsed IS NOT NULL)"""

LETTER_GRADES_SQL = f"WITH {LOADED_CTE} SELECT id, score, letter_grade FROM lettered"

LETTER_GRADE_RULE_SQL = f"WITH {LOADED_CTE} SELECT DISTINCT score, letter_grade FROM lettered"

LETTER_GRADE_CHAR2_SQL = f"""WITH {LOADED_CTE}
SELECT DISTINCT score, rpad(letter_grade, 2, ' ') AS letter FROM lettered"""

LETTER_GRADE_DISTRIBUTION_SQL = f"""WITH {LOADED_CTE}
SELECT r.course_id, l.letter_grade, count(*)::BIGINT AS results
FROM lettered l JOIN registration r ON r.id = l.registration_id
WHERE r.course_id IS NOT NULL GROUP BY ALL"""

STUDENT_TRANSCRIPT_SQL = f"""WITH {LOADED_CTE}
SELECT r.student_id, s.name AS student_name, r.course_id, c.name AS course_name,
       l.id AS result_id, l.score, l.letter_grade, l.status
FROM lettered l JOIN registration r ON r.id = l.registration_id
JOIN student s ON s.id = r.student_id JOIN course c ON c.id = r.course_id"""

_ITEMS_CTE = """
items AS (
  SELECT batch_id, i::INTEGER AS pos, result_ids[i] AS result_id, grades[i] AS grade
  FROM grade_update,
       range(1, greatest(len(result_ids), len(grades)) + 1) AS t(i))"""

GRADE_UPDATE_ITEMS_SQL = f"WITH {_ITEMS_CTE} SELECT * FROM items"

CHECK_KEYS_EXIST_SQL = f"""WITH {_ITEMS_CTE}
SELECT batch_id, pos, result_id FROM items
WHERE result_id IS NOT NULL AND result_id NOT IN (SELECT id FROM exam_result)"""

_JUDGED_CTE = f"""{_ITEMS_CTE},
missing AS (
  SELECT batch_id, list_sort(list(DISTINCT result_id)) AS ids FROM items
  WHERE result_id IS NOT NULL AND result_id NOT IN (SELECT id FROM exam_result)
  GROUP BY batch_id),
judged AS (
  SELECT g.batch_id, len(g.result_ids)::INTEGER AS items,
         len(g.result_ids) = len(g.grades)
           AND list_count(g.result_ids) = len(g.result_ids)
           AND list_count(g.grades) = len(g.grades)
           AND m.ids IS NULL AS committed,
         coalesce(m.ids, []::BIGINT[]) AS missing_ids
  FROM grade_update g LEFT JOIN missing m USING (batch_id))"""

BULK_GRADE_UPDATE_SQL = f"WITH {_JUDGED_CTE} SELECT * FROM judged"

GRADED_RESULTS_AFTER_UPDATES_SQL = f"""WITH {_JUDGED_CTE},
applied AS (
  SELECT i.*, row_number() OVER (PARTITION BY result_id ORDER BY i.batch_id DESC, pos DESC) AS rn
  FROM items i JOIN judged j USING (batch_id) WHERE j.committed)
SELECT result_id AS id, grade AS final_grade, batch_id AS last_batch_id FROM applied WHERE rn = 1"""
