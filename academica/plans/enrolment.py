"""Enrolment jobs: the prerequisite gate, the change feed and its audit trail.

A registration request is accepted when its course has no prerequisite, or
when the student has at least one PASS result in a registration for that
prerequisite.  Only the direct prerequisite counts.  Requests are judged
against the registration and exam_result tables as given, never against each
other, so the gate is a pair of joins rather than a row-by-row check.

The change feed (INSERT / DELETE / UPDATE of registrations) is validated,
gated, numbered and applied in change_id order.  Its ordered effect per
registration id is computed with window functions over that id's changes, so
the merge is one shuffle on the registration id, with no loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academica.functions.text import registration_payload
from academica.operators.ids import assign_ids, run_id as make_run_id
from academica.operators.quality import check_delete_restrict
from academica.session import checkpoint_root
from academica.sources.schemas import AUDIT_TRAIL, SCHEMAS
from academica.sources.store import APPEND, REPLACE, Run, TableStore
from academica.sources.tables import Tables

OPS = ("INSERT", "DELETE", "UPDATE")
UNKNOWN_COURSE = "UNKNOWN_COURSE"
NO_PREREQUISITE = "NO_PREREQUISITE"
PREREQUISITE_MET = "PREREQUISITE_MET"
PREREQUISITE_NOT_MET = "PREREQUISITE_NOT_MET"
ELIGIBLE_VERDICTS = (NO_PREREQUISITE, PREREQUISITE_MET)

# More changes than this to an id that does not exist are kept out of the per-id replay.
FREQUENT = 1_000_000

GATE_COLUMNS = ["change_id", "registration_id", "student_id", "course_id", "ts",
                "prerequisite_course_id", "verdict", "eligible"]


def distinct_changes(register_change: DataFrame) -> DataFrame:
    """One row per change_id; redelivered copies are identical, so any one is kept."""
    return register_change.dropDuplicates()


def insert_requests(register_change: DataFrame) -> DataFrame:
    """Registration requests: changes whose op is exactly 'INSERT', one per change_id."""
    return distinct_changes(register_change.filter(F.col("op") == "INSERT"))


def passed_pairs(registration: DataFrame, exam_result: DataFrame) -> DataFrame:
    """Distinct (student_id, course_id) pairs with at least one result status exactly 'PASS'.

    The semi join keeps each registration once however many passes it has, and
    the distinct keeps each pair once, so the gate's join cannot fan out.
    """
    passes = (exam_result.filter(F.col("status") == "PASS")
              .select(F.col("registration_id").alias("id")))
    return (registration.join(passes, "id", "left_semi")
            .filter(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
            .select("student_id", "course_id").distinct())


def passed_pairs_for(needed: DataFrame, registration: DataFrame,
                     exam_result: DataFrame) -> DataFrame:
    """The pairs of ``needed`` (student_id, course_id) that have a result exactly 'PASS'.

    Used for small request sets (one micro-batch): the needed pairs and then
    the matching registration ids are small enough to broadcast, so the large
    tables are scanned once and never shuffled.
    """
    wanted = (needed.filter(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
              .distinct())
    regs = registration.join(wanted, ["student_id", "course_id"], "left_semi")
    passes = (exam_result.filter(F.col("status") == "PASS")
              .select(F.col("registration_id").alias("id")))
    return regs.join(passes, "id", "left_semi").select("student_id", "course_id").distinct()


def judge_requests(requests: DataFrame, course: DataFrame, registration: DataFrame | None = None,
                   exam_result: DataFrame | None = None, narrow: bool = False,
                   passed: DataFrame | None = None) -> DataFrame:
    """Requests with ``prerequisite_course_id``, ``verdict`` and ``eligible``.

    The course table is small and keyed by id, so the first join is a lookup
    (broadcast when its measured size allows).  The pass check joins on
    (student_id, prerequisite); rows without a prerequisite carry a NULL key and
    are spread by adaptive skew handling if they pile up in one partition.
    With ``narrow`` the passes are looked up only for the requested pairs, the
    cheaper plan when ``requests`` is a small batch.  ``passed`` may give the passed
    (student_id, course_id) pairs; then neither registrations nor results are needed.
    """
    courses = course.select(F.col("id").alias("course_id"), "prerequisite_course_id",
                            F.lit(True).alias("_known"))
    with_course = requests.join(courses, "course_id", "left")
    if passed is not None:
        pairs = passed
    elif narrow:
        pairs = passed_pairs_for(
            with_course.select("student_id",
                               F.col("prerequisite_course_id").alias("course_id")),
            registration, exam_result)
    else:
        pairs = passed_pairs(registration, exam_result)
    passes = pairs.select("student_id", F.col("course_id").alias("prerequisite_course_id"),
                          F.lit(True).alias("_passed"))
    judged = with_course.join(passes, ["student_id", "prerequisite_course_id"], "left")
    verdict = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_COURSE))
               .when(F.col("prerequisite_course_id").isNull(), F.lit(NO_PREREQUISITE))
               .when(F.col("_passed"), F.lit(PREREQUISITE_MET))
               .otherwise(F.lit(PREREQUISITE_NOT_MET)))
    return (judged.withColumn("verdict", verdict)
            .withColumn("eligible", F.col("verdict").isin(*ELIGIBLE_VERDICTS))
            .drop("_known", "_passed"))


def gate(register_change: DataFrame, course: DataFrame, registration: DataFrame,
         exam_result: DataFrame) -> DataFrame:
    """The gate's verdict for every registration request in the feed."""
    return judge_requests(insert_requests(register_change), course, registration,
                          exam_result).select(*GATE_COLUMNS)


def registration_gate(spark: SparkSession, root: str) -> DataFrame:
    """The prerequisite gate's verdict for every registration request of the feed."""
    t = Tables(spark, root)
    return gate(t.register_change, t.course, t.registration, t.exam_result)


def write_gate(spark: SparkSession, root: str, store_root: str, run_name: str) -> bool:
    """Route requests to an accepted and a rejected table, committed together."""
    judged = registration_gate(spark, root)
    store = TableStore(spark, store_root)
    return store.run(make_run_id("registration_gate", run_name), {
        "accepted": (APPEND, judged.filter("eligible")),
        "rejected": (APPEND, judged.filter(~F.col("eligible"))),
    })


def strict_batches(judged: DataFrame) -> DataFrame:
    """(batch_date, student_id, requests, rejected, committed) per student and day.

    A batch is all requests of one student on one calendar day (NULL students
    form one batch per day); it commits only when none of its requests is rejected.
    """
    return (judged.groupBy(F.to_date("ts").alias("batch_date"), "student_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(~F.col("eligible")).alias("rejected"))
            .withColumn("committed", F.col("rejected") == 0))


def registration_gate_strict(spark: SparkSession, root: str) -> DataFrame:
    """Per student and day: requests, rejections, and whether the batch commits."""
    return strict_batches(registration_gate(spark, root))


def gate_rejections_by_course(spark: SparkSession, root: str) -> DataFrame:
    """(course_id, verdict, requests, students) over all registration requests."""
    return (registration_gate(spark, root).groupBy("course_id", "verdict")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("student_id").alias("students")))


# ---------------------------------------------------------------- change feed

def change_reason() -> Column:
    """Why a change is invalid ('UNKNOWN_OP', 'MISSING_TARGET'), NULL when it is valid."""
    known = F.coalesce(F.col("op").isin(*OPS), F.lit(False))
    return (F.when(~known, F.lit("UNKNOWN_OP"))
            .when(F.col("op").isin("DELETE", "UPDATE") & F.col("registration_id").isNull(),
                  F.lit("MISSING_TARGET")))


def validate_changes(register_change: DataFrame) -> DataFrame:
    """One row per change_id with ``valid`` and the first failing ``reason``.

    'UNKNOWN_OP' when op is not exactly INSERT, DELETE or UPDATE (case matters);
    'MISSING_TARGET' when a DELETE or UPDATE names no registration_id.
    """
    return (distinct_changes(register_change)
            .withColumn("reason", change_reason())
            .withColumn("valid", F.col("reason").isNull())
            .select(*SCHEMAS["register_change"].fieldNames(), "valid", "reason"))


def register_change_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct change with ``valid`` and the first failing rule."""
    return validate_changes(Tables(spark, root).register_change)


def new_registration_ids(register_change: DataFrame, registration: DataFrame) -> DataFrame:
    """(change_id, registration_id) for INSERT requests that arrive without an id.

    Numbered M+1, M+2, ... in change_id order, M the largest id in use in the
    table or named anywhere in the feed.  ``assign_ids`` numbers by global rank,
    so the result does not depend on partitioning.
    """
    used = (registration.select("id")
            .unionByName(register_change.select(F.col("registration_id").alias("id"))))
    top = F.coalesce(used.agg(F.max("id")).scalar(), F.lit(0))
    needing = insert_requests(register_change).filter(F.col("registration_id").isNull())
    return assign_ids(needing.select("change_id"), ["change_id"], "registration_id",
                      start=top + F.lit(1),
                      bounds_from=register_change.filter(F.col("registration_id").isNull()))


def registration_id_assignment(spark: SparkSession, root: str) -> DataFrame:
    """New registration ids for requests that arrive without one."""
    t = Tables(spark, root)
    return new_registration_ids(t.register_change, t.registration)


def audit_rows(changes: DataFrame) -> DataFrame:
    """Audit-trail rows for INSERT and DELETE changes (other ops give none).

    An insert fills new_data and a delete old_data with the fixed payload; the
    change's ts is the log time.  audit_id is the change_id, which is unique and
    stays the same when a change is seen again, so ids never collide on retry.
    """
    payload = registration_payload(F.col("student_id"), F.col("course_id"))
    rows = changes.filter(F.col("op").isin("INSERT", "DELETE"))
    return rows.select(
        "change_id",
        F.col("change_id").alias("audit_id"),
        F.lit("Register").alias("table_name"),
        F.when(F.col("op") == "INSERT", F.lit("INSERTING")).otherwise(F.lit("DELETING"))
        .alias("operation"),
        F.when(F.col("op") == "DELETE", payload).alias("old_data"),
        F.when(F.col("op") == "INSERT", payload).alias("new_data"),
        F.col("ts").alias("logged_at"))


def registration_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit-trail rows for every INSERT and DELETE change."""
    changes = Tables(spark, root).register_change.filter(F.col("op").isin("INSERT", "DELETE"))
    return audit_rows(distinct_changes(changes))


def after_stored_ids(rows: DataFrame, store: TableStore | Run) -> DataFrame:
    """Audit rows, numbered in change_id order from the id after the stored trail's last."""
    top = F.coalesce(store.read("audit_trail", AUDIT_TRAIL).agg(F.max("audit_id")).scalar(), F.lit(0))
    return assign_ids(rows.drop("audit_id"), ["change_id"], "audit_id", start=top + F.lit(1)).select(
        *AUDIT_TRAIL.fieldNames())


def write_registration_audit(spark: SparkSession, root: str, store_root: str,
                             run_name: str) -> bool:
    """Append the audit rows once; a retry of the same feed appends nothing more."""
    store = TableStore(spark, store_root)
    return store.run(make_run_id("registration_audit", run_name),
                     {"audit_trail": (APPEND, after_stored_ids(registration_audit(spark, root), store))})


def blocked_deletions(register_change: DataFrame, exam_result: DataFrame) -> DataFrame:
    """(change_id, registration_id, blocking_results) for deletions that results depend on."""
    deletes = distinct_changes(register_change.filter(
        (F.col("op") == "DELETE") & F.col("registration_id").isNotNull())
    ).select("change_id", "registration_id")
    return check_delete_restrict(deletes, "registration_id", exam_result, "registration_id",
                                 "id", "blocking_results").select(
        "change_id", "registration_id", "blocking_results")


def check_delete_restrict_query(spark: SparkSession, root: str) -> DataFrame:
    """Requested deletions that exam results still point at."""
    t = Tables(spark, root)
    return blocked_deletions(t.register_change, t.exam_result)


def course_enrolment_counts(spark: SparkSession, root: str) -> DataFrame:
    """(course_id, registrations, students) per non-NULL course in the registration table."""
    return (Tables(spark, root).registration.filter(F.col("course_id").isNotNull())
            .groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_distinct("student_id").alias("students")))


def course_distinct_students_approx(spark: SparkSession, root: str,
                                    log2_buckets: int = 14) -> DataFrame:
    """(course_id, approx_students) with a HyperLogLog sketch per course.

    The sketch is merged map-side and needs no shuffle of (course, student)
    pairs.  It grows with the number of students up to a fixed size, so the many
    small courses cost little.
    """
    return (Tables(spark, root).registration.filter(F.col("course_id").isNotNull())
            .groupBy("course_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", log2_buckets))
                 .alias("approx_students")))


def duplicate_registrations(spark: SparkSession, root: str) -> DataFrame:
    """(student_id, course_id, registrations, registration_ids) for repeated enrolments."""
    reg = Tables(spark, root).registration.filter(
        F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
    return (reg.groupBy("student_id", "course_id")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.array_sort(F.collect_list("id")).alias("registration_ids"))
            .filter(F.col("registrations") >= 2))


# ---------------------------------------------------------------- merge

def change_events(register_change: DataFrame, registration: DataFrame, course: DataFrame,
                  exam_result: DataFrame) -> DataFrame:
    """The feed's valid changes, one per change_id, ready to be applied to the registration table.

    ``id`` is the registration named, or the new one of an insert that names none;
    ``verdict`` and ``eligible`` are the gate's for inserts.
    """
    valid = validate_changes(register_change).filter("valid").drop("valid", "reason")
    judged = judge_requests(valid.filter(F.col("op") == "INSERT"), course, registration,
                            exam_result)
    # Inserts without an id are numbered in place (no join back on change_id).
    used = (registration.select("id")
            .unionByName(register_change.select(F.col("registration_id").alias("id"))))
    top = F.coalesce(used.agg(F.max("id")).scalar(), F.lit(0))
    numbered = assign_ids(judged.filter(F.col("registration_id").isNull()).drop(
        "registration_id"), ["change_id"], "registration_id", start=top + F.lit(1),
        bounds_from=register_change.filter(F.col("registration_id").isNull()))
    others = valid.filter(F.col("op") != "INSERT").select(
        *valid.columns, F.lit(None).cast("string").alias("verdict"),
        F.lit(False).alias("eligible"))
    columns = ["change_id", "op", "student_id", "course_id", "ts", "verdict", "eligible",
               F.col("registration_id").alias("id")]
    events = (judged.filter(F.col("registration_id").isNotNull()).select(*columns)
              .unionByName(numbered.select(*columns))
              .unionByName(others.select(*columns)))
    # The events feed several branches below; writing them once to the shared
    # checkpoint folder runs the validation, gate and numbering plan a single
    # time and cuts the lineage a lost executor would otherwise replay.
    checkpoint_root(register_change.sparkSession)
    return events.checkpoint()


def unknown_frequent_ids(events: DataFrame, registration: DataFrame, most: int) -> DataFrame:
    """Ids named by over ``most`` changes, though no registration ever has them.

    There is at most one for every ``most`` changes, which bounds the result's size.
    """
    often = events.groupBy("id").count().filter(F.col("count") > most).select("id")
    inserted = events.filter((F.col("op") == "INSERT") & F.col("eligible")).select("id")
    live = registration.select("id").unionByName(inserted).join(F.broadcast(often), "id", "left_semi")
    return often.join(live, "id", "left_anti")


def replay(events: DataFrame, registration: DataFrame, exam_result: DataFrame, most: int = FREQUENT) -> DataFrame:
    """Registration rows and changes in their order per id, each change with its ``outcome``.

    ``events`` is as ``change_events`` gives it.  The columns are the same, plus
    ``outcome``: APPLIED or why a change did nothing.  Registration rows come first,
    with op 'ROW' and no change_id.  Rows, changes and the results that forbid
    deletions meet in one shuffle on the id, and windows over one sort settle
    all changes of an id.  Over ``most`` changes of an id that never exists are settled apart.
    """
    idle = None
    frequent = unknown_frequent_ids(events, registration, most)
    if not frequent.isEmpty():
        # All changes of an id meet in one task.  Those of an unknown id do nothing, so they stay out.
        idle = events.join(F.broadcast(frequent), "id", "left_semi").withColumn("outcome", F.when(
            F.col("op") == "INSERT", F.lit("NOT_ELIGIBLE")).otherwise(F.lit("UNKNOWN_ID")))
        events = events.join(F.broadcast(frequent), "id", "left_anti")
    rows = registration.select("id", "student_id", "course_id", F.lit("ROW").alias("op"))
    held = (exam_result.filter(F.col("registration_id").isNotNull())
            .select(F.col("registration_id").alias("id"), F.lit("RESULT").alias("op")))
    together = (events.unionByName(rows, allowMissingColumns=True)
                .unionByName(held, allowMissingColumns=True))

    order = Window.partitionBy("id").orderBy("change_id")         # NULLs first: rows and results
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    op = F.col("op")
    together = together.withColumn("_held", F.max(op == "RESULT").over(before))
    # Existence is set by a row, an accepted insert or a deletion that no result forbids.
    sets = (F.when((op == "ROW") | (op == "INSERT") & F.col("eligible"), F.lit(True))
            .when((op == "DELETE") & ~F.col("_held"), F.lit(False)))
    exists = F.coalesce(F.last(sets, ignorenulls=True).over(before), F.lit(False))
    outcome = (F.when(op == "ROW", F.lit(None))
               .when((op == "INSERT") & ~F.col("eligible"), F.lit("NOT_ELIGIBLE"))
               .when((op == "INSERT") & F.col("_exists"), F.lit("ID_EXISTS"))
               .when((op != "INSERT") & ~F.col("_exists"), F.lit("UNKNOWN_ID"))
               .when((op == "DELETE") & F.col("_held"), F.lit("DELETE_RESTRICTED"))
               .otherwise(F.lit("APPLIED")))
    settled = (together.withColumn("_held", F.coalesce("_held", F.lit(False))).withColumn("_exists", exists)
               .withColumn("outcome", outcome).filter(op != "RESULT").drop("_held", "_exists"))
    return settled if idle is None else settled.unionByName(idle)


def versions(replayed: DataFrame) -> DataFrame:
    """Every version of every registration, with the changes that began and ended it.

    ``replayed`` is as ``replay`` gives it.  Both change ids are NULL for rows that were there before
    all changes and still are.
    """
    order = Window.partitionBy("id").orderBy("change_id")
    return (replayed.filter((F.col("op") == "ROW") | (F.col("outcome") == "APPLIED"))
            .withColumn("next", F.lead(F.struct("change_id", "ts")).over(order))
            .filter(F.col("op") != "DELETE")
            .select(F.col("id").alias("registration_id"), "student_id", "course_id",
                    F.col("change_id").alias("from_change_id"), F.col("ts").alias("from_ts"),
                    F.col("next.change_id").alias("to_change_id"), F.col("next.ts").alias("to_ts")))


def current_rows(history: DataFrame) -> DataFrame:
    """The registration table as the latest versions have it."""
    return history.filter("to_change_id IS NULL").select(
        F.col("registration_id").alias("id"), "student_id", "course_id")


def merge_changes(register_change: DataFrame, registration: DataFrame, course: DataFrame,
                  exam_result: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the change feed to the registration table.

    Returns (new registration table, audit rows of applied inserts and deletes,
    outcome of every valid change with ``outcome`` = APPLIED or a reason).

    Valid changes apply in change_id order.  An INSERT adds its row when the gate
    accepts it and the id is free (else NOT_ELIGIBLE / ID_EXISTS); a DELETE
    removes an existing row unless results point at it (DELETE_RESTRICTED); an
    UPDATE sets both columns of an existing row.  Changes to ids that do not
    exist at that point change nothing (UNKNOWN_ID).
    """
    events = change_events(register_change, registration, course, exam_result)
    replayed = replay(events, registration, exam_result)
    outcomes = replayed.filter("op != 'ROW'").select(
        "change_id", "op", F.col("id").alias("registration_id"), "student_id", "course_id", "ts", "verdict", "outcome")
    return current_rows(versions(replayed)), audit_rows(outcomes.filter("outcome = 'APPLIED'")), outcomes


def register_change_merge(spark: SparkSession, root: str) -> DataFrame:
    """The registration table after the whole change feed."""
    t = Tables(spark, root)
    return merge_changes(t.register_change, t.registration, t.course, t.exam_result)[0]


def merge_into(run: Run, t: Tables) -> None:
    """Put the registrations after the feed, the audit rows and the refused changes."""
    base = run.read("registration", SCHEMAS["registration"], t.registration)
    table, audit, outcomes = merge_changes(t.register_change, base, t.course, t.exam_result)
    run.put("registration", REPLACE, table)
    run.put("audit_trail", APPEND, after_stored_ids(audit, run))
    run.put("change_refused", APPEND, outcomes.filter(F.col("outcome") != "APPLIED"))


def write_merge(spark: SparkSession, root: str, store_root: str, run_name: str) -> bool:
    """Write the new registration table, its audit rows and the refused changes together.

    A retry of the same feed (same ``run_name``) finds the run committed and
    changes nothing more.
    """
    run = TableStore(spark, store_root).begin(make_run_id("register_change_merge", run_name))
    if run is None:
        return False
    merge_into(run, Tables(spark, root))
    run.commit()
    return True


def write_strict_gate(spark: SparkSession, root: str, store_root: str,
                      run_name: str) -> bool:
    """Append the requests of committed student-day batches to registration.

    Batches that are not committed store none of their requests and are
    reported in ``failed_batches``.
    """
    t = Tables(spark, root)
    store = TableStore(spark, store_root)
    judged = gate(t.register_change, t.course, t.registration, t.exam_result)
    batches = strict_batches(judged)
    keyed = judged.withColumn("batch_date", F.to_date("ts"))
    ok = keyed.join(batches.filter("committed").select("batch_date", "student_id"),
                    ["batch_date", "student_id"], "left_semi")
    # NULL student batches never match a join key; add them through a null-safe match.
    ok_null = keyed.filter(F.col("student_id").isNull()).join(
        batches.filter(F.col("committed") & F.col("student_id").isNull())
        .select("batch_date"), "batch_date", "left_semi")
    stored = ok.unionByName(ok_null)
    current = store.read("registration", SCHEMAS["registration"], t.registration)
    new_ids = new_registration_ids(t.register_change, current)
    rows = (stored.join(new_ids.withColumnRenamed("registration_id", "_new_id"),
                        "change_id", "left")
            .select(F.coalesce("registration_id", "_new_id").alias("id"),
                    "student_id", "course_id"))
    return store.run(make_run_id("registration_gate_strict", run_name), {
        "registration": (APPEND, rows),
        "failed_batches": (APPEND, batches.filter(~F.col("committed"))),
    })


# ---------------------------------------------------------------- reference SQL
# Each statement states a job's result over the raw tables, for comparison in tests.

GATE_CTE = """
requests AS (SELECT DISTINCT ON (change_id) * FROM register_change WHERE op = 'INSERT'),
passed AS (
  SELECT DISTINCT r.student_id, r.course_id FROM registration r
  WHERE r.id IN (SELECT registration_id FROM exam_result WHERE status = 'PASS')),
judged AS (
  SELECT q.change_id, q.registration_id, q.student_id, q.course_id, q.ts,
         c.prerequisite_course_id,
         CASE WHEN c.id IS NULL THEN 'UNKNOWN_COURSE'
              WHEN c.prerequisite_course_id IS NULL THEN 'NO_PREREQUISITE'
              WHEN EXISTS (SELECT 1 FROM passed p WHERE p.student_id = q.student_id
                           AND p.course_id = c.prerequisite_course_id) THEN 'PREREQUISITE_MET'
              ELSE 'PREREQUISITE_NOT_MET' END AS verdict
  FROM requests q LEFT JOIN course c ON c.id = q.course_id),
gated AS (
  SELECT *, verdict IN ('NO_PREREQUISITE', 'PREREQUISITE_MET') AS eligible FROM judged)"""

REGISTRATION_GATE_SQL = f"WITH {GATE_CTE} SELECT * FROM gated"

REGISTRATION_GATE_STRICT_SQL = f"""WITH {GATE_CTE}
SELECT CAST(ts AS DATE) AS batch_date, student_id, count(*)::BIGINT AS requests,
       count_if(NOT eligible)::BIGINT AS rejected, count_if(NOT eligible) = 0 AS committed
FROM gated GROUP BY ALL"""

GATE_REJECTIONS_BY_COURSE_SQL = f"""WITH {GATE_CTE}
SELECT course_id, verdict, count(*)::BIGINT AS requests,
       count(DISTINCT student_id)::BIGINT AS students
FROM gated GROUP BY ALL"""

REGISTER_CHANGE_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM register_change),
r AS (
  SELECT *, CASE WHEN op IS NULL OR op NOT IN ('INSERT', 'DELETE', 'UPDATE') THEN 'UNKNOWN_OP'
                 WHEN op IN ('DELETE', 'UPDATE') AND registration_id IS NULL
                 THEN 'MISSING_TARGET' END AS reason
  FROM d)
SELECT change_id, op, registration_id, student_id, course_id, ts, reason IS NULL AS valid, reason
FROM r"""

REGISTRATION_ID_ASSIGNMENT_SQL = """
WITH m AS (
  SELECT coalesce(max(id), 0) AS top FROM (
    SELECT id FROM registration UNION ALL SELECT registration_id FROM register_change)),
needing AS (SELECT DISTINCT change_id FROM register_change
            WHERE op = 'INSERT' AND registration_id IS NULL)
SELECT change_id, (m.top + row_number() OVER (ORDER BY change_id))::BIGINT AS registration_id
FROM needing, m"""

REGISTRATION_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM register_change
           WHERE op IN ('INSERT', 'DELETE')),
p AS (SELECT *, concat('STUDENT ID = ', student_id, ' ,COURCE ID = ', course_id) AS payload FROM d)
SELECT change_id, change_id AS audit_id, 'Register' AS table_name,
       CASE WHEN op = 'INSERT' THEN 'INSERTING' ELSE 'DELETING' END AS operation,
       CASE WHEN op = 'DELETE' THEN payload END AS old_data,
       CASE WHEN op = 'INSERT' THEN payload END AS new_data,
       ts AS logged_at
FROM p"""

CHECK_DELETE_RESTRICT_SQL = """
WITH d AS (SELECT DISTINCT change_id, registration_id FROM register_change
           WHERE op = 'DELETE' AND registration_id IS NOT NULL)
SELECT d.change_id, d.registration_id, count(DISTINCT e.id)::BIGINT AS blocking_results
FROM d JOIN exam_result e ON e.registration_id = d.registration_id GROUP BY ALL"""

COURSE_ENROLMENT_COUNTS_SQL = """
SELECT course_id, count(*)::BIGINT AS registrations,
       count(DISTINCT student_id)::BIGINT AS students
FROM registration WHERE course_id IS NOT NULL GROUP BY course_id"""

DUPLICATE_REGISTRATIONS_SQL = """
SELECT student_id, course_id, count(*)::BIGINT AS registrations,
       list_sort(list(id)) AS registration_ids
FROM registration WHERE student_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""


def write_change_validation(spark: SparkSession, root: str, store_root: str,
                            run_name: str) -> bool:
    """Write valid changes to one table and invalid rows, with their reason, to a quarantine."""
    checked = register_change_validation(spark, root)
    store = TableStore(spark, store_root)
    return store.run(make_run_id("register_change_validation", run_name), {
        "register_change_valid": (APPEND, checked.filter("valid").drop("valid", "reason")),
        "register_change_quarantine": (APPEND, checked.filter(~F.col("valid")).drop("valid")),
    })

# All changes, with whether each is applied (``done``).
APPLIED_CHANGES_CTE = f"""{GATE_CTE},
distinct_changes AS (SELECT DISTINCT ON (change_id) * FROM register_change),
valid AS (
  SELECT * FROM distinct_changes
  WHERE op IN ('INSERT', 'DELETE', 'UPDATE')
    AND NOT (op IN ('DELETE', 'UPDATE') AND registration_id IS NULL)),
top AS (
  SELECT coalesce(max(id), 0) AS m FROM (
    SELECT id FROM registration UNION ALL SELECT registration_id FROM register_change)),
new_ids AS (
  SELECT change_id, top.m + row_number() OVER (ORDER BY change_id) AS new_id
  FROM (SELECT DISTINCT change_id FROM register_change
        WHERE op = 'INSERT' AND registration_id IS NULL), top),
events AS (
  SELECT v.change_id, v.op, v.student_id, v.course_id, v.ts,
         coalesce(v.registration_id, n.new_id) AS id, coalesce(g.eligible, false) AS eligible
  FROM valid v LEFT JOIN gated g USING (change_id) LEFT JOIN new_ids n USING (change_id)),
restricted AS (SELECT DISTINCT registration_id AS id FROM exam_result
               WHERE registration_id IS NOT NULL),
marked AS (
  SELECT e.*, r.id IS NOT NULL AS existed, x.id IS NOT NULL AS restr,
         {{'s': r.student_id, 'c': r.course_id}} AS initial,
         CASE WHEN e.op = 'INSERT' AND e.eligible THEN true
              WHEN e.op = 'DELETE' AND x.id IS NULL THEN false END AS sets
  FROM events e LEFT JOIN registration r ON r.id = e.id LEFT JOIN restricted x ON x.id = e.id),
ordered AS (
  SELECT *, coalesce(last_value(sets IGNORE NULLS) OVER (
              PARTITION BY id ORDER BY change_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), existed) AS exists_before
  FROM marked),
applied AS (
  SELECT *, CASE WHEN op = 'INSERT' THEN eligible AND NOT exists_before
                 WHEN op = 'DELETE' THEN exists_before AND NOT restr
                 ELSE exists_before END AS done
  FROM ordered)"""

REGISTER_CHANGE_MERGE_SQL = f"""WITH {APPLIED_CHANGES_CTE},
final AS (
  SELECT id,
         coalesce(arg_max(sets, change_id) FILTER (WHERE sets IS NOT NULL), bool_or(existed))
           AS present,
         arg_max({{'s': student_id, 'c': course_id}}, change_id)
           FILTER (WHERE done AND op IN ('INSERT', 'UPDATE')) AS written,
         any_value(initial) AS initial
  FROM applied GROUP BY id)
SELECT r.id, r.student_id, r.course_id FROM registration r
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.id = r.id)
UNION ALL
SELECT id, coalesce(written, initial).s, coalesce(written, initial).c FROM final WHERE present"""
