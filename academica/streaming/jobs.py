"""Streaming registration gate, registration audit and waiting-session alerts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from academica.operators.ids import assign_ids
from academica.plans.enrolment import (GATE_COLUMNS, audit_rows, change_reason, current_rows, judge_requests,
                                       replay, versions)
from academica.plans.monitoring import SESSION_COLUMNS
from academica.session import checkpoint_root
from academica.sources.schemas import AUDIT_TRAIL, SCHEMAS
from academica.sources.store import APPEND, REPLACE, Buckets, Run, TableStore
from academica.sources.tables import Tables, stream_table, table_path


# Verdict rows as the streaming gate writes them.
GATE_SCHEMA = T.StructType(
    [f for f in SCHEMAS["register_change"].fields if f.name != "op"]
    + [T.StructField("prerequisite_course_id", T.LongType()),
       T.StructField("verdict", T.StringType()), T.StructField("eligible", T.BooleanType())])
# Audit rows as streams store them: with the change that they record.
AUDIT_WITH_CHANGE = T.StructType([T.StructField("change_id", T.LongType())] + AUDIT_TRAIL.fields)
ALERTS = T.StructType([SCHEMAS["session_snapshot"][c] for c in SESSION_COLUMNS])
# Who has passed which course, and the smallest id among the results that say so.
PASSED = T.StructType([T.StructField(c, T.LongType()) for c in ("student_id", "course_id", "result_id")])


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def each_batch(spark: SparkSession, source: str, table: str, checkpoint: str, apply: Callable[[DataFrame], None],
                available_now: bool, interval: str, max_files_per_trigger: int | None) -> StreamingQuery:
    """Hand each micro-batch of a table's arriving rows to ``apply``.

    The streams keep no state of their own.  What they have stored tells which rows are
    new, so repeated batches, late copies and even a new checkpoint change nothing.
    """
    rows = stream_table(spark, source, table, max_files_per_trigger)
    writer = (rows.writeStream.foreachBatch(lambda batch, _: apply(batch))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_registration_gate(spark: SparkSession, source: str, lookup_root: str,
                            store_root: str, checkpoint: str, available_now: bool = False,
                            interval: str = "1 minute", max_files_per_trigger: int | None = None
                            ) -> StreamingQuery:
    """Judge arriving registration requests and store them in ``accepted`` and ``rejected``.

    Verdicts use the tables as they are when the batch runs; a verdict once stored is
    final.  If the store holds ``passed_course`` (see ``streaming.results``), only the
    buckets of the batch's students are read; else registrations and results in
    ``lookup_root`` are scanned for the batch's own (student, prerequisite) pairs.
    """
    def judge(batch: DataFrame) -> None:
        t, run = Tables(batch.sparkSession, lookup_root), TableStore(batch.sparkSession, store_root).begin_next("gate")
        requests = run.add_new("gate_request", batch.filter("op = 'INSERT'"), ["change_id"])
        if run.holds("passed_course"):
            passed = run.read("passed_course", PASSED, buckets=run.touched("passed_course", requests, "student_id"))
            judged = judge_requests(requests, t.course, passed=passed)
        else:
            judged = judge_requests(requests, t.course, t.registration, t.exam_result, narrow=True)
        # Judged once: both tables are filled from the stored verdicts, whatever changes meanwhile.
        run.put("verdict", REPLACE, judged.select(*GATE_COLUMNS))
        verdicts = run.read("verdict", GATE_SCHEMA)
        run.put("accepted", APPEND, verdicts.filter("eligible"))
        run.put("rejected", APPEND, verdicts.filter("NOT eligible"))
        for table, schema in (("gate_request", SCHEMAS["register_change"]), ("accepted", GATE_SCHEMA),
                              ("rejected", GATE_SCHEMA)):
            run.tidy(table, schema)
        run.commit()

    return each_batch(spark, source, "register_change", checkpoint, judge, available_now, interval,
                       max_files_per_trigger)


def start_registration_audit(spark: SparkSession, source: str, store_root: str,
                             checkpoint: str, available_now: bool = False,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one audit row per INSERT or DELETE change_id to the stored ``change_audit``.

    Audit ids are change ids and so stay distinct across restarts.
    """
    def audit(batch: DataFrame) -> None:
        run = TableStore(batch.sparkSession, store_root).begin_next("audit")
        run.add_new("change_audit", audit_rows(batch), ["change_id"])
        run.tidy("change_audit", AUDIT_WITH_CHANGE)
        run.commit()

    return each_batch(spark, source, "register_change", checkpoint, audit, available_now, interval,
                       max_files_per_trigger)


def start_blocked_session_alerts(spark: SparkSession, source: str, store_root: str,
                                 checkpoint: str, available_now: bool = False,
                                 interval: str = "1 minute",
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one alert per waiting session (snapshot, instance, sid) to ``session_alert`` as exports arrive."""
    def alert(batch: DataFrame) -> None:
        run = TableStore(batch.sparkSession, store_root).begin_next("alerts")
        run.add_new("session_alert", batch.filter("blocking_session IS NOT NULL").select(*SESSION_COLUMNS),
                    ["snapshot_ts", "inst_id", "sid"])
        run.tidy("session_alert", ALERTS)
        run.commit()

    return each_batch(spark, source, "session_snapshot", checkpoint, alert, available_now, interval,
                       max_files_per_trigger)


# ---------------------------------------------------------------- one-shot runs

def scratch_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's output and stream checkpoint, in the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def registration_gate_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming gate over the whole register_change table; return its verdicts."""
    base = scratch_folder(spark, "registration_gate_stream")
    start_registration_gate(spark, table_path(root, "register_change"), root, f"{base}/store", f"{base}/checkpoint",
                            available_now=True).awaitTermination()
    store = TableStore(spark, f"{base}/store")
    return store.read("accepted", GATE_SCHEMA).unionByName(store.read("rejected", GATE_SCHEMA)).select(*GATE_COLUMNS)


def registration_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming audit over the whole register_change table; return the trail."""
    base = scratch_folder(spark, "registration_audit_stream")
    start_registration_audit(spark, table_path(root, "register_change"), f"{base}/store", f"{base}/checkpoint",
                             available_now=True).awaitTermination()
    return TableStore(spark, f"{base}/store").read("change_audit", AUDIT_WITH_CHANGE)


def blocked_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the waiting-session alerts over the whole session_snapshot table; return them."""
    base = scratch_folder(spark, "blocked_sessions_stream")
    start_blocked_session_alerts(spark, table_path(root, "session_snapshot"), f"{base}/store", f"{base}/checkpoint",
                                 available_now=True).awaitTermination()
    return TableStore(spark, f"{base}/store").read("session_alert", ALERTS)


# ---------------------------------------------------------------- registration merge

# What the streaming merge keeps, in buckets of the registration id: registration rows
# as given and all changes that name an id, inserts with the gate's verdict at arrival.
EVENTS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("change_id", T.LongType()), T.StructField("op", T.StringType())]
    + SCHEMAS["registration"].fields[1:]
    + [T.StructField("ts", T.TimestampNTZType()), T.StructField("verdict", T.StringType()),
       T.StructField("eligible", T.BooleanType()), T.StructField("outcome", T.StringType())])
# Inserts that name no id, in buckets of the change id.
REQUESTS = T.StructType([f for f in EVENTS.fields if f.name not in ("id", "outcome")])
LARGEST = T.StructType([T.StructField("id", T.LongType())])


def stored_registration(run: Run, base: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The registration table as stored, else ``base``; of named rows, only the buckets that hold ``ids`` (id) if given.

    Accepted inserts that came to the streaming merge without an id are numbered here, in
    change_id order after the largest id that the feed has named: no other change can name those ids.
    """
    columns = SCHEMAS["registration"].fieldNames()
    buckets = None if ids is None else run.touched("registration", ids, "id")
    named = run.read("registration", SCHEMAS["registration"], base, buckets).select(*columns)
    if not run.holds("registration_request"):
        return named
    largest = F.coalesce(run.read("largest_id", LARGEST).agg(F.max("id")).scalar(), F.lit(0))
    numbered = assign_ids(run.read("registration_request", REQUESTS), ["change_id"], "id", start=largest + F.lit(1))
    return named.unionByName(numbered.filter("eligible").select(*columns))


def current_registration(spark: SparkSession, store_root: str, base: DataFrame) -> DataFrame:
    """The registration table kept by the streaming merge, as of its last commit (``base`` before the first)."""
    return stored_registration(TableStore(spark, store_root).begin_next("read"), base)


def registration_changes_audit(spark: SparkSession, store_root: str) -> DataFrame:
    """Audit rows of every insert and delete that the streaming merge has applied, one per change_id."""
    store = TableStore(spark, store_root)
    snap = store.committed_runs()
    applied = store.read("registration_event", EVENTS, snapshot=snap).filter("outcome = 'APPLIED'")
    requests = store.read("registration_request", REQUESTS, snapshot=snap).filter("eligible")
    return audit_rows(applied.select(*REQUESTS.fieldNames()).unionByName(requests))


def merge_arrivals(batch: DataFrame, lookup_root: str, store_root: str) -> None:
    """Apply some changes of the feed to the stored registration table, each change_id once.

    Only buckets that the changes name are read and written.  In them, all changes so
    far are replayed in change_id order, so a late change takes its proper place, and
    an insert that loses its id to it loses its audit row too.  Changes that are
    already stored do nothing: a repeated batch, or a stream begun anew on the
    same store, is harmless.
    """
    spark = batch.sparkSession
    store, t = TableStore(spark, store_root), Tables(spark, lookup_root)
    run = store.begin_next("changes")
    run.put("arrived_change", REPLACE, batch.dropDuplicates(["change_id"]))
    arrived = run.read("arrived_change", SCHEMAS["register_change"])
    valid = arrived.filter(change_reason().isNull())
    with_id = F.col("registration_id").isNotNull()
    first = not run.holds("registration_event")

    id_buckets = run.touched("registration_event", valid.filter(with_id).select(F.col("registration_id").alias("id")), "id")
    change_buckets = run.touched("registration_request", valid.filter(~with_id), "change_id")
    stored = (t.registration.withColumn("op", F.lit("ROW")) if first
              else run.read("registration_event", EVENTS, buckets=id_buckets).drop("outcome"))
    requests = run.read("registration_request", REQUESTS, buckets=change_buckets)
    known = requests.select("change_id") if first else requests.select("change_id").unionByName(
        stored.filter("change_id IS NOT NULL").select("change_id"))
    fresh = valid.join(known, "change_id", "left_anti")
    judged = judge_requests(fresh.filter("op = 'INSERT'"), t.course, t.registration, t.exam_result, narrow=True)
    fresh = (judged.drop("prerequisite_course_id").unionByName(fresh.filter("op != 'INSERT'"), allowMissingColumns=True)
             .withColumn("eligible", F.coalesce("eligible", F.lit(False))))
    # Judged once: whatever changes while this runs, all tables get the same verdicts.
    run.put("judged_change", REPLACE, fresh)
    fresh = run.read("judged_change", fresh.schema)

    events = fresh.filter(with_id).withColumnRenamed("registration_id", "id").unionByName(
        stored, allowMissingColumns=True)
    results = t.exam_result.join(events.filter("op = 'DELETE'").select(F.col("id").alias("registration_id")),
                                 "registration_id", "left_semi")
    replayed = replay(events.filter("op != 'ROW'"), events.filter("op = 'ROW'"), results)
    run.put("registration_event", Buckets("id", id_buckets), replayed.select(*EVENTS.fieldNames()))
    run.put("registration", Buckets("id", id_buckets), current_rows(versions(
        run.read("registration_event", EVENTS, buckets=id_buckets))))
    run.put("registration_request", Buckets("change_id", change_buckets), requests.unionByName(
        fresh.filter(~with_id).select(*REQUESTS.fieldNames())))
    named = run.read("largest_id", LARGEST) if not first else t.registration.select("id")
    run.put("largest_id", REPLACE, named.unionByName(arrived.select(F.col("registration_id").alias("id")))
            .agg(F.max("id").alias("id")))
    run.commit()


def start_registration_merge(spark: SparkSession, source: str, lookup_root: str,
                             store_root: str, checkpoint: str, available_now: bool = False,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the registration table current from the change feed (see ``merge_arrivals``).

    Each micro-batch commits all its tables as one run, so readers always see a
    consistent table.  After the whole feed the table equals the batch merge.
    """
    return each_batch(spark, source, "register_change", checkpoint,
                       lambda batch: merge_arrivals(batch, lookup_root, store_root), available_now, interval,
                       max_files_per_trigger)


def registration_merge_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming merge over the whole register_change table; return the table."""
    base = scratch_folder(spark, "registration_merge_stream")
    query = start_registration_merge(spark, table_path(root, "register_change"), root,
                                     f"{base}/store", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return current_registration(spark, f"{base}/store", Tables(spark, root).registration)
