"""Streams over several arriving files, stopped and restarted, equal their batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from academica.plans import discipline, enrolment, monitoring
from academica.sources.schemas import AUDIT_TRAIL, SCHEMAS
from academica.sources.store import TableStore
from academica.sources.tables import Tables, read_table, table_path
from academica.streaming import jobs, results


def _land(spark, folder, name, parts, landing):
    """Write the table as ``parts`` files; the last file repeats some earlier rows."""
    cols = SCHEMAS[name].fieldNames()
    df = read_table(spark, folder, name).withColumn("_part", F.abs(F.hash(*cols)) % parts)
    for p in range(parts):
        rows = df.filter(F.col("_part") == p).drop("_part")
        if p == parts - 1:
            rows = rows.unionByName(df.filter(F.col("_part") == 0).drop("_part").limit(50))
        rows.coalesce(1).write.parquet(os.path.join(landing, f"part-{p}"))
    return [os.path.join(landing, f"part-{p}") for p in range(parts)]


def _run_in_two_goes(start, spark, parts, source, *args):
    """Process the first half of the files, stop, add the rest, resume from the checkpoint."""
    os.makedirs(source)
    half = len(parts) // 2
    for i, part in enumerate(parts):
        if i == half:
            start(*args, available_now=True, max_files_per_trigger=1).awaitTermination()
        os.rename(part, os.path.join(source, os.path.basename(part)))
    start(*args, available_now=True, max_files_per_trigger=1).awaitTermination()


def test_gate_stream_survives_restart(spark, small_dir, scratch):
    parts = _land(spark, small_dir, "register_change", 4, f"{scratch}/landing")
    flat = [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")]
    source = f"{scratch}/source"
    _run_in_two_goes(jobs.start_registration_gate, spark, flat, source,
                     spark, source, small_dir, f"{scratch}/out", f"{scratch}/ck")
    store = TableStore(spark, f"{scratch}/out")
    out = (store.read("accepted", jobs.GATE_SCHEMA).unionByName(store.read("rejected", jobs.GATE_SCHEMA))
           .select(*enrolment.GATE_COLUMNS))
    batch = enrolment.registration_gate(spark, small_dir)
    assert out.count() == batch.count()
    assert out.select("change_id").distinct().count() == out.count()
    assert sorted(out.collect()) == sorted(batch.collect())


def test_audit_stream_survives_restart(spark, small_dir, scratch):
    parts = _land(spark, small_dir, "register_change", 5, f"{scratch}/landing")
    flat = [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")]
    source = f"{scratch}/source"
    _run_in_two_goes(jobs.start_registration_audit, spark, flat, source,
                     spark, source, f"{scratch}/out", f"{scratch}/ck")
    out = TableStore(spark, f"{scratch}/out").read("change_audit", jobs.AUDIT_WITH_CHANGE)
    batch = enrolment.registration_audit(spark, small_dir)
    assert sorted(out.collect()) == sorted(batch.select(*out.columns).collect())


def test_session_alert_stream_survives_restart(spark, small_dir, scratch):
    parts = _land(spark, small_dir, "session_snapshot", 4, f"{scratch}/landing")
    flat = [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")]
    source = f"{scratch}/source"
    _run_in_two_goes(jobs.start_blocked_session_alerts, spark, flat, source,
                     spark, source, f"{scratch}/out", f"{scratch}/ck")
    out = TableStore(spark, f"{scratch}/out").read("session_alert", jobs.ALERTS)
    batch = monitoring.waiting(Tables(spark, small_dir).session_snapshot)
    assert sorted(out.collect()) == sorted(batch.collect())


def _merged(spark, folder, store):
    """(rows, audit rows) that the streaming merge has stored."""
    table = jobs.current_registration(spark, store, Tables(spark, folder).registration)
    return sorted(table.collect()), sorted(jobs.registration_changes_audit(spark, store).drop("audit_id").collect(), key=str)


def _merged_at_once(spark, folder):
    table, audit, _ = enrolment.merge_changes(*(getattr(Tables(spark, folder), n) for n in (
        "register_change", "registration", "course", "exam_result")))
    return sorted(table.collect()), sorted(audit.drop("audit_id").collect(), key=str)


def test_merge_stream_survives_restart(spark, odd_dir, scratch):
    parts = _land(spark, odd_dir, "register_change", 3, f"{scratch}/landing")
    flat = [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")]
    source = f"{scratch}/source"
    _run_in_two_goes(jobs.start_registration_merge, spark, flat, source,
                     spark, source, odd_dir, f"{scratch}/store", f"{scratch}/ck")
    expected = _merged_at_once(spark, odd_dir)
    assert _merged(spark, odd_dir, f"{scratch}/store") == expected
    # A stream that starts anew on the same store finds every change applied.
    jobs.start_registration_merge(spark, source, odd_dir, f"{scratch}/store", f"{scratch}/other",
                                  available_now=True).awaitTermination()
    assert _merged(spark, odd_dir, f"{scratch}/store") == expected


def test_merge_stream_goes_on_with_a_new_checkpoint(spark, scratch):
    """A late insert takes an id from one that was applied before, and with it the audit row."""
    from datetime import datetime
    tables = {"registration": [(1, 10, 5)], "course": [(5, "c", 3, None, None)], "exam_result": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    feeds = [[(7, "INSERT", 2, 20, 5), (8, "INSERT", None, 21, 5), (9, "DELETE", 1, 10, 5)],
             [(6, "INSERT", 2, 30, 5), (10, "UPDATE", 2, 31, 5), (11, "DELETE", 99, 1, 5), (7, "INSERT", 2, 20, 5)]]
    for i, feed in enumerate(feeds):
        rows = [(*r, datetime(2024, 11, 1)) for r in feed]
        spark.createDataFrame(rows, SCHEMAS["register_change"]).write.parquet(f"{scratch}/feed{i}")
        jobs.start_registration_merge(spark, f"{scratch}/feed{i}", scratch, f"{scratch}/store", f"{scratch}/ck{i}",
                                      available_now=True).awaitTermination()
    rows, audit = _merged(spark, scratch, f"{scratch}/store")
    assert [tuple(r) for r in rows] == [(2, 31, 5), (100, 21, 5)]
    assert sorted(r.change_id for r in audit) == [6, 8, 9]


def test_requests_are_judged_by_the_table_of_passes(spark, odd_dir, scratch):
    """With the passes kept current, the gate reads no results: its folder for them may be missing."""
    parts = _land(spark, odd_dir, "exam_result", 3, f"{scratch}/landing")
    flat = [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")]
    _run_in_two_goes(results.start_passed_courses, spark, flat, f"{scratch}/source",
                     spark, f"{scratch}/source", odd_dir, f"{scratch}/store", f"{scratch}/ck")
    t = Tables(spark, odd_dir)
    passed = TableStore(spark, f"{scratch}/store").read("passed_course", jobs.PASSED)
    pairs = enrolment.passed_pairs(t.registration, t.exam_result)
    assert sorted(passed.select("student_id", "course_id").collect()) == sorted(pairs.collect())
    t.course.write.parquet(f"{scratch}/lookup/course.parquet")
    jobs.start_registration_gate(spark, table_path(odd_dir, "register_change"), f"{scratch}/lookup",
                                 f"{scratch}/store", f"{scratch}/gate", available_now=True).awaitTermination()
    store = TableStore(spark, f"{scratch}/store")
    out = store.read("accepted", jobs.GATE_SCHEMA).unionByName(store.read("rejected", jobs.GATE_SCHEMA))
    assert sorted(out.select(*enrolment.GATE_COLUMNS).collect()) == sorted(enrolment.registration_gate(
        spark, odd_dir).collect())


def test_warnings_come_once_at_the_second_fail(spark, small_dir, scratch):
    parts = _land(spark, small_dir, "exam_result", 4, f"{scratch}/landing")
    flat = [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")]
    _run_in_two_goes(results.start_discipline, spark, flat, f"{scratch}/source",
                     spark, f"{scratch}/source", small_dir, f"{scratch}/store", f"{scratch}/ck")
    t, store = Tables(spark, small_dir), TableStore(spark, f"{scratch}/store")
    notices = store.read("discipline_notice", results.NOTICE).collect()
    assert sorted(str(r.student_id) for r in notices) == sorted(
        str(r.student_id) for r in discipline.warning_issuance(spark, small_dir).collect())
    old = {r.student_id: r["count"] for r in t.student_warning.groupBy("student_id").count().collect()}
    assert all(r.warnings == 1 + (0 if r.student_id is None else old.get(r.student_id, 0)) for r in notices)
    suspended = {r.student_id for r in discipline.warn_then_suspend(spark, small_dir).collect() if r.new_warning}
    assert {r.student_id for r in notices if r.suspended} == suspended
    students = {r.id: r.academic_status for r in store.read("student", SCHEMAS["student"], t.student).collect()}
    assert students == {r.id: "Suspended" if r.id in suspended else r.academic_status for r in t.student.collect()}
    warnings = store.read("student_warning", SCHEMAS["student_warning"], t.student_warning)
    assert warnings.count() == t.student_warning.count() + len(notices)
    assert warnings.select("id").distinct().count() == warnings.count()
    assert store.read("audit_trail", AUDIT_TRAIL).count() == len(suspended)


def test_results_find_registrations_that_came_without_an_id(spark, scratch):
    from datetime import datetime
    day = datetime(2024, 11, 1)
    tables = {"registration": [(1, 10, 5)], "course": [(5, "c", 3, None, None)],
              "exam_result": [(70, 1, "80", None, "PASS"), (71, 3, "80", None, "PASS")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    changes = [(7, "INSERT", 2, 20, 5, day), (8, "INSERT", None, 21, 5, day)]
    jobs.merge_arrivals(spark.createDataFrame(changes, SCHEMAS["register_change"]), scratch, f"{scratch}/store")
    results.start_passed_courses(spark, f"{scratch}/exam_result.parquet", scratch, f"{scratch}/store", f"{scratch}/ck",
                                 available_now=True).awaitTermination()
    passed = TableStore(spark, f"{scratch}/store").read("passed_course", jobs.PASSED)
    assert sorted(tuple(r) for r in passed.collect()) == [(10, 5, 70), (21, 5, 71)]
