"""Writers: runs commit all their tables together, and a retry changes nothing more."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from academica.operators.keyed import delete_by_key, update_by_key
from academica.plans import discipline, enrolment, grading, integrity, term
from academica.sources.schemas import AUDIT_TRAIL, GRADED_RESULT, SCHEMAS
from academica.sources.store import APPEND, DROPPED, TableStore
from academica.sources.tables import Tables
from conftest import data_root


def test_uncommitted_run_is_invisible_and_retry_is_a_no_op(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, 1, "r", dt.datetime(2025, 1, 1))],
                                 SCHEMAS["student_warning"])
    store.stage("r1", "student_warning", rows)           # staged, never committed
    assert store.read("student_warning", SCHEMAS["student_warning"]).count() == 0
    assert store.run("r1", {"student_warning": (APPEND, rows)})
    assert not store.run("r1", {"student_warning": (APPEND, rows)})
    assert store.read("student_warning", SCHEMAS["student_warning"]).count() == 1


def test_warn_then_suspend_commits_three_tables_once(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    expected = discipline.warn_then_suspend(spark, small_dir)
    new = discipline.warning_issuance(spark, small_dir)
    assert discipline.write_warn_then_suspend(spark, small_dir, scratch, discipline.AS_OF)
    assert not discipline.write_warn_then_suspend(spark, small_dir, scratch, discipline.AS_OF)
    store = TableStore(spark, scratch)
    warnings = store.read("student_warning", SCHEMAS["student_warning"], t.student_warning)
    assert warnings.count() == t.student_warning.count() + new.count()
    assert warnings.select("id").distinct().count() == warnings.count()
    students = store.read("student", SCHEMAS["student"], t.student)
    chosen = {r.student_id for r in expected.collect()}
    assert {r.id for r in students.where("academic_status = 'Suspended'").collect()} >= chosen
    audit = store.read("audit_trail", AUDIT_TRAIL).collect()
    assert len(audit) == len(chosen)
    assert sorted(a.audit_id for a in audit) == list(range(5, 5 + len(chosen)))


def test_each_new_warning_run_appends_again(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    new = discipline.warning_issuance(spark, small_dir).count()
    assert discipline.write_warnings(spark, small_dir, scratch, dt.datetime(2025, 1, 1))
    assert discipline.write_warnings(spark, small_dir, scratch, dt.datetime(2025, 1, 8))
    assert not discipline.write_warnings(spark, small_dir, scratch, dt.datetime(2025, 1, 8))
    warnings = TableStore(spark, scratch).read("student_warning", SCHEMAS["student_warning"],
                                               t.student_warning)
    assert warnings.count() == t.student_warning.count() + 2 * new
    assert warnings.select("id").distinct().count() == warnings.count()


def test_grade_corrections_write_only_committed_batches(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    assert grading.write_grade_updates(spark, small_dir, scratch, "run-1")
    table = TableStore(spark, scratch).read("exam_result", SCHEMAS["exam_result"])
    final = {r.id: r.final_grade for r in grading.graded_results_after_updates(
        spark, small_dir).collect()}
    before = {(r.id, r.registration_id, r.score, r.status): r.grade
              for r in t.exam_result.collect()}
    for r in table.collect():
        want = final.get(r.id, before[(r.id, r.registration_id, r.score, r.status)])
        assert r.grade == want
    assert table.count() == t.exam_result.count()


def test_merge_retry_changes_nothing_more(spark, small_dir, scratch):
    assert enrolment.write_merge(spark, small_dir, scratch, "feed-1")
    store = TableStore(spark, scratch)
    first = store.read("registration", SCHEMAS["registration"]).count()
    audit = store.read("audit_trail", AUDIT_TRAIL).count()
    assert not enrolment.write_merge(spark, small_dir, scratch, "feed-1")
    assert store.read("registration", SCHEMAS["registration"]).count() == first
    assert store.read("audit_trail", AUDIT_TRAIL).count() == audit
    assert first == enrolment.register_change_merge(spark, small_dir).count()


def test_strict_gate_stores_only_committed_batches(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    assert enrolment.write_strict_gate(spark, small_dir, scratch, "run-1")
    store = TableStore(spark, scratch)
    stored = store.read("registration", SCHEMAS["registration"], t.registration)
    batches = enrolment.registration_gate_strict(spark, small_dir)
    committed_requests = sum(r.requests for r in batches.where("committed").collect())
    assert stored.count() == t.registration.count() + committed_requests
    failed = store.read("failed_batches", batches.schema).count()
    assert failed == batches.where("NOT committed").count()


def test_gate_and_landing_writers(spark, small_dir, scratch):
    assert enrolment.write_gate(spark, small_dir, f"{scratch}/gate", "run-1")
    judged = enrolment.registration_gate(spark, small_dir)
    store = TableStore(spark, f"{scratch}/gate")
    assert store.read("accepted", judged.schema).count() == judged.where("eligible").count()
    assert store.read("rejected", judged.schema).count() == judged.where("NOT eligible").count()
    assert integrity.write_landing(spark, small_dir, f"{scratch}/land", "run-1")
    summary = {r.table_name: (r.loaded_rows, r.quarantined_rows)
               for r in integrity.load_academic_tables(spark, small_dir).collect()}
    land = TableStore(spark, f"{scratch}/land")
    assert land.read("course", SCHEMAS["course"]).count() == summary["course"][0]
    assert grading.write_exam_result_load(spark, small_dir, f"{scratch}/load", "run-1")
    assert enrolment.write_registration_audit(spark, small_dir, f"{scratch}/audit", "run-1")
    assert not enrolment.write_registration_audit(spark, small_dir, f"{scratch}/audit", "run-1")


def test_change_validation_writer_splits_feed(spark, small_dir, scratch):
    assert enrolment.write_change_validation(spark, small_dir, scratch, "run-1")
    store = TableStore(spark, scratch)
    checked = enrolment.register_change_validation(spark, small_dir)
    valid = store.read("register_change_valid", SCHEMAS["register_change"]).count()
    bad = store.read("register_change_quarantine", checked.drop("valid").schema).collect()
    assert valid == checked.where("valid").count()
    assert len(bad) == checked.where("NOT valid").count()
    assert all(r.reason in ("UNKNOWN_OP", "MISSING_TARGET") for r in bad)


def test_suspension_writer_changes_students_and_audit_together(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    chosen = discipline.suspension_candidates(spark, small_dir).count()
    assert discipline.write_suspensions(spark, small_dir, scratch, discipline.AS_OF)
    assert not discipline.write_suspensions(spark, small_dir, scratch, discipline.AS_OF)
    store = TableStore(spark, scratch)
    assert store.read("audit_trail", AUDIT_TRAIL).count() == chosen
    assert store.read("student", SCHEMAS["student"], t.student).count() == t.student.count()


def test_strict_write_refuses_tables_with_violations(spark, small_dir, scratch):
    from academica.operators.quality import IntegrityError
    with pytest.raises(IntegrityError):
        integrity.write_checked(spark, small_dir, scratch, "run-1")
    assert TableStore(spark, scratch).committed_runs() == []


def test_compaction_keeps_the_state_and_later_appends(spark, scratch):
    store = TableStore(spark, scratch)
    schema = SCHEMAS["registration"]
    base = spark.createDataFrame([(1, 1, 1)], schema)
    for i in range(2, 5):
        store.run(f"r{i}", {"registration": (APPEND, spark.createDataFrame([(i, i, 1)], schema))})
    before = sorted(store.read("registration", schema, base).collect())
    assert store.compact("registration", schema, "c1", base)
    assert not store.compact("registration", schema, "c1", base)
    assert sorted(store.read("registration", schema, base).collect()) == before
    store.run("r9", {"registration": (APPEND, spark.createDataFrame([(9, 9, 1)], schema))})
    after = sorted(r.id for r in store.read("registration", schema, base).collect())
    assert after == [1, 2, 3, 4, 9]


def test_landing_warning_and_suspending_in_one_store(spark, small_dir, scratch):
    """Appends after a replaced table add to it alone, and audit ids stay unique."""
    assert integrity.write_landing(spark, small_dir, scratch, "run-1")
    store = TableStore(spark, scratch)
    clean = {name: store.read(name, SCHEMAS[name]) for name in ("student_warning", "student")}
    # Landed enrolments and results count, not the raw ones.
    new = discipline.failing_students(store.read("exam_result", SCHEMAS["exam_result"]),
                                      store.read("registration", SCHEMAS["registration"]))
    together = clean["student_warning"].select("student_id", "warning_date").unionByName(
        new.select("student_id", "warning_date"))
    expected = {r.student_id for r in discipline.candidates(clean["student"], together).collect()}
    before = clean["student_warning"].count()
    assert discipline.write_warnings(spark, small_dir, scratch, discipline.AS_OF)
    stored = store.read("student_warning", SCHEMAS["student_warning"], Tables(spark, small_dir).student_warning)
    assert stored.count() == before + new.count()
    assert discipline.write_suspensions(spark, small_dir, scratch, discipline.AS_OF)
    audit = store.read("audit_trail", AUDIT_TRAIL)
    assert audit.count() == len(expected)
    assert enrolment.write_registration_audit(spark, small_dir, scratch, "feed-1")
    audit = store.read("audit_trail", AUDIT_TRAIL)
    assert audit.select("audit_id").distinct().count() == audit.count() > len(expected)


def test_corrections_start_from_the_stored_results(spark, small_dir, scratch):
    assert grading.write_exam_result_load(spark, small_dir, scratch, "run-1")
    store = TableStore(spark, scratch)
    loaded = grading.with_letter_grades(grading.load_exam_results(Tables(spark, small_dir).exam_result)[0])
    assert grading.write_grade_updates(spark, small_dir, scratch, "run-1")
    after = {r.id: r for r in store.read("graded_result", loaded.schema).collect()}
    final = {r.id: r.final_grade for r in grading.graded_results_after_updates(spark, small_dir).collect()}
    assert len(after) == loaded.count()
    for r in loaded.collect():
        assert after[r.id].asDict() == r.asDict() | ({"grade": final[r.id]} if r.id in final else {})


def test_a_stored_table_keeps_its_schema(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.run("r1", {"t": (APPEND, spark.range(2))})
    with pytest.raises(ValueError, match="t is stored with"):
        store.run("r2", {"t": (APPEND, spark.range(2).selectExpr("CAST(id AS STRING) AS id"))})


def test_small_changes_leave_other_buckets_alone(spark, scratch):
    store, schema = TableStore(spark, scratch, buckets=8), SCHEMAS["student"]
    frame = lambda rows: spark.createDataFrame(rows, schema)
    base = frame([(i, f"n{i}", "Graduate", 1) for i in range(100)])
    update = lambda rows, new: update_by_key(rows, new, "id", ["name"])
    assert store.change("r1", "student", schema, "id", frame([(3, "three", None, None)]), update, base)
    assert store.change("r2", "student", schema, "id", frame([(4, "four", None, None)]), update)
    assert not store.change("r2", "student", schema, "id", frame([(5, "five", None, None)]), update)
    assert store.change("r3", "student", schema, "id", frame([(3, None, None, None)]),
                        lambda rows, gone: delete_by_key(rows, gone, "id")[0])
    names = {r.id: r.name for r in store.read("student", schema).collect()}
    assert names == {i: f"n{i}" for i in range(100) if i != 3} | {4: "four"}
    written = [c.buckets for c in sorted(store.committed_runs(), key=lambda c: c.seq)]
    assert written[0] == list(range(8)) and len(written[1]) == len(written[2]) == 1
    with pytest.raises(ValueError, match="kept in buckets"):
        store.run("r4", {"student": (APPEND, base)})
    # A bucket may lose all its rows.
    assert store.change("r5", "student", schema, "id", base, lambda rows, gone: delete_by_key(rows, gone, "id")[0])
    assert store.read("student", schema).count() == 0


def test_a_dropped_table_starts_anew(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.run("r1", {"t": (APPEND, spark.range(3))})
    assert store.run("r2", {"t": (DROPPED, None)})
    assert not store.holds("t") and store.read("t", spark.range(1).schema, base=spark.range(9)).count() == 0
    text = spark.range(2).selectExpr("CAST(id AS STRING) AS name")
    assert store.run("r3", {"t": (APPEND, text)}) and store.read("t", text.schema).count() == 2


def _stored(spark, root, folder):
    """The tables that closing a term changes; audit rows without their ids."""
    store, t = TableStore(spark, folder), Tables(spark, root)
    tables = {n: store.read(n, SCHEMAS[n], getattr(t, n)) for n in ("registration", "student", "student_warning",
                                                                    "exam_result")}
    tables["graded_result"] = store.read("graded_result", GRADED_RESULT)
    tables["audit_trail"] = store.read("audit_trail", AUDIT_TRAIL)
    audit_ids = [r.audit_id for r in tables["audit_trail"].select("audit_id").collect()]
    assert sorted(audit_ids) == list(range(1, len(audit_ids) + 1))
    tables["audit_trail"] = tables["audit_trail"].drop("audit_id")
    return {n: sorted(map(str, df.collect())) for n, df in tables.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closing_a_term_equals_its_jobs_in_order(spark, scratch, folder):
    root, once, apart = os.path.join(data_root(), folder), f"{scratch}/once", f"{scratch}/apart"
    assert term.write_term_close(spark, root, once, discipline.AS_OF)
    assert len({c.run for c in TableStore(spark, once).committed_runs()}) == 1
    assert not term.write_term_close(spark, root, once, discipline.AS_OF)
    assert enrolment.write_merge(spark, root, apart, "feed")
    assert grading.write_exam_result_load(spark, root, apart, "results")
    assert grading.write_grade_updates(spark, root, apart, "corrections")
    assert discipline.write_warn_then_suspend(spark, root, apart, discipline.AS_OF)
    stored = _stored(spark, root, once)
    assert stored == _stored(spark, root, apart)

    outcomes = term.term_close(spark, root).collect()
    store = TableStore(spark, once)
    students = {r.id: r.academic_status for r in store.read("student", SCHEMAS["student"]).collect()}
    assert {r.student_id: r.academic_status for r in outcomes} == students
    t = Tables(spark, root)
    warnings = Counter(r.student_id for r in store.read("student_warning", SCHEMAS["student_warning"],
                                                        t.student_warning).select("student_id").collect())
    assert all(r.warnings == warnings[r.student_id] for r in outcomes)


def test_rebuilt_audit_trail_goes_on_after_its_last_id(spark, odd_dir, scratch):
    assert discipline.write_suspensions(spark, odd_dir, scratch, dt.datetime(2024, 12, 1))
    assert term.write_audit_trail_rebuild(spark, odd_dir, scratch, discipline.AS_OF)
    assert not term.write_audit_trail_rebuild(spark, odd_dir, scratch, discipline.AS_OF)
    store = TableStore(spark, scratch)
    rebuilt = store.read("audit_trail", AUDIT_TRAIL)
    applied = enrolment.merge_changes(*(getattr(Tables(spark, odd_dir), n) for n in (
        "register_change", "registration", "course", "exam_result")))[1]
    ids = {r.change_id for r in applied.select("change_id").collect()}
    expected = [tuple(r)[2:] for r in enrolment.registration_audit(spark, odd_dir).collect() if r.change_id in ids]
    expected += [tuple(r)[3:] for r in discipline.suspension_audit(spark, odd_dir).collect()]
    assert Counter(tuple(r)[1:] for r in rebuilt.collect()) == Counter(expected)
    assert enrolment.write_registration_audit(spark, odd_dir, scratch, "feed")
    later = sorted(r.audit_id for r in store.read("audit_trail", AUDIT_TRAIL).collect())
    assert later == list(range(1, len(later) + 1)) and len(later) > len(expected)


def test_chosen_grades_and_result_periods_are_stored(spark, odd_dir, scratch):
    loaded = {r.id: r for r in grading.letter_grades(spark, odd_dir).collect()}
    chosen = sorted(loaded)[:3]
    assert grading.write_chosen_grades(spark, odd_dir, scratch, "run-1", chosen + [-5])
    store = TableStore(spark, scratch)
    letters = {r.id: r.letter_grade for r in store.read("graded_result", GRADED_RESULT).collect()}
    assert letters == {i: loaded[i].letter_grade if i in chosen else None for i in loaded}
    assert [tuple(r) for r in store.read("grade_error", T.StructType.fromDDL("id long, error string")).collect()] == [
        (-5, "UNKNOWN_ID")]
    assert grading.write_result_periods(spark, odd_dir, scratch, "run-1")
    periods = grading.result_period_load(spark, odd_dir)
    bad = store.read("result_period_quarantine", T.StructType.fromDDL("result_id long, period_start string, reason string"))
    kept = store.read("result_period", T.StructType.fromDDL("result_id long, period_start timestamp_ntz"))
    assert kept.count() == periods.filter("reason IS NULL").count()
    raw = {(r.result_id, r.period_start) for r in Tables(spark, odd_dir).result_period.collect()}
    assert bad.count() > 0 and all((r.result_id, r.period_start) in raw for r in bad.collect())


def test_rows_known_by_their_keys_are_added_once(spark, scratch):
    store, schema = TableStore(spark, scratch), T.StructType.fromDDL("at timestamp_ntz, n int")
    day = lambda d: dt.datetime(2024, 11, d)
    frame = lambda rows: spark.createDataFrame(rows, schema)
    for days, new in (([1, 2, 2], 2), ([2, 3], 1), ([1], 0), ([], 0)):
        run = store.begin_next("days")
        assert run.add_new("day", frame([(day(d), d) for d in days]), ["at", "n"]).count() == new
        run.tidy("day", schema, most=2)
        run.commit()
    assert sorted(r.n for r in store.read("day", schema).collect()) == [1, 2, 3]
    assert "compacted" in {c.kind for c in store.committed_runs()}
