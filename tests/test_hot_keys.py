"""Jobs stay exact when one key holds a third of all rows.

The ids and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from academica.plans import discipline, enrolment, grading
from academica.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 11, 1)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_load_with_one_id_in_many_versions(spark):
    rows = [(7, 1, str(i % 100), None, "PASS") for i in range(600)]       # one hot id
    rows += [(i, 1, "50", None, "PASS") for i in range(1000, 2200)]
    loaded, quarantine = grading.load_exam_results(frame(spark, "exam_result", rows))
    assert loaded.count() == 1200
    assert quarantine.where("id = 7 AND reason = 'KEY_CONFLICT'").count() == 100


def test_merge_with_one_unknown_id_named_by_many_changes(spark):
    registration = frame(spark, "registration", [(i, i, 1) for i in range(1, 301)])
    course = frame(spark, "course", [(1, "c1", 3, None, None)])
    changes = [(10_000 + i, "DELETE", 99_999, 1, 1, T0) for i in range(400)]   # hot, unknown
    changes += [(20_000 + i, "UPDATE", i, i, 1, T0) for i in range(1, 301)]
    changes += [(30_000 + i, "INSERT", None, 500 + i, 1, T0) for i in range(300)]
    table, audit, outcomes = enrolment.merge_changes(
        frame(spark, "register_change", changes), registration, course,
        frame(spark, "exam_result", []))
    assert table.count() == 600
    assert outcomes.where("registration_id = 99999 AND outcome = 'UNKNOWN_ID'").count() == 400
    new_ids = sorted(r.id for r in table.where("id > 300").collect())
    assert new_ids == list(range(100_000, 100_300))
    assert audit.count() == 300


def test_frequent_unknown_ids_are_settled_apart_with_the_same_outcome(spark):
    registration = frame(spark, "registration", [(i, i, 1) for i in range(1, 11)])
    course = frame(spark, "course", [(1, "c1", 3, None, None), (2, "c2", 3, 1, None)])
    changes = [(i, "DELETE" if i % 2 else "UPDATE", 99, 1, 1, T0) for i in range(30)]           # never exists
    changes += [(100 + i, "INSERT", 98, 1, 2, T0) for i in range(30)]                           # never accepted
    changes += [(200 + i, "UPDATE", 5, i, 1, T0) for i in range(30)]                            # exists
    changes += [(300, "INSERT", 97, 7, 1, T0)] + [(301 + i, "UPDATE", 97, i, 1, T0) for i in range(30)]
    results = frame(spark, "exam_result", [])
    events = enrolment.change_events(frame(spark, "register_change", changes), registration, course, results)
    assert sorted(r.id for r in enrolment.unknown_frequent_ids(events, registration, 20).collect()) == [98, 99]
    apart = enrolment.replay(events, registration, results, most=20)
    together = enrolment.replay(events, registration, results)
    assert sorted(map(str, apart.select(*together.columns).collect())) == sorted(map(str, together.collect()))


def test_warnings_with_one_student_holding_most_failures(spark):
    registration = frame(spark, "registration", [(i, 1 if i <= 900 else i, 1)
                                                 for i in range(1, 1201)])
    results = frame(spark, "exam_result", [(i, i, "10", None, "FAIL") for i in range(1, 1201)])
    rows = {r.student_id: r.fail_count
            for r in discipline.failing_students(results, registration).collect()}
    assert rows == {1: 900}
