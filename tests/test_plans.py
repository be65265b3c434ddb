"""Plan shape and partition independence.

No job evaluates Python per row, forms a Cartesian product or a nested-loop
join, and results do not change with the number of shuffle partitions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from academica.operators.keyed import delete_by_key, insert_rows, update_by_key
from academica.plans import enrolment, integrity, reports
from academica.sources.schemas import SCHEMAS
from academica.sources.tables import Tables
from test_reference_sql import JOBS

SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
              "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(n for n in JOBS if not n.endswith("_stream")))
def test_plan_has_no_slow_path(spark, small_dir, name):
    plan = JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in SLOW_PATHS if w in plan]


@pytest.mark.parametrize("name", ["registration_gate", "register_change_merge", "course_summary",
                                  "registration_id_assignment", "root_blockers"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, name):
    job = JOBS.get(name) or getattr(enrolment, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(job(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_gate_routes_every_request_once(spark, small_dir):
    judged = enrolment.registration_gate(spark, small_dir)
    requests = (enrolment.insert_requests(
        spark.read.parquet(f"{small_dir}/register_change.parquet")).count())
    assert judged.where("eligible").count() + judged.where("NOT eligible").count() == requests


def test_summary_counts_add_up_to_report_rows(spark, small_dir):
    rows = {r.course_id: r["count"] for r in
            reports.course_report(spark, small_dir).groupBy("course_id").count().collect()}
    for r in reports.course_summary(spark, small_dir).collect():
        assert r.pass_count + r.fail_count == rows[r.course_id]


def test_keyed_changes(spark):
    table = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)],
                                  "id bigint, name string, n int")
    changes = spark.createDataFrame([(2, None), (9, 99)], "id bigint, n int")
    updated = sorted(tuple(r) for r in update_by_key(table, changes, "id", ["n"]).collect())
    assert updated == [(1, "a", 10), (2, "b", None), (3, "c", 30)]
    kept, removed = delete_by_key(table, spark.createDataFrame([(3,), (None,)], "id bigint"), "id")
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    assert [r.id for r in removed.collect()] == [3]
    grown = insert_rows(table, spark.createDataFrame([(4, "d")], "id bigint, name string"))
    assert grown.where(F.col("id") == 4).collect()[0].n is None


def test_keys_of_larger_tables_are_dealt_to_more_tasks(spark, scratch, monkeypatch):
    rows = {name: [] for name in SCHEMAS}
    rows["student"] = [(i // 2 if i < 4 else i, "s", "A", 1) for i in range(400)]      # ids 0 and 1 twice
    rows["registration"] = [(i, i, None) for i in range(1, 500)]                      # 2, 3 and 400 up are no students
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(integrity, "TASK_ROWS", 30)
    tables = Tables(spark, scratch)
    shared, dangling = integrity.primary_key_violations(tables), integrity.foreign_key_violations(tables)
    assert sorted(map(tuple, shared.collect())) == [("student", 0, 2), ("student", 1, 2)]
    assert sorted(r.missing_value for r in dangling.collect()) == [2, 3, *range(400, 500)]
    # 899 rows at about 30 a task, whatever the session's number of shuffle partitions.
    assert shared.rdd.getNumPartitions() == 30
    assert dangling.rdd.getNumPartitions() >= 30
