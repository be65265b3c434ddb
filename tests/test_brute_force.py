"""Jobs without reference SQL, checked against plain Python replays on small inputs."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq

from academica.operators.chains import chain_closure, cycle_members, follow_chains
from academica.operators.ids import assign_ids
from academica.plans import enrolment, grading
from academica.sources.tables import Tables

T0 = dt.datetime(2024, 10, 1)


def _rows(path):
    return pq.read_table(path).to_pylist()


def _replay_merge(folder, gate_rows, new_ids):
    """Apply the change feed one change at a time, in change_id order."""
    registration = {r["id"]: (r["student_id"], r["course_id"])
                    for r in _rows(f"{folder}/registration.parquet")}
    restricted = {r["registration_id"] for r in _rows(f"{folder}/exam_result.parquet")}
    eligible = {r.change_id: r.eligible for r in gate_rows}
    changes = {}
    for r in _rows(f"{folder}/register_change.parquet"):
        changes[r["change_id"]] = r
    table = dict(registration)
    for cid in sorted(changes):
        c = changes[cid]
        op, rid = c["op"], c["registration_id"]
        if op == "INSERT":
            rid = rid if rid is not None else new_ids[cid]
            if eligible[cid] and rid not in table:
                table[rid] = (c["student_id"], c["course_id"])
        elif op == "DELETE" and rid is not None:
            if rid in table and rid not in restricted:
                del table[rid]
        elif op == "UPDATE" and rid is not None:
            if rid in table:
                table[rid] = (c["student_id"], c["course_id"])
    return {(k, *v) for k, v in table.items()}


def test_merge_equals_sequential_replay(spark, odd_dir):
    t = Tables(spark, odd_dir)
    gate_rows = enrolment.gate(t.register_change, t.course, t.registration,
                               t.exam_result).collect()
    new_ids = {r.change_id: r.registration_id for r in
               enrolment.new_registration_ids(t.register_change, t.registration).collect()}
    expected = _replay_merge(odd_dir, gate_rows, new_ids)
    table, audit, outcomes = enrolment.merge_changes(t.register_change, t.registration,
                                                     t.course, t.exam_result)
    got = {tuple(r) for r in table.collect()}
    assert table.count() == len(got)
    assert got == expected
    applied = outcomes.filter("outcome = 'APPLIED' AND op IN ('INSERT', 'DELETE')").count()
    assert audit.count() == applied


def _walk(edges, start):
    """(reached, depth) pairs from ``start`` following single successors."""
    out, node, depth, seen = {}, start, 0, set()
    while node in edges and node not in seen:
        seen.add(node)
        node, depth = edges[node], depth + 1
        out.setdefault(node, depth)
    return out


def test_chain_closure_and_cycles_on_random_graphs(spark):
    rng = random.Random(7)
    rows, expected, on_cycle, ends = [], set(), {}, {}
    for group in range(4):
        n = rng.randint(1, 40)
        edges = {v: rng.randint(1, n + 5) for v in range(1, n + 1) if rng.random() < 0.8}
        rows += [(group, v, w) for v, w in edges.items()]
        for v in edges:
            for w, d in _walk(edges, v).items():
                expected.add((group, v, w, d))
            reach = _walk(edges, v)
            if v in reach:
                members = [w for w, d in reach.items() if d <= reach[v]]
                on_cycle[(group, v)] = (reach[v], min(members))
            ends[(group, v)] = next(((w, d) for w, d in reach.items() if w not in edges), None)
    df = spark.createDataFrame(rows, "g int, src bigint, dst bigint")
    closure = chain_closure(df, "src", "dst", ["g"])
    assert {tuple(r) for r in closure.collect()} == expected
    cycles = {(r.g, r.node): (r.cycle_size, r.cycle_min)
              for r in cycle_members(df, "src", "dst", ["g"]).collect()}
    assert cycles == on_cycle
    assert {(r.g, r.node): None if r.open else (r.at, r.steps)
            for r in follow_chains(df, "src", "dst", ["g"]).collect()} == ends


def test_long_chains_into_long_cycles(spark):
    cycle = {v: v + 1 for v in range(100, 137)} | {137: 100}
    tail = {v: v + 1 for v in range(1, 60)} | {60: 120}
    df = spark.createDataFrame(list((cycle | tail | {200: 201, 201: 202}).items()), "src bigint, dst bigint")
    assert {tuple(r) for r in cycle_members(df, "src", "dst").collect()} == {(v, 38, 100) for v in cycle}


def test_assign_ids_do_not_depend_on_partitioning(spark):
    keys = list(range(1, 2000, 3)) + [None]
    base = spark.createDataFrame([(k,) for k in keys], "k bigint")
    one = {r.k: r.n for r in assign_ids(base.coalesce(1), ["k"], "n", start=5,
                                        num_ranges=1).collect()}
    many = {r.k: r.n for r in assign_ids(base.repartition(8), ["k"], "n", start=5,
                                         num_ranges=7).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(5, 5 + len(keys)))
    assert one[None] == 5 and one[1] == 6


def test_registration_ids_follow_largest_id(spark, odd_dir):
    t = Tables(spark, odd_dir)
    got = enrolment.new_registration_ids(t.register_change, t.registration).collect()
    top = max([r["id"] for r in _rows(f"{odd_dir}/registration.parquet")]
              + [r["registration_id"] for r in _rows(f"{odd_dir}/register_change.parquet")
                 if r["registration_id"] is not None])
    ordered = sorted(got)
    assert [r.registration_id for r in ordered] == list(range(top + 1, top + 1 + len(got)))


def test_distinct_students_approx_within_bound(spark, mid_dir):
    exact = {r.course_id: r.students
             for r in enrolment.course_enrolment_counts(spark, mid_dir).collect()}
    approx = {r.course_id: r.approx_students
              for r in enrolment.course_distinct_students_approx(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    for course, n in exact.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(approx[course] - n) <= bound and approx[course] >= 0


def test_score_quantiles_within_rank_bound(spark, mid_dir):
    loaded = grading.exam_result_load(spark, mid_dir)
    reg = Tables(spark, mid_dir).registration.selectExpr("id AS registration_id", "course_id")
    scores = {}
    for r in loaded.join(reg, "registration_id").where("score IS NOT NULL AND course_id IS NOT NULL").collect():
        scores.setdefault(r.course_id, []).append(r.score)
    got = grading.course_score_quantiles_approx(spark, mid_dir).collect()
    assert {r.course_id for r in got} == set(scores)
    for r in got:
        values = sorted(scores[r.course_id])
        n = len(values)
        assert r.n_scores == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_operators_accept_empty_and_null_keys(spark):
    empty = spark.createDataFrame([], "k bigint, v string")
    assert assign_ids(empty, ["k"], "n", start=5).collect() == []
    nulls = spark.createDataFrame([(None, "a"), (None, "b")], "k bigint, v string")
    assert [r.n for r in sorted(assign_ids(nulls, ["k", "v"], "n").collect())] == [1, 2]
    edges = spark.createDataFrame([], "src bigint, dst bigint")
    assert chain_closure(edges, "src", "dst").collect() == []
    assert follow_chains(edges, "src", "dst").collect() == cycle_members(edges, "src", "dst").collect() == []
