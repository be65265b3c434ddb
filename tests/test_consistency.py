"""Consistent tables and adjusted course means against plain Python."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from academica.plans import consistency, integrity
from academica.plans.difficulty import adjust_means, course_difficulty
from academica.plans.grading import exam_result_quarantine
from academica.sources.schemas import FOREIGN_KEYS, SCHEMAS
from academica.sources.store import TableStore
from academica.sources.tables import Tables
from conftest import data_root


def rejected_rows(spark, root) -> Counter:
    """Drop rows with a dangling reference, over and over, until nothing changes."""
    t = Tables(spark, root)
    rows = {n: {tuple(r) for r in getattr(t, n).collect()} for n in consistency.ORDER}
    faulty = {(r.table_name, r.row_id) for check in (integrity.check_not_null_query, integrity.check_length_query)
              for r in check(spark, root).collect()}
    faulty |= {("exam_result", r.id) for r in exam_result_quarantine(spark, root).filter("reason = 'BAD_SCORE'").collect()}
    held = {n: Counter(r[0] for r in rows[n]) for n in rows}
    kept = {n: {r for r in rows[n] if held[n][r[0]] == 1 and (n, r[0]) not in faulty} for n in rows}
    reasons = Counter((n, r[0], "INVALID") for n in rows for r in rows[n] - kept[n])
    at = {(child, column): SCHEMAS[child].fieldNames().index(column) for child, column, *_ in FOREIGN_KEYS}
    changed = True
    while changed:
        changed = False
        for child, column, parent, _ in FOREIGN_KEYS:
            ids = {r[0] for r in kept[parent]}
            gone = {r for r in kept[child] if r[at[child, column]] is not None and r[at[child, column]] not in ids}
            kept[child] -= gone
            changed = changed or bool(gone)
            for r in gone:
                lost = any(r[at[c, k]] is not None and r[at[c, k]] not in held[p] for c, k, p, _ in FOREIGN_KEYS if c == child)
                reasons[(child, r[0], "MISSING_PARENT" if lost else "REJECTED_PARENT")] += 1
    return reasons


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_rows_equal_repeated_removal(spark, folder):
    root = os.path.join(data_root(), folder)
    found = Counter(tuple(r) for r in consistency.consistent_tables(spark, root).collect())
    assert found == rejected_rows(spark, root)


def test_published_tables_have_no_dangling_reference(spark, odd_dir, scratch):
    assert consistency.write_consistent_tables(spark, odd_dir, scratch, "run-1")
    store = TableStore(spark, scratch)
    rows = {n: store.read(n, SCHEMAS[n]).cache() for n in consistency.ORDER}
    for child, column, parent, _ in FOREIGN_KEYS:
        lost = rows[child].filter(f"{column} IS NOT NULL").join(
            rows[parent].selectExpr(f"id AS {column}"), column, "left_anti")
        assert lost.isEmpty()
    assert len({c.run for c in store.committed_runs()}) == 1


def test_adjusted_means_solve_both_equations(spark, odd_dir):
    t = Tables(spark, odd_dir)
    found = course_difficulty(spark, odd_dir).collect()
    means = {r.course_id: r.adjusted_mean for r in found}
    from academica.plans.grading import exam_result_load
    placed = {r.id: (r.student_id, r.course_id) for r in t.registration.collect()}
    scores = [(*placed[r.registration_id], r.score) for r in exam_result_load(spark, odd_dir).collect()
              if r.score is not None and None not in placed.get(r.registration_id, (None,))]
    rest, n = Counter(), Counter()
    for student, course, score in scores:
        rest[student] += score - means[course]
        n[student] += 1
    left = {}
    for student, course, score in scores:
        left.setdefault(course, []).append(score - rest[student] / (n[student] + 5))
    assert set(left) == set(means)
    for r in found:
        assert r.results == len(left[r.course_id]) and r.adjusted_mean == pytest.approx(np.mean(left[r.course_id]), abs=1e-4)


def test_hard_course_with_strong_students(spark):
    rows = [(s, 1, 90) for s in range(20)] + [(s, 2, 60) for s in range(20)] + [(s, 1, 70) for s in range(20, 60)]
    means = {r.course_id: r for r in adjust_means(spark.createDataFrame(rows, "student_id long, course_id long, score int")).collect()}
    assert means[2].mean_score == 60 and means[2].adjusted_mean < 60
    assert adjust_means(spark.createDataFrame([], "student_id long, course_id long, score int")).count() == 0
