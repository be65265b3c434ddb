"""Vector codes: cover trees and whole codebooks against brute force, odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from academica.llm.cover_tree import assign, grow
from academica.llm.vector_codes import compress, compressed_embeddings


@pytest.mark.parametrize("spread, count, entries", [(100, 3000, 64), (3, 2000, 10), (1 << 25, 500, 5), (0, 50, 3),
                                                    (60, 1, 1)])
def test_trees_find_the_nearest_centres(spread, count, entries):
    rng = np.random.default_rng(count)
    points = rng.integers(-spread, spread + 1, (count, 4))
    points[count // 2:count // 2 + count // 4] = points[0]
    group = rng.integers(0, 3, count)
    centres = rng.integers(-spread, spread + 1, (3, entries, 4))
    forest = grow(points, group)
    labels, sums, counts = assign(forest, centres)
    squares = ((points[:, None] - centres[group]) ** 2).sum(2)
    assert (labels == squares.argmin(1)[forest.order]).all()
    for g in range(3):
        for e in range(entries):
            mine = points[(group == g) & (squares.argmin(1) == e)]
            assert counts[g, e] == len(mine) and (sums[g, e] == mine.sum(0)).all()
    # Children lie within their parent, and every centre covers its points.
    for level in forest.levels:
        for start, end, centre, radius in zip(level.start, level.end, level.centre, level.radius):
            assert np.sqrt(((forest.points[start:end] - centre) ** 2).sum(1)).max() <= radius + 1e-9


def brute_force(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    x = {i: [math.floor(256 * c) for c in v] for i, v in vectors.items()}
    width = len(next(iter(x.values()))) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(x[i], p) for i in sorted(x)[:entries]] for p in range(parts)]
    away = lambda a, b: sum((i - j) ** 2 for i, j in zip(a, b))
    nearest = lambda v, book: min(range(len(book)), key=lambda e: (away(v, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in x.values():
                members[nearest(cut(v, p), book)].append(cut(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    codes = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in x.items()}
    return books, codes, {i: sum(away(cut(v, p), books[p][codes[i][p]]) for p in range(parts)) for i, v in x.items()}


def test_table_folder_equals_brute_force(spark, scratch):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 0.2) for _ in range(32)] for i in range(10, 400)}
    for i in range(100, 160):
        vectors[i] = vectors[20]
    labels = {i: rng.choice([0, 1, None]) for i in vectors}
    rows = [(i, v, labels[i]) for i, v in vectors.items()]
    rows += [(1, None, 0), (2, [0.0] * 31 + [float("nan")], 0), (3, [None] * 32, 0), (4, [float("inf")] * 32, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4).write.parquet(
        f"{scratch}/embeddings.parquet")
    books, codes, errors = brute_force(vectors, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    together = {label: sum(errors[i] for i in vectors if labels[i] == label) for label in (0, 1, None)}
    found = sorted(tuple(r) for r in compressed_embeddings(spark, scratch).collect())
    assert found == [(i, "".join(f"{c:02x}" for c in codes[i]), errors[i], together[labels[i]], digest)
                     for i in sorted(vectors)]


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label string, x int"
    coded, books = compress(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.size == 0
    rows = [(1, [0.5, 0.0], "a", 1), (1, [0.5, 0.0], "a", 1), (None, [0.0, 0.25], None, None), (2, [1.0], "b", 2)]
    coded, books = compress(spark.createDataFrame(rows, schema), parts=2)
    assert books.tolist() == [[[0], [128], [128]], [[64], [0], [0]]]
    assert sorted((r.vec_id or 0, r.label, r.code, r.error) for r in coded.collect()) == [
        (0, None, [0, 0], 0), (1, "a", [1, 1], 0), (1, "a", [1, 1], 0)]
    with pytest.raises(ValueError):
        compress(spark.createDataFrame(rows, schema), parts=3)
