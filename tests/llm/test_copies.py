"""Exact and near copies, shards: against brute force on rows made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from academica.llm import exact_dedup, sharding, simhash
from academica.llm.components import components

SCHEMA = "doc_id long, text string, lang string, row string, _bucket long"


def made_up(seed: int = 1, n: int = 300) -> list[tuple]:
    """Random texts with copies, near copies, NULLs, empty and long ones, and clashing column names."""
    rng = random.Random(seed)
    words = ["Ab", "cd", "ef,", "gh", "ij.", "é", "kl", "mn"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 60, 200]))) for _ in range(n // 3)]
    texts += [t.replace("kl", "kL") for t in texts[:20]] + [t + " zz" for t in texts[20:60]]
    texts += [None, "", " \n ", "x" * 50_000, " ".join(words * 4000)]
    return [(i * 7 % 5003, rng.choice(texts), None, "r", 1) for i in range(n)]


def test_exact_copies_match_a_dictionary(spark):
    rows = made_up()
    top, size = {}, {}
    for i, t, *_ in rows:
        top[t or ""] = max(i, top.get(t or "", i))
        size[t or ""] = size.get(t or "", 0) + 1
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, t, *_ in rows:
        t = t or ""
        assert tuple(got[i]) == (i, top[t], size[t], i == top[t], hashlib.sha256(t.encode()).hexdigest())


def test_drop_copies_keeps_columns_and_one_row_of_each_text(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows + rows[:50], SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t, *_ in rows})


def test_grace_groups_spill_and_compare_texts():
    rng = random.Random(3)
    # One hash for all: only the comparison of texts tells them apart.
    records = [(5, str(rng.randrange(200)).encode(), i, 1) for i in range(2000)]
    got = list(exact_dedup.grace_groups(iter(records), max_bytes=2000))
    assert len(got) == len({t for _, t, _, _ in records}) == len({g[1] for g in got})
    assert sum(g[3] for g in got) == 2000


def slow_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c < "\x7f" else c for c in text or "").split() if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(rows: list[tuple]) -> dict[int, int]:
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    root = {i: i for i in prints}
    changed = True
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_copies_match_brute_force(spark):
    rows = made_up(2)
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(rows)
    texts = {i: t for i, t, *_ in rows}
    assert all(r.fingerprint == f"{slow_fingerprint(texts[r.doc_id]):016x}" for r in got)


@pytest.mark.parametrize("group_rows", [4096, 7])
def test_dense_fingerprints_lose_no_link(spark, group_rows):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 12)
    prints = {int(b) ^ sum(1 << int(k) for k in rng.integers(0, 62, rng.integers(0, 5))) for b in base for _ in range(25)}
    nodes = list(enumerate(prints))
    links = simhash.near_links(spark.createDataFrame(nodes, "node long, fingerprint long"), 3, group_rows)
    got = {r.node: r.component for r in components(links).collect()}
    root = {i: i for i, _ in nodes}
    for _ in range(20):
        for i, a in nodes:
            for j, b in nodes:
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    assert {i: got.get(i, i) for i in root} == root


def test_drop_near_copies_keeps_one_of_each_component(spark):
    rows = made_up(2)
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_components(rows).values()))


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    long = [" ".join(f"{c}{i}" for i in range(80)) for c in "abcd"]
    rows = [(5, long[0]), (3, long[0] + " end"), (5, long[1]), (9, long[1] + " end"), (None, long[2]),
            (None, long[2] + " end"), (7, long[3]), (7, long[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, _id string")
    prints = {t: simhash.fingerprint(t) for _, t in rows}
    assert all((prints[t] ^ prints[t + " end"]).bit_count() <= 3 for t in long[:3])
    kept = sorted((r.doc_id or 0, r.text[0]) for r in simhash.drop_near_copies(docs).collect())
    assert kept == [(0, "c"), (3, "a"), (5, "b"), (7, "d"), (7, "d")]


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_shards_are_exact_and_gapless(spark):
    rows = spark.createDataFrame([(i % 250 or None,) for i in range(1003)], "doc_id long")
    got = sharding.shard_rows(rows, "doc_id", 24).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == 1003 and len(sizes) == 24 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)


def test_communication_matrix_has_the_given_margins():
    matrix = sharding.communication_matrix([5, 0, 90, 33], [43, 43, 42], 1)
    assert matrix.sum(1).tolist() == [5, 0, 90, 33] and matrix.sum(0).tolist() == [43, 43, 42]
    draws = [sharding.communication_matrix([50, 50], [50, 50], s)[0, 0] for s in range(500)]
    assert abs(np.mean(draws) - 25) < 0.5 and abs(np.var(draws) - 6.3) < 1.5


def test_draws_from_any_population_follow_the_same_law():
    rng = np.random.default_rng(1)
    for good, bad, n in [(30, 20, 25), (3, 500, 40), (500, 3, 480), (1, 1, 1), (0, 9, 4), (9, 0, 4)]:
        mine = np.bincount([sharding._invert(rng, good, bad, n) for _ in range(4000)], minlength=n + 1)
        known = np.bincount(rng.hypergeometric(good, bad, n, 4000), minlength=n + 1)
        assert np.abs(np.cumsum(mine - known)).max() < 180           # Kolmogorov-Smirnov, far beyond chance
    draws = [sharding._draw(rng, 2 * 10**9, 10**10, 10**6) for _ in range(800)]
    assert abs(np.mean(draws) - 10**6 / 6) < 80 and 0.8 < np.var(draws) / (10**6 * 5 / 36) < 1.25


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (exact_dedup.exact_duplicates, exact_dedup.drop_copies, simhash.near_duplicates,
                simhash.drop_near_copies):
        assert job(empty).count() == 0
    assert sharding.shard_rows(empty.select("doc_id"), "doc_id", 24).count() == 0
