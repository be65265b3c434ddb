"""Repeated passages of lines: what must go, what must stay."""

from __future__ import annotations

import random

from academica.llm.line_dedup import PASSAGE, SHINGLE, drop_repeated_lines

SCHEMA = "doc_id long, text string, line string, runs long"


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    line = lambda: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(rng.choice([1, 3, 9, 20, 60])))
    shared = [[line() for _ in range(rng.randrange(1, 12))] for _ in range(6)]
    rows = []
    for i in range(80):
        lines = [line() for _ in range(rng.randrange(0, 9))]
        for _ in range(rng.randrange(0, 3)):
            at = rng.randrange(len(lines) + 1)
            lines[at:at] = rng.choice(shared)
        rows.append((i, "\n".join(lines), "x", 5))
    return rows


def passages(lines: list[str], least: int) -> set[tuple]:
    """Shortest runs of lines from each line that have ``least`` words or more."""
    out = set()
    for i in range(len(lines)):
        n, j = 0, i
        while j < len(lines) and n < least:
            n += lines[j].count(" ") + 1
            j += 1
        if n >= least:
            out.add(tuple(lines[i:j]))
    return out


def test_no_long_passage_is_left_twice_and_none_is_lost(spark):
    rows = made_up(3)
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(r.removed_lines for r in got.values()) > 50
    seen, everything, before = set(), set(), set()
    for i, text, *_ in rows:
        left = got[i].text.split("\n")
        assert not passages(left, PASSAGE) & seen
        seen |= passages(left, PASSAGE)
        everything |= set(left)
        if not passages(text.split("\n"), SHINGLE) & before:     # nothing repeated: untouched
            assert got[i].text == text or got[i].removed_lines
        before |= passages(text.split("\n"), SHINGLE)
    assert {line for _, t, *_ in rows for line in t.split("\n")} <= everything | {""}


def test_odd_rows(spark):
    long = "word " * 59 + "end"
    rows = [(1, long, None, 1), (2, long, "x", 1), (3, None, "x", 1), (4, "", "x", 1), (5, "\n".join([long] * 40), "x", 1),
            (None, "alone", "x", 1), (6, "short line", "x", 1), (7, "short line", "x", 1), (8, "\n" * 3000, "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = drop_repeated_lines(df)
    assert out.columns == df.columns + ["removed_lines"]
    got = {r.doc_id: r for r in out.collect()}
    assert [got[i].text for i in (1, 2, 3, 4, 5, None, 6, 7)] == [long, "", None, "", "", "alone", "short line", "short line"]
    assert got[5].removed_lines == 40
    assert drop_repeated_lines(df.limit(0)).count() == 0
