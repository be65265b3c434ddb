"""Comparing a job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["professor", "course", "exam", "db_account", "privilege_grant", "student",
          "registration", "exam_result", "student_warning", "register_change",
          "grade_update", "session_snapshot", "result_period"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every record table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[Counter, Counter]:
    """(rows only in the job, rows only in the SQL), as multisets over the job's columns."""
    mine = rows_of(df.collect())
    rel = con.sql(sql)
    theirs = rows_of(rel.fetchall())
    return mine - theirs, theirs - mine
