"""Integrity checks, run over whole batches.

A relational database enforces these on each write.  Here each check scans a
table once and returns the offending rows, so a writer can refuse a batch when
any come back (``fail_if_any``).  Every check is a filter, an aggregation on the
key or an anti/semi join: one shuffle at most, no rows pass through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """Raised by a strict writer when a check finds violations."""


def check_not_null(df: DataFrame, table: str, cols: list[str], key: str = "id") -> DataFrame:
    """(table_name, column_name, row_id) for each row and required column that is missing.

    Missing means NULL, or a string of length 0; blanks count as a value.
    Exact repeated rows report once; distinct rows sharing an id report each.
    Offending rows are filtered first and only they are de-duplicated, so the
    shuffle carries the violations, not the table.
    """
    types = dict(df.dtypes)
    parts, any_missing = [], F.lit(False)
    for c in cols:
        missing = F.col(c).isNull()
        if types[c] == "string":
            missing = missing | (F.length(c) == 0)
        parts.append(F.when(missing, F.lit(c)))
        any_missing = any_missing | missing
    rows = df.filter(any_missing).dropDuplicates()
    # One row per (row, missing column): explode the array of missing names.
    return (rows.select(F.col(key).alias("row_id"),
                        F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull()))
                        .alias("column_name"))
            .select(F.lit(table).alias("table_name"), "column_name", "row_id"))


def check_primary_key(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """(table_name, key_value, rows) for key values held by 2+ rows, and for NULL keys.

    Exact repeated rows count as separate rows.  Partial aggregation runs before
    the shuffle, so a hot key costs one counter per partition.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.filter((F.col("rows") > 1) | F.col("key_value").isNull())
            .select(F.lit(table).alias("table_name"), "key_value", "rows"))


def check_foreign_key(child: DataFrame, child_table: str, column: str, parent: DataFrame,
                      parent_key: str = "id", child_key: str = "id") -> DataFrame:
    """(child_table, child_column, child_id, missing_value) for dangling references.

    NULL references pass.  Exact repeated child rows report once; only the
    dangling rows are de-duplicated, after the anti join.
    """
    keys = parent.select(F.col(parent_key).alias(column))
    dangling = (child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
                .dropDuplicates())
    return (dangling.select(F.col(child_key).alias("child_id"),
                            F.col(column).alias("missing_value"))
            .select(F.lit(child_table).alias("child_table"),
                    F.lit(column).alias("child_column"), "child_id", "missing_value"))


def check_length(df: DataFrame, table: str, limits: dict[str, int], key: str = "id"
                 ) -> DataFrame:
    """(table_name, column_name, row_id, byte_length) for text over its UTF-8 byte limit.

    Bytes, not characters: 128 two-byte characters exceed a 255-byte limit.
    NULL passes; exact repeated rows report once (only offending rows are
    de-duplicated).
    """
    over = F.lit(False)
    for c, limit in limits.items():
        over = over | F.coalesce(F.octet_length(c) > limit, F.lit(False))
    rows = df.filter(over).dropDuplicates()
    parts = [F.when(F.octet_length(c) > limit,
                    F.struct(F.lit(c).alias("column_name"),
                             F.octet_length(c).alias("byte_length")))
             for c, limit in limits.items()]
    return (rows.select(F.col(key).alias("row_id"),
                        F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(table).alias("table_name"), F.col("v.column_name"), "row_id",
                    F.col("v.byte_length").cast("int").alias("byte_length")))


def check_keys_exist(keys: DataFrame, key_col: str, table: DataFrame, table_key: str = "id"
                     ) -> DataFrame:
    """Rows of ``keys`` whose non-NULL ``key_col`` matches no ``table_key`` value."""
    # Only the keys asked for leave the large table: few keys are sent to it, not its rows to them.
    asked = keys.select(key_col).distinct()
    existing = table.select(F.col(table_key).alias(key_col)).join(asked, key_col, "left_semi")
    return keys.filter(F.col(key_col).isNotNull()).join(existing, key_col, "left_anti")


def check_delete_restrict(deleted: DataFrame, key_col: str, child: DataFrame,
                          child_col: str, child_key: str = "id", count_as: str = "blocking"
                          ) -> DataFrame:
    """Deletions that would leave child rows pointing at a missing parent.

    One row per deleted row with at least one child; ``count_as`` counts the
    distinct child keys.  The child side is reduced to (parent, count) before the
    join, so a parent with many children adds one row, not many.
    """
    children = (child.filter(F.col(child_col).isNotNull())
                .groupBy(F.col(child_col).alias(key_col))
                .agg(F.count_distinct(child_key).alias(count_as)))
    return deleted.join(children, key_col, "inner")


def fail_if_any(violations: DataFrame, what: str) -> None:
    """Raise ``IntegrityError`` when ``violations`` has a row (one cheap action)."""
    if not violations.isEmpty():
        sample = violations.limit(5).collect()
        raise IntegrityError(f"{what}: violations found, e.g. {sample}")
