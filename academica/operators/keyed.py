"""Changing rows of a keyed table, as new DataFrames.

Parquet files are not updated in place: each operator returns the table as it
is after the change, and a writer stores it as a new version (see
``sources.store``).  Each is one join on the key, so the table is shuffled
once, or not at all when the change set is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_by_key(table: DataFrame, changes: DataFrame, key: str, columns: list[str]
                  ) -> DataFrame:
    """Set ``columns`` on rows whose ``key`` appears in ``changes``; others stay as they are.

    ``changes`` must hold at most one row per key.  A matched row takes the
    change's value even when it is NULL; an unmatched key changes nothing.
    """
    marked = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns],
                            F.lit(True).alias("_hit"))
    joined = table.join(marked, key, "left")
    out = joined
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*table.columns)


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(surviving rows, removed rows) for the rows whose ``key`` is in ``keys``."""
    doomed = keys.select(key).filter(F.col(key).isNotNull())
    return table.join(doomed, key, "left_anti"), table.join(doomed, key, "left_semi")


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with ``rows`` appended by column name; columns ``rows`` lacks become NULL."""
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]),
                             allowMissingColumns=True).select(*table.columns)
