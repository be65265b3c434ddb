"""Repeatable surrogate ids without a single-partition window.

A global ``row_number()`` over an unpartitioned window moves every row into one
task, and ``monotonically_increasing_id`` depends on the partitioning.  Instead
the sort key is cut into ranges at approximate quantiles, rows are numbered
inside each range, and each range is shifted by the total size of the ranges
before it.  The range of a row is a pure function of its key, so recomputing
any part of the plan (after a lost executor, say) gives the same numbers; the
result is the global rank in sort order, independent of partitioning, file
order and the number of workers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(key: Column, bounds: list) -> Column:
    """Index of the range holding ``key``: how many bounds lie below it; NULL keys first."""
    if not bounds:
        return F.when(key.isNull(), F.lit(-1)).otherwise(F.lit(0))
    # Binary search: steps of falling powers of two, each taken if the bound there is still below.
    # A step past the last bound finds NULL and is not taken.
    arr = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(arr, at + step - 1) < key, at + step)
                        .otherwise(at))
    return F.when(key.isNull(), F.lit(-1)).otherwise(below)


def assign_ids(df: DataFrame, order_by: list[str], id_col: str,
               start: int | Column = 1, num_ranges: int | None = None,
               bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ascending ``order_by`` order (NULLs first).

    ``order_by`` must be unique per row for the numbering to be repeatable; its
    first column must be numeric, since the ranges are cut on it.  ``start`` is
    an int or a Column such as a scalar subquery.

    The range bounds only balance the work: any bounds give the same numbers.
    ``bounds_from`` may name a cheaper DataFrame with the same first column
    (such as the raw table ``df`` was derived from) to take them from, so the
    quantile pass does not run ``df``'s whole plan.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = order_by[0]
    probs = [i / n for i in range(1, n)]
    sample = bounds_from if bounds_from is not None else df
    # n-1 quantiles of one column: a bounded list brought to the driver once.
    bounds = sorted(set(sample.approxQuantile(first, probs, min(0.001, 0.25 / n)))) if n > 1 else []
    keys = [F.col(c) for c in order_by]
    ranged = df.withColumn("_range", _range_of(F.col(first), bounds))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*keys)))
    # One row per range with the number of rows in earlier ranges.  It has at
    # most n rows, a proven bound, so it is broadcast.  The sizes are read off
    # the numbered rows, which are already partitioned by range, so the input
    # is shuffled once and its plan runs once.
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (start_col + F.col("_before") + F.col("_local") - 1)
                        .cast("bigint"))
            .drop("_range", "_local", "_before"))


def assign_ids_after(df: DataFrame, order_by: list[str], id_col: str,
                     used_ids: DataFrame, step_start: int = 1) -> DataFrame:
    """Number rows from (largest id in ``used_ids``) + ``step_start`` upward.

    ``used_ids`` is a one-column DataFrame of ids already in use; its maximum is
    evaluated once as a scalar subquery (0 when there are none).
    """
    top = F.coalesce(used_ids.agg(F.max(used_ids.columns[0])).scalar(), F.lit(0))
    return assign_ids(df, order_by, id_col, start=top + F.lit(step_start))


def run_id(*parts: object) -> str:
    """A folder-safe run identifier made from the run's parameters."""
    return re.sub(r"[^A-Za-z0-9_.-]", "_", "-".join(str(p) for p in parts))
