"""Embedding vectors as whole numbers, and sums over blocks of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers are kept within these bounds, so that squares and sums of them stay exact.
BOUND = 1 << 26


def whole_vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """(``table`` with ``x``: floor(256 * component) as ARRAY<INT> in place of ``embedding``, its length).

    Rows whose vector is NULL or empty, or holds a NULL or non-finite component, are
    dropped.  So are vectors whose length differs from that of the smallest vec_id.
    The length is 0 if no row is left.
    """
    good = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = lambda c: F.greatest(F.least(F.floor(c.cast("double") * 256), F.lit(BOUND)), F.lit(-BOUND)).cast("int")
    kept = table.filter(good & (F.size("embedding") > 0))
    length = kept.agg(F.min(F.struct("vec_id", F.size("embedding").alias("n")))["n"]).first()[0] or 0
    x = F.transform("embedding", whole).alias("x")
    return kept.filter(F.size("embedding") == length).select(
        *[c for c in table.columns if c not in ("embedding", "x")], x), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def summed(blocks: DataFrame, column: str, size: int) -> list:
    """Sum of an array column over all rows, place by place (``size`` places)."""
    sums = (blocks.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
            .collect())
    out = [0] * size
    for row in sums:
        out[row.at] = row.value
    return out
