"""Rendering a report as numbered text lines.

A report is a header, one line per detail row and closing lines.  Detail lines
are numbered with ``assign_ids`` (no single-partition window), so a report over
a large course stays distributed; the header takes line 0 and the footer lines
follow the last detail line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from academica.operators.ids import assign_ids
from academica.session import checkpoint_root


def stored_once(detail: DataFrame) -> DataFrame:
    """The rows of a report, written to the shared checkpoint folder: numbering, counts and totals all read them."""
    checkpoint_root(detail.sparkSession)
    return detail.checkpoint()


def report_lines(detail: DataFrame, line: Column, order_by: list[str], header: str,
                 footer: list[Column] | None = None, empty_text: str | None = None
                 ) -> DataFrame:
    """(line_no, line): ``header``, one ``line`` per detail row, then ``footer``.

    ``detail`` is read several times (see ``stored_once``).
    ``footer`` columns may use scalar subqueries (totals).  When ``empty_text``
    is given and there are no detail rows, the report is that single line.
    """
    spark = detail.sparkSession
    body = assign_ids(detail.select(*order_by, line.alias("line")), order_by, "line_no", start=1)
    n_rows = detail.agg(F.count(F.lit(1))).scalar()
    one = spark.range(1)
    parts = []
    head = one.select(F.lit(0).cast("bigint").alias("line_no"), F.lit(header).alias("line"))
    if empty_text is not None:
        head = head.filter(n_rows > 0)
        parts.append(one.select(F.lit(0).cast("bigint").alias("line_no"),
                                F.lit(empty_text).alias("line")).filter(n_rows == 0))
    parts.append(head)
    parts.append(body.select("line_no", "line"))
    for i, text in enumerate(footer or []):
        tail = one.select((n_rows + F.lit(i + 1)).cast("bigint").alias("line_no"),
                          text.cast("string").alias("line"))
        if empty_text is not None:
            tail = tail.filter(n_rows > 0)
        parts.append(tail)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
