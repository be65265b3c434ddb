"""Reading corpus tables and ordering rows across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academica.session import checkpoint_root


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def partitions_of(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, order_by: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that come earlier in ``order_by``.

    Rows are dealt into key ranges, summed within each range, and shifted by the
    total of the ranges before it, so no task sees the whole table.  The ranged
    rows are checkpointed: keep ``df`` narrow.  Rows equal in every ``order_by``
    column follow each other in any order.  An empty table stays empty.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order_by)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    totals = ranged.groupBy("_range").agg(F.sum(amount).alias("_total"))
    # One row per range: as many as there are shuffle partitions at most.
    before = totals.select("_range", F.coalesce(
        F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    inside = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order_by)
                                .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("_inside", F.coalesce(inside, F.lit(0)))
            .join(F.broadcast(before), "_range")
            .withColumn(name, (F.col("_before") + F.col("_inside")).cast("long"))
            .drop("_range", "_before", "_inside"))
