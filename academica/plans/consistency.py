"""Publishing the record tables with every reference intact.

A row that can't be accepted takes out the rows that refer to it, and these take out
others.  Only courses refer to their own table; all other references lead from one
table to another, so each table is judged once, after those it refers to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.functions.grading import score_is_valid
from academica.operators.chains import chain_closure
from academica.operators.ids import run_id as make_run_id
from academica.plans.integrity import row_reasons
from academica.session import checkpoint_root
from academica.sources.schemas import FOREIGN_KEYS
from academica.sources.store import REPLACE, TableStore
from academica.sources.tables import Tables

#: Tables after those they refer to.
ORDER = ["professor", "student", "course", "exam", "registration", "student_warning", "exam_result"]
INVALID, MISSING_PARENT, REJECTED_PARENT = "INVALID", "MISSING_PARENT", "REJECTED_PARENT"


def _sound(t: Tables, name: str) -> DataFrame:
    """Distinct rows of a table with ``sound``: whether nothing is wrong with the row itself."""
    rows = row_reasons(getattr(t, name).dropDuplicates(), name)
    sound = F.size("reasons") == 0
    if name == "exam_result":
        sound = sound & score_is_valid("score")
    return rows.withColumn("sound", sound).drop("reasons")


def _reject_with_prerequisite(course: DataFrame) -> DataFrame:
    """``course`` with reason REJECTED_PARENT where a direct or indirect prerequisite is rejected.

    Courses that require each other in a loop stay if nothing else is wrong with any of them.
    """
    kept = course.filter("reason IS NULL")
    pairs = chain_closure(kept, "id", "prerequisite_course_id")
    fallen = (pairs.join(kept.select(F.col("id").alias("reached")), "reached", "left_anti")
              .select(F.col("node").alias("id"), F.lit(True).alias("falls")).distinct())
    return course.join(fallen, "id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("falls"), F.lit(REJECTED_PARENT)))).drop("falls")


def judged_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """{table: its distinct rows with ``reason``}, NULL for accepted rows.

    Accepted are the most rows that are sound and refer to accepted rows only.  The
    reason is INVALID for rows that aren't sound, else MISSING_PARENT if a reference names
    an id that its table lacks, else REJECTED_PARENT.
    """
    t, out, parents = Tables(spark, root), {}, {}
    checkpoint_root(spark)
    for name in ORDER:
        rows = _sound(t, name)
        columns = [c for c in rows.columns if c != "sound"]
        missing, rejected = F.lit(False), F.lit(False)
        for child, column, parent, _ in FOREIGN_KEYS:
            if child != name:
                continue
            # A course's own table isn't judged yet: here, only the id must exist.
            known = (rows.select("id", F.lit(True).alias("ok")).distinct() if parent == name else parents[parent])
            rows = rows.join(known.select(F.col("id").alias(column), F.col("ok").alias(f"_{column}")), column, "left")
            missing = missing | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
            rejected = rejected | ~F.coalesce(f"_{column}", F.lit(True))
        reason = (F.when(~F.col("sound"), F.lit(INVALID)).when(missing, F.lit(MISSING_PARENT))
                  .when(rejected, F.lit(REJECTED_PARENT)))
        rows = rows.select(*columns, reason.alias("reason"))
        if name == "course":
            rows = _reject_with_prerequisite(rows)
        out[name] = rows
        if any(parent == name for _, _, parent, _ in FOREIGN_KEYS):
            # Ids and verdicts only; cut here, or each table's plan would hold those of all before it.
            parents[name] = rows.groupBy("id").agg(F.max(F.col("reason").isNull()).alias("ok")).checkpoint()
    return out


def consistent_tables(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_id, reason) of every row that can't be published."""
    return reduce(DataFrame.unionByName, (
        rows.filter("reason IS NOT NULL").select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "reason")
        for name, rows in judged_tables(spark, root).items()))


def write_consistent_tables(spark: SparkSession, root: str, store_root: str, run_name: str) -> bool:
    """Write the accepted rows of all tables, and the others with their reason to quarantines, in one commit."""
    outputs = {}
    for name, rows in judged_tables(spark, root).items():
        outputs[name] = (REPLACE, rows.filter("reason IS NULL").drop("reason"))
        outputs[f"{name}_rejected"] = (REPLACE, rows.filter("reason IS NOT NULL"))
    return TableStore(spark, store_root).run(make_run_id("consistent_tables", run_name), outputs)
