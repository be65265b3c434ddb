"""Removing passages of whole lines that an earlier document already has.

Winnowing over line hashes: at each line begins a shingle, the lines up to
SHINGLE words.  Among the shingles that begin within the next words the one with
the least hash is a fingerprint, so two documents that share PASSAGE words in whole
lines share a fingerprint.  Fingerprints are joined with their first occurrence in
the corpus, each match is extended line by line in both directions, and the later
copy of the run is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academica.llm.tables import read

#: Repeated passages of so many words are always found, and none shorter than a shingle deleted.
PASSAGE, SHINGLE = 50, 25


def _same(a: Column, b: Column) -> Column:
    """Number of equal elements at the beginning of two arrays."""
    pairs = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_other = F.array_position(pairs, F.lit(False))
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(pairs)).cast("int")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Selected lines (doc_id, body, line) with their shingle's hash and the lines around them.

    ``body`` is a hash of the text: rows equal in id and text count as one document.
    """
    lines = (docs.filter("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("body"),
                         F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
             .select("doc_id", "body", "line", F.xxhash64("content").alias("hash"),
                     (F.length("content") - F.length(F.translate("content", " ", "")) + 1).cast("long").alias("words")))
    doc = Window.partitionBy("doc_id", "body")
    placed = (lines.repartition("doc_id", "body").dropDuplicates(["doc_id", "body", "line"])
              .withColumn("end", F.sum("words").over(doc.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("start", F.col("end") - F.col("words")))
    near = doc.orderBy("start")
    around = (placed.withColumn("shingle", F.xxhash64(F.collect_list("hash").over(near.rangeBetween(0, SHINGLE - 1))))
              .withColumn("left", F.max("end").over(doc) - F.col("start"))
              .withColumn("shingle", F.when(F.col("left") >= SHINGLE, F.col("shingle")))
              .withColumn("least", F.min(F.struct("shingle", "line")).over(near.rangeBetween(0, PASSAGE - SHINGLE - 1)))
              .withColumn("after", F.collect_list("hash").over(near.rangeBetween(0, PASSAGE)))
              .withColumn("before", F.reverse(F.collect_list("hash").over(near.rangeBetween(-PASSAGE, -1)))))
    # A line is a fingerprint when a window that begins at it or shortly before chose it.
    chosen = F.collect_set("least.line").over(near.rangeBetween(-(PASSAGE - SHINGLE - 1), 0))
    return (around.withColumn("chosen", chosen)
            .filter(F.col("shingle").isNotNull() & F.array_contains("chosen", F.col("line")))
            .select("doc_id", "body", "line", "shingle", "before", "after"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, body, runs): ranges (first, end) of lines that repeat an earlier passage.

    Documents are ordered by doc_id, lines by place; a passage may repeat one of
    its own document.  Ranges of a document don't overlap.
    """
    marks = fingerprints(docs)
    place = F.struct("doc_id", "body", "line")
    first = (marks.groupBy("shingle").agg(F.min_by(F.struct(place.alias("place"), "before", "after"), place)
                                          .alias("first"), F.count("*").alias("n")).filter("n > 1"))
    later = (marks.join(first, "shingle").filter(place != F.col("first.place"))
             .select("doc_id", "body", (F.col("line") - _same(F.col("before"), F.col("first.before"))).alias("start"),
                     (F.col("line") + _same(F.col("after"), F.col("first.after"))).alias("end")))
    order = Window.partitionBy("doc_id", "body").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= reach, 0).otherwise(1)
    return (later.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
            .groupBy("doc_id", "body", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id", "body").agg(F.collect_list(F.struct("start", "end")).alias("runs")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``, and ``removed_lines`` (long).

    The first copy of a passage stays.  Lines repeated on their own stay too,
    unless they have the length of a passage.  NULL texts stay NULL.
    """
    own = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("body"))
    runs = repeated_runs(docs).select(F.col("doc_id").alias("_id"), F.col("body").alias("_body"), "runs")
    inside = lambda i: F.exists("runs", lambda r: (r["start"] <= i) & (i < r["end"]))
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda _, i: ~inside(i)), "\n")
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda a, r: a + r["end"] - r["start"])
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return (own.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("body") == F.col("_body")), "left")
            .select(*columns, F.coalesce(removed, F.lit(0)).cast("long").alias("removed_lines")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a table folder without the passages that earlier ones have."""
    return drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
