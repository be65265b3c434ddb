"""From raw documents to packed training sequences.

Language identification, exact and near deduplication, benchmark decontamination
and packing, in this order.  Each stage gets what the stage before it kept; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.decontamination import drop_leaks
from academica.llm.exact_dedup import drop_copies
from academica.llm.language import keep_identified
from academica.llm.packing import pack
from academica.llm.simhash import drop_near_copies
from academica.llm.tables import read
from academica.session import checkpoint_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter."""
    return keep_identified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 3-word shingles, 3 differing bits."""
    return drop_near_copies(docs, words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' ids in sequences of 2048."""
    return pack(docs)


STAGES = [("language identification", identify_language), ("exact deduplication", exact_dedup),
          ("near deduplication", near_dedup), ("decontamination", decontaminate),
          ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{spark.range(1).select(F.expr('uuid()')).first()[0]}"
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
