"""Structured Streaming forms of the change-driven jobs.

Each ``start_*`` function returns a running ``StreamingQuery`` over a folder of
arriving Parquet files; each ``*_stream`` function runs one to completion over
a given table (``availableNow``) and returns what it wrote, for checking.

Exactly-once output comes from Spark's own machinery: the file source logs the
files of each micro-batch before processing, de-duplication keys live in the
checkpointed state store, and sinks are either the transactional Parquet file
sink or ``foreachBatch`` writers that overwrite one folder per batch id, so a
replayed batch replaces its own output instead of adding to it.

De-duplication state holds one key per change or session row ever seen and is
never expired, because late rows may arrive days after their peers and must
not be dropped.  On a cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that state lives on local disk rather than the executor heap.
"""
