"""Run-committed table folders.

Plain Parquet has no transactions, yet several jobs must change more than one
table "together or not at all" and must not repeat their effect when retried.
The store gives each run its own sub-folder per table and makes the run visible
only when a small commit record lands after every data folder is written:

    <root>/<table>/run=<run_id>/part-*.parquet     data staged by the run
    <root>/_commits/run=<run_id>/part-*.parquet    one row for each output of the run

* A crash before the commit record leaves staged folders that readers ignore;
  the retry overwrites them.
* A retry of a committed run does nothing (``is_committed``).
* A table reads as its latest ``replace`` run (or a base table) and all ``append``
  runs after it.  A table keeps one schema: ``run`` refuses rows with another.
* ``compact`` rewrites an append table's committed state into one run of kind
  ``compacted``; readers start from the latest compacted run and add only the
  runs committed after it, so the number of folders read stays bounded.
* A table can be kept in buckets of its key (``Buckets``).  A run then replaces the
  buckets that its changes touch, and the others' files stay in place.
* The steps of a run (``begin``) read what earlier steps have staged; readers see all or none.
* ``DROPPED`` ends a table; a later run may start it anew under the same name.

One writer per store is assumed; readers may run concurrently.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from academica.functions.text import wall_clock

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("buckets", T.ArrayType(T.IntegerType())),
])

APPEND, REPLACE, COMPACTED, DROPPED, BUCKETED = "append", "replace", "compacted", "dropped", "bucketed"


class Commit(NamedTuple):
    """One output of a run: what it did to a table, and where its rows are."""

    run: str
    table: str
    kind: str
    seq: int
    step: int = 0
    buckets: list[int] | None = None

    @property
    def folder(self) -> str:
        """A run that writes to a table again does so in a folder of its own."""
        return f"{self.run}.{self.step}" if self.step else self.run


class Buckets(NamedTuple):
    """Kind of a run's output that replaces buckets of a table kept by ``key``.

    ``touched`` lists the buckets replaced, None all of them.  The rows given must be
    all rows of these buckets.
    """

    key: str
    touched: list[int] | None = None


class TableStore:
    """A folder of tables whose changes become visible one committed run at a time.

    ``buckets`` is how many buckets a table gets that is first kept in buckets; choose it so
    that a bucket of the largest table suits one task.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def folder(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def _commits(self) -> DataFrame | None:
        try:
            schema = T.StructType(COMMIT_SCHEMA.fields + [T.StructField("run", T.StringType())])
            return self.spark.read.schema(schema).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def committed_runs(self) -> list[Commit]:
        """Every output of every committed run."""
        commits = self._commits()
        if commits is None:
            return []
        return [Commit(r.run, r.table_name, r.kind, r.seq, r.step or 0, r.buckets)
                for r in commits.select("run", "table_name", "kind", "seq", "step", "buckets").collect()]

    def is_committed(self, run_id: str) -> bool:
        return any(c.run == run_id for c in self.committed_runs())

    def holds(self, table: str, snapshot: list[Commit] | None = None) -> bool:
        """Whether ``table`` is stored and not dropped."""
        listing = self.committed_runs() if snapshot is None else snapshot
        return bool(_since_drop(listing, table))

    def _check_output(self, latest: Commit, kind: str | Buckets, df: DataFrame) -> None:
        """Raise ``ValueError`` unless ``df`` fits the table that ``latest`` wrote to."""
        if latest.kind == BUCKETED and kind == APPEND:
            raise ValueError(f"{latest.table} is kept in buckets, which can only be replaced")
        try:
            stored = sorted(c for c in self.spark.read.parquet(self.folder(latest.table, latest.folder)).dtypes
                            if latest.kind != BUCKETED or c[0] != "bucket")
        except AnalysisException:                  # the run left no row in its buckets
            return
        if stored != sorted(df.dtypes):
            raise ValueError(f"{latest.table} is stored with {stored}, not {sorted(df.dtypes)}")

    def stage(self, run_id: str, table: str, df: DataFrame, bucket: Column | None = None) -> None:
        """Write ``df`` as this run's data for ``table``, by ``bucket`` if given; a retry overwrites it."""
        if bucket is None:
            df.write.mode("overwrite").parquet(self.folder(table, run_id))
        else:
            (df.withColumn("bucket", bucket).repartition("bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(self.folder(table, run_id)))

    def commit(self, outputs: list[Commit], when: dt.datetime | None = None) -> None:
        """Publish the staged folders of one run."""
        when = when or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(c.table, c.kind, c.seq, when, c.step, c.buckets) for c in outputs]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/_commits/run={outputs[0].run}"))

    def read(self, table: str, schema: T.StructType, base: DataFrame | None = None,
             snapshot: list[Commit] | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Committed state of ``table``.

        The latest run that replaced or compacted the table, else ``base`` (if
        given), plus every run that appended to it since.  Of a table kept in
        buckets, each comes from the last run that replaced it; ``buckets`` may name
        the only ones to read.  Pass the same ``snapshot`` (from ``committed_runs``)
        to read several tables as of one moment.
        """
        listing = self.committed_runs() if snapshot is None else snapshot
        runs = _since_drop(listing, table)
        if not runs:
            if base is None or any(c.table == table for c in listing):
                return self.spark.createDataFrame([], schema)
            return base
        if runs[-1].kind == BUCKETED:
            return self._read_buckets(table, schema, runs, buckets)
        reader = self.spark.read.schema(schema)
        start = max((i for i, c in enumerate(runs) if c.kind != APPEND), default=None)
        if start is not None:
            runs, base = runs[start:], None        # this run holds the whole table as it was then
        data = reader.parquet(*[self.folder(table, c.folder) for c in runs])
        return data if base is None else base.unionByName(data)

    def _read_buckets(self, table: str, schema: T.StructType, runs: list[Commit],
                      buckets: Iterable[int] | None) -> DataFrame:
        latest = {b: c.folder for c in runs for b in c.buckets or ()}
        wanted: dict[str, list[int]] = {}
        for b in latest if buckets is None else set(buckets) & set(latest):
            wanted.setdefault(latest[b], []).append(b)
        if not wanted:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType(schema.fields + [T.StructField("run", T.StringType()),
                                               T.StructField("bucket", T.IntegerType())])
        current = F.lit(False)
        for run, numbers in wanted.items():
            current = current | (F.col("run") == run) & F.col("bucket").isin(numbers)
        # Both columns are folder names, so other buckets' files are never opened.
        return (self.spark.read.schema(stored).option("basePath", f"{self.root}/{table}")
                .parquet(*[self.folder(table, run) for run in wanted])
                .filter(current).select(*schema.fieldNames()))

    def begin(self, run_id: str) -> Run | None:
        """A run of several steps, or None when ``run_id`` was committed before."""
        snapshot = self.committed_runs()
        return None if any(c.run == run_id for c in snapshot) else Run(self, run_id, snapshot)

    def begin_next(self, name: str) -> Run:
        """A run named after its place in the store's history, for jobs that know repeated input by its rows."""
        snapshot = self.committed_runs()
        return Run(self, f"{name}-{1 + max((c.seq for c in snapshot), default=0)}", snapshot)

    def run(self, run_id: str, outputs: dict[str, tuple[str | Buckets, DataFrame | None]],
            when: dt.datetime | None = None) -> bool:
        """Stage every output, then commit them together.

        ``outputs`` maps table name to (kind, DataFrame); a dropped table has no
        DataFrame.  Returns False, doing nothing, when ``run_id`` was committed before.
        """
        run = self.begin(run_id)
        if run is None:
            return False
        for table, (kind, df) in outputs.items():
            run.check(table, kind, df)
        for table, (kind, df) in outputs.items():
            run.put(table, kind, df)
        run.commit(when)
        return True

    def compact(self, table: str, schema: T.StructType, run_id: str,
                base: DataFrame | None = None) -> bool:
        """Rewrite the committed state of append table ``table`` as one run.

        Nothing is removed: earlier folders stay in place and are simply no
        longer read.  Returns False when ``run_id`` was committed before.
        """
        run = self.begin(run_id)
        if run is None:
            return False
        run.put(table, COMPACTED, run.read(table, schema, base))
        run.commit()
        return True

    def change(self, run_id: str, table: str, schema: T.StructType, key: str, changes: DataFrame,
               apply: Callable[[DataFrame, DataFrame], DataFrame], base: DataFrame | None = None) -> bool:
        """Rewrite the buckets of ``table`` that ``changes`` (rows with ``key``) touch, and no others.

        Returns False when ``run_id`` was committed before.  See ``Run.change``.
        """
        run = self.begin(run_id)
        if run is None:
            return False
        run.change(table, schema, key, changes, apply, base)
        run.commit()
        return True


class Run:
    """Changes to several tables that become visible together.

    ``read`` sees what the run has put so far, so steps can build on each other.
    """

    def __init__(self, store: TableStore, run_id: str, snapshot: list[Commit]):
        self.store, self.run_id, self.snapshot = store, run_id, snapshot
        self.seq = 1 + max((c.seq for c in snapshot), default=0)
        self.outputs: list[Commit] = []

    @property
    def state(self) -> list[Commit]:
        return self.snapshot + self.outputs

    def holds(self, table: str) -> bool:
        return self.store.holds(table, self.state)

    def read(self, table: str, schema: T.StructType, base: DataFrame | None = None,
             buckets: Iterable[int] | None = None) -> DataFrame:
        """``table`` as the run has left it so far."""
        return self.store.read(table, schema, base, self.state, buckets)

    def _bucket_count(self, table: str) -> int:
        """Number of buckets of ``table``, 0 if it isn't kept in any: the first such output writes all."""
        count = 0
        for output in _since_drop(self.state, table):
            count = 0 if output.kind != BUCKETED else count or len(output.buckets)
        return count

    def touched(self, table: str, rows: DataFrame, key: str) -> list[int] | None:
        """The buckets of ``table`` that hold the ``key`` values of ``rows``; None if it isn't kept in buckets yet."""
        count = self._bucket_count(table)
        return sorted(r[0] for r in rows.select(_bucket(key, count)).distinct().collect()) if count else None

    def check(self, table: str, kind: str | Buckets, df: DataFrame | None) -> None:
        """Raise ``ValueError`` unless ``df`` fits the stored table."""
        stored = _since_drop(self.state, table)
        if stored and df is not None:
            self.store._check_output(stored[-1], kind, df)

    def put(self, table: str, kind: str | Buckets, df: DataFrame | None = None) -> None:
        """Stage ``df`` for ``table``; no DataFrame is needed to drop it."""
        self.check(table, kind, df)
        bucket = touched = None
        if isinstance(kind, Buckets):
            count = self._bucket_count(table)
            bucket, touched = _bucket(kind.key, count or self.store.buckets), kind.touched
            if touched is None:
                touched = list(range(count or self.store.buckets))
            elif not count:
                raise ValueError(f"{table} isn't kept in buckets yet: its first output must hold all rows")
            kind = BUCKETED
        output = Commit(self.run_id, table, kind, self.seq, sum(c.table == table for c in self.outputs), touched)
        if df is not None:
            self.store.stage(output.folder, table, df, bucket)
        self.outputs.append(output)

    def change(self, table: str, schema: T.StructType, key: str, changes: DataFrame,
               apply: Callable[[DataFrame, DataFrame], DataFrame], base: DataFrame | None = None) -> None:
        """Rewrite the buckets of ``table`` that ``changes`` touch.

        ``apply(rows, changes)`` returns the rows as they are afterwards (see
        ``operators.keyed``).  The first change of a table that is not in buckets yet
        deals all its rows (``base``, if it isn't stored).
        """
        touched = self.touched(table, changes, key)
        rows = self.read(table, schema, base, touched)
        self.put(table, Buckets(key, touched), apply(rows, changes))

    def add_new(self, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Append the rows whose ``keys`` (never NULL) the table lacks, and return them.

        Only stored rows within the range of the first key are read.  Feeds arrive
        roughly in its order, so Parquet statistics spare most files.
        """
        low, high = (wall_clock(v) if isinstance(v, dt.datetime) else F.lit(v)
                     for v in rows.agg(F.min(keys[0]), F.max(keys[0])).first())
        stored = self.read(table, rows.schema).filter(F.col(keys[0]).between(low, high))
        self.put(table, APPEND, rows.dropDuplicates(keys).join(stored.select(*keys), keys, "left_anti"))
        added = self.outputs[-1]
        return self.store.spark.read.schema(rows.schema).parquet(self.store.folder(table, added.folder))

    def commit(self, when: dt.datetime | None = None) -> None:
        """Make everything that was put visible."""
        self.store.commit(self.outputs, when)

    def tidy(self, table: str, schema: T.StructType, most: int = 50) -> None:
        """Put an append table as one folder if it is read from more than ``most``."""
        runs = _since_drop(self.state, table)
        if sum(c.kind == APPEND for c in runs[-most:]) == most:
            self.put(table, COMPACTED, self.read(table, schema))


def _bucket(key: str, count: int) -> Column:
    """The bucket that holds a key's row."""
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def _since_drop(listing: list[Commit], table: str) -> list[Commit]:
    """The outputs that make up ``table``, oldest first: those after it was last dropped."""
    runs = sorted((c for c in listing if c.table == table), key=lambda c: (c.seq, c.step))
    dropped = max((i for i, c in enumerate(runs) if c.kind == DROPPED), default=-1)
    return runs[dropped + 1:]
