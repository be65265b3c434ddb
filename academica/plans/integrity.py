"""Table integrity: required values, primary keys, foreign keys and byte lengths.

Each check runs over every record table it covers and returns violation rows;
``integrity_report`` counts them per table and check, zero counts included.
``load_tables`` lands the record tables under their declared schemas and
quarantines the rows that break a rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from academica.operators.ids import run_id as make_run_id
from academica.operators.quality import (check_foreign_key, check_length, check_not_null,
                                         fail_if_any)
from academica.sources.schemas import BYTE_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, SCHEMAS
from academica.sources.store import REPLACE, TableStore
from academica.sources.tables import Tables


#: Rows whose keys one task compares.
TASK_ROWS = 1 << 20


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_counts(t: Tables) -> dict[str, int]:
    """The number of rows of every record table; no column is read for it."""
    return dict(_union([getattr(t, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
                        for name in PRIMARY_KEYS]).collect())


def _faults(df: DataFrame, name: str) -> list[tuple[str, str, Column]]:
    """(check, column, condition) for each required value and byte limit of table ``name``."""
    types = dict(df.dtypes)
    missing = [("not_null", c, F.col(c).isNull() | (F.length(c) == 0) if types[c] == "string" else F.col(c).isNull())
               for c in REQUIRED.get(name, [])]
    return missing + [("length", c, F.coalesce(F.octet_length(c) > limit, F.lit(False)))
                      for c, limit in BYTE_LIMITS.get(name, {}).items()]


def _suspects(t: Tables, name: str) -> DataFrame:
    """Distinct rows of ``name`` that miss a required value or break a byte limit.

    Only these rows are shuffled; the rest of the table is scanned.
    """
    df = getattr(t, name)
    return df.filter(reduce(lambda a, b: a | b, [bad for _, _, bad in _faults(df, name)])).dropDuplicates()


def _value_violations(t: Tables) -> DataFrame:
    """(table_name, check_name) for each missing value and over-long text: one scan of each table."""
    parts = []
    for name in REQUIRED:
        rows = _suspects(t, name)
        checks = F.array_compact(F.array(*[F.when(bad, F.lit(check)) for check, _, bad in _faults(rows, name)]))
        parts.append(rows.select(F.lit(name).alias("table_name"), F.explode(checks).alias("check_name")))
    return _union(parts)


def not_null_violations(t: Tables) -> DataFrame:
    """Missing required values in every record table."""
    return _union([check_not_null(_suspects(t, name), name, cols)
                   for name, cols in REQUIRED.items()])


def primary_key_violations(t: Tables) -> DataFrame:
    """Key values held by several rows, or NULL, in every record table.

    The (table, key) pairs of all tables are counted in one aggregation, so the
    tables share a single shuffle instead of one each.  Nearly all keys are distinct,
    so a task's memory grows with its rows: more rows are dealt to more tasks.
    """
    tasks = 1 + sum(_row_counts(t).values()) // TASK_ROWS
    keys = _union([getattr(t, name).select(F.lit(name).alias("table_name"),
                                           F.col(key).cast("bigint").alias("key_value"))
                   for name, key in PRIMARY_KEYS.items()])
    return (keys.repartition(tasks, "table_name", "key_value")
            .groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("rows"))
            .filter((F.col("rows") > 1) | F.col("key_value").isNull()))


def foreign_key_violations(t: Tables) -> DataFrame:
    """Dangling references between the record tables.

    A parent table too large for one task is dealt, with its child, to as many tasks as
    their rows need; smaller ones are left to Spark, which may broadcast them.
    """
    rows, parts = _row_counts(t), []
    for child, col, parent, key in FOREIGN_KEYS:
        refs, keys = getattr(t, child), getattr(t, parent)
        if rows[parent] > TASK_ROWS:
            tasks = 1 + (rows[child] + rows[parent]) // TASK_ROWS
            refs, keys = refs.filter(F.col(col).isNotNull()).repartition(tasks, col), keys.repartition(tasks, key)
        parts.append(check_foreign_key(refs, child, col, keys, key))
    return _union(parts)


def length_violations(t: Tables) -> DataFrame:
    """Text values over their byte limit in every record table."""
    return _union([check_length(_suspects(t, name), name, limits)
                   for name, limits in BYTE_LIMITS.items()])


def check_not_null_query(spark: SparkSession, root: str) -> DataFrame:
    """Missing required values in the record tables of ``root``."""
    return not_null_violations(Tables(spark, root))


def check_primary_key_query(spark: SparkSession, root: str) -> DataFrame:
    """NULL or shared primary keys in the record tables of ``root``."""
    return primary_key_violations(Tables(spark, root))


def check_foreign_key_query(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references in the record tables of ``root``."""
    return foreign_key_violations(Tables(spark, root))


def check_length_query(spark: SparkSession, root: str) -> DataFrame:
    """Over-long text values in the record tables of ``root``."""
    return length_violations(Tables(spark, root))


# Which tables each check covers: the table lists come from the schema metadata.
COVERAGE: list[tuple[str, str]] = sorted(
    [(name, "not_null") for name in REQUIRED]
    + [(name, "primary_key") for name in PRIMARY_KEYS]
    + [(name, "foreign_key") for name in {child for child, *_ in FOREIGN_KEYS}]
    + [(name, "length") for name in BYTE_LIMITS])


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, check_name, violations) for every table each check covers."""
    t = Tables(spark, root)
    counted = _union([
        _value_violations(t),
        primary_key_violations(t).select("table_name", F.lit("primary_key").alias("check_name")),
        foreign_key_violations(t).select(F.col("child_table").alias("table_name"),
                                         F.lit("foreign_key").alias("check_name")),
    ]).groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("violations"))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("check_name", T.StringType())])
    # The coverage list has a fixed size (tables x checks), so it is broadcast.
    coverage = spark.createDataFrame(COVERAGE, schema)
    return (F.broadcast(coverage).join(counted, ["table_name", "check_name"], "left")
            .select("table_name", "check_name",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def row_reasons(df: DataFrame, name: str) -> DataFrame:
    """The table with ``reasons``: the rules the row breaks (empty when loadable)."""
    key = PRIMARY_KEYS[name]
    reasons = [F.when(bad, F.lit(f"{check.upper()}:{c}")) for check, c, bad in _faults(df, name)]
    # Keys held by several distinct rows: a partial aggregation on the key, then
    # a join of the (few) shared keys back to the rows.
    shared = (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("_holders")).filter(F.col("_holders") > 1)
              .select(key, F.lit(True).alias("_shared")))
    reasons.append(F.when(F.col("_shared"), F.lit("PRIMARY_KEY")))
    return (df.join(shared, key, "left")
            .withColumn("reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull()))
            .drop("_shared"))


def _flagged(t: Tables) -> dict[str, DataFrame]:
    """Distinct rows of every record table with their ``reasons``."""
    return {name: row_reasons(getattr(t, name).dropDuplicates(), name) for name in PRIMARY_KEYS}


def load_tables(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """{table: (loadable rows, quarantined rows with ``reasons``)} for every record table.

    Exact repeated rows are kept once; rows sharing a key with another distinct
    row are all quarantined, since none of them can be trusted over the others.
    """
    return {name: (rows.filter(F.size("reasons") == 0).drop("reasons"), rows.filter(F.size("reasons") > 0))
            for name, rows in _flagged(Tables(spark, root)).items()}


def load_academic_tables(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, loaded_rows, quarantined_rows) for a landing of every record table."""
    return _union([rows.agg(F.count_if(F.size("reasons") == 0).alias("loaded_rows"),
                            F.count_if(F.size("reasons") > 0).alias("quarantined_rows"))
                   .select(F.lit(name).alias("table_name"), "loaded_rows", "quarantined_rows")
                   for name, rows in _flagged(Tables(spark, root)).items()])


def write_landing(spark: SparkSession, root: str, store_root: str,
                  run_name: str) -> bool:
    """Write every loadable table and its quarantine in one committed run."""
    outputs = {}
    for name, (good, bad) in load_tables(spark, root).items():
        outputs[name] = (REPLACE, good)
        outputs[f"{name}_quarantine"] = (REPLACE, bad)
    return TableStore(spark, store_root).run(make_run_id("load", run_name), outputs)


def write_checked(spark: SparkSession, root: str, store_root: str,
                  run_name: str) -> bool:
    """Write every record table only when no integrity check finds a violation.

    Raises ``IntegrityError`` (and writes nothing) on the first check that
    returns rows; each check is one action that stops at its first row.
    """
    t = Tables(spark, root)
    for what, rows in (("not_null", not_null_violations(t)),
                       ("primary_key", primary_key_violations(t)),
                       ("foreign_key", foreign_key_violations(t)),
                       ("length", length_violations(t))):
        fail_if_any(rows, what)
    outputs = {name: (REPLACE, getattr(t, name)) for name in PRIMARY_KEYS}
    return TableStore(spark, store_root).run(make_run_id("checked", run_name), outputs)


# ---------------------------------------------------------------- reference SQL
# Each statement states a job's result over the raw tables, for comparison in tests.

def _not_null_sql() -> str:
    parts = []
    for name, cols in REQUIRED.items():
        for c in cols:
            blank = f" OR CAST({c} AS VARCHAR) = ''" if c not in ("id",) else ""
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"id AS row_id FROM (SELECT DISTINCT * FROM {name}) "
                         f"WHERE {c} IS NULL{blank}")
    return "\nUNION ALL\n".join(parts)


def _primary_key_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, {key} AS key_value, count(*)::BIGINT AS rows "
        f"FROM {name} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
        for name, key in PRIMARY_KEYS.items())


def _foreign_key_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{child}' AS child_table, '{col}' AS child_column, c.id AS child_id, "
        f"c.{col} AS missing_value FROM (SELECT DISTINCT * FROM {child}) c "
        f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent})"
        for child, col, parent, key in FOREIGN_KEYS)


def _length_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, id AS row_id, "
        f"octet_length(encode({c}))::INTEGER AS byte_length FROM (SELECT DISTINCT * FROM {name}) "
        f"WHERE octet_length(encode({c})) > {limit}"
        for name, limits in BYTE_LIMITS.items() for c, limit in limits.items())


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()
CHECK_LENGTH_SQL = _length_sql()

def _landing_sql() -> str:
    parts = []
    for name, key in PRIMARY_KEYS.items():
        types = {f.name: f.dataType.simpleString() for f in SCHEMAS[name].fields}
        bad = [f"{c} IS NULL" for c in REQUIRED[name]]
        bad += [f"{c} = ''" for c in REQUIRED[name] if types[c] == "string"]
        bad += [f"coalesce(octet_length(encode({c})) > {n}, false)"
                for c, n in BYTE_LIMITS.get(name, {}).items()]
        bad.append(f"{key} IN (SELECT {key} FROM d WHERE {key} IS NOT NULL "
                   f"GROUP BY {key} HAVING count(*) > 1)")
        flagged = " OR ".join(bad)
        parts.append(
            f"(WITH d AS (SELECT DISTINCT * FROM {name}) "
            f"SELECT '{name}' AS table_name, count_if(NOT ({flagged}))::BIGINT AS loaded_rows, "
            f"count_if({flagged})::BIGINT AS quarantined_rows FROM d)")
    return "\nUNION ALL\n".join(parts)


LOAD_ACADEMIC_TABLES_SQL = _landing_sql()

INTEGRITY_REPORT_SQL = (
    "WITH coverage(table_name, check_name) AS (VALUES "
    + ", ".join(f"('{t}', '{c}')" for t, c in COVERAGE) + "),\n"
    f"nn AS ({CHECK_NOT_NULL_SQL}),\npk AS ({CHECK_PRIMARY_KEY_SQL}),\n"
    f"fk AS ({CHECK_FOREIGN_KEY_SQL}),\nln AS ({CHECK_LENGTH_SQL}),\n"
    "counted AS (\n"
    "  SELECT table_name, 'not_null' AS check_name FROM nn\n"
    "  UNION ALL SELECT table_name, 'primary_key' FROM pk\n"
    "  UNION ALL SELECT child_table, 'foreign_key' FROM fk\n"
    "  UNION ALL SELECT table_name, 'length' FROM ln)\n"
    "SELECT v.table_name, v.check_name, count(c.table_name)::BIGINT AS violations\n"
    "FROM coverage v LEFT JOIN counted c USING (table_name, check_name) GROUP BY ALL")
