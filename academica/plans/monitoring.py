"""Monitoring queries over exported database sessions, grants and accounts.

Session exports hold one row per session and snapshot; a snapshot is one
(inst_id, snapshot_ts), and session ids recur across snapshots, so every match
between sessions stays inside its snapshot.  Wait chains and deadlocks are
followed with ``follow_chains`` grouped by snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academica.operators.chains import cycle_members, follow_chains
from academica.sources.tables import Tables

SNAPSHOT = ["snapshot_ts", "inst_id"]
SESSION_COLUMNS = ["snapshot_ts", "inst_id", "sid", "serial", "status", "username",
                   "blocking_session"]


def distinct_sessions(session_snapshot: DataFrame) -> DataFrame:
    """One row per (snapshot, sid); repeated exports of a row are exact copies."""
    return session_snapshot.dropDuplicates()


def waiting(session_snapshot: DataFrame) -> DataFrame:
    """Sessions waiting on another session, with the blocker's sid, all columns as stored."""
    return distinct_sessions(session_snapshot.filter(F.col("blocking_session").isNotNull())
                             ).select(*SESSION_COLUMNS)


def blocked_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions waiting on another session, per snapshot."""
    return waiting(Tables(spark, root).session_snapshot)


def waiting_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Id, serial, status and user of sessions in the waiting set of their own snapshot."""
    return waiting(Tables(spark, root).session_snapshot).select(
        "snapshot_ts", "inst_id", "sid", "serial", "status", "username")


def blockers(session_snapshot: DataFrame) -> DataFrame:
    """Per snapshot and blocker sid: how many sessions wait on it, and its own row if present."""
    sessions = distinct_sessions(session_snapshot)
    counts = (sessions.filter(F.col("blocking_session").isNotNull())
              .groupBy(*SNAPSHOT, F.col("blocking_session").alias("sid"))
              .agg(F.count(F.lit(1)).alias("waiters")))
    rows = sessions.select(*SNAPSHOT, "sid", "serial", "status", "username",
                           F.lit(True).alias("present"))
    return (counts.join(rows, [*SNAPSHOT, "sid"], "left")
            .select("snapshot_ts", "inst_id", "sid", "serial", "status", "username",
                    F.coalesce("present", F.lit(False)).alias("present"), "waiters"))


def blocker_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions others wait on, with their number of waiters, per snapshot."""
    return blockers(Tables(spark, root).session_snapshot)


def _wait_edges(sessions: DataFrame) -> DataFrame:
    return (sessions.filter(F.col("blocking_session").isNotNull())
            .select(*SNAPSHOT, "sid", "blocking_session"))


def wait_roots(session_snapshot: DataFrame) -> DataFrame:
    """(snapshot, sid, root_sid, hops, in_cycle) for every waiting session.

    The head of a chain is the first session that waits on nobody or has no row
    in the snapshot.  A chain that runs into a cycle has no head.
    """
    paths = follow_chains(_wait_edges(distinct_sessions(session_snapshot)), "sid", "blocking_session", SNAPSHOT)
    ends = ~F.col("open")
    return paths.select("snapshot_ts", "inst_id", F.col("node").alias("sid"),
                        F.when(ends, F.col("at")).alias("root_sid"),
                        F.when(ends, F.col("steps")).cast("int").alias("hops"),
                        F.col("open").alias("in_cycle"))


def root_blockers(spark: SparkSession, root: str) -> DataFrame:
    """The head of each waiting session's chain of waits, or a cycle flag."""
    return wait_roots(Tables(spark, root).session_snapshot)


def deadlocks(session_snapshot: DataFrame) -> DataFrame:
    """(snapshot, sid, cycle_size, cycle_min_sid) for sessions on a cycle of waits.

    Every session on a cycle waits, so it has a row in the snapshot.
    """
    edges = _wait_edges(distinct_sessions(session_snapshot))
    cycles = cycle_members(edges, "sid", "blocking_session", SNAPSHOT)
    return cycles.select("snapshot_ts", "inst_id", F.col("node").alias("sid"),
                         F.col("cycle_size").cast("int"),
                         F.col("cycle_min").alias("cycle_min_sid"))


def deadlock_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Sessions on a cycle of waits within their snapshot."""
    return deadlocks(Tables(spark, root).session_snapshot)


# ---------------------------------------------------------------- grants and accounts

def grants_of(privilege_grant: DataFrame, grantee: str) -> DataFrame:
    """Distinct direct grants of ``grantee`` (exact match; roles are not expanded)."""
    return (privilege_grant.filter(F.col("grantee") == F.lit(grantee))
            .select("grantee", "privilege", "admin_option").dropDuplicates())


def privileges_of(spark: SparkSession, root: str, grantee: str = "APP_BATCH") -> DataFrame:
    """Direct system privileges of one grantee (roles are not expanded)."""
    return grants_of(Tables(spark, root).privilege_grant, grantee)


def has_privilege(spark: SparkSession, root: str, grantee: str = "APP_BATCH",
                  privilege: str = "CREATE SESSION") -> DataFrame:
    """The grant rows showing ``grantee`` holds ``privilege`` directly; none when not."""
    return grants_of(Tables(spark, root).privilege_grant, grantee).filter(
        F.col("privilege") == F.lit(privilege))


def account_status(spark: SparkSession, root: str, username: str = "APP_BATCH") -> DataFrame:
    """(username, account_status) of the account named exactly ``username``, if any."""
    return (Tables(spark, root).db_account.filter(F.col("username") == F.lit(username))
            .select("username", "account_status"))


def privilege_report(spark: SparkSession, root: str) -> DataFrame:
    """(grantee, privileges, admin_privileges, account_status), lists in code-point order."""
    t = Tables(spark, root)
    grants = t.privilege_grant.select("grantee", "privilege", "admin_option").dropDuplicates()
    per = (grants.groupBy("grantee")
           .agg(F.array_sort(F.collect_set("privilege")).alias("privileges"),
                F.array_sort(F.collect_set(F.when(F.col("admin_option") == "YES",
                                                  F.col("privilege")))).alias("admin_privileges")))
    accounts = t.db_account.select(F.col("username").alias("grantee"), "account_status")
    return per.join(accounts, "grantee", "left").select(
        "grantee", "privileges", "admin_privileges", "account_status")


def _user_sessions(sessions: DataFrame) -> DataFrame:
    return (sessions.filter(F.col("username").isNotNull()).groupBy("username")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.min("snapshot_ts").alias("first_seen"),
                 F.max("snapshot_ts").alias("last_seen")))


def sessions_without_create_session(spark: SparkSession, root: str) -> DataFrame:
    """Users seen in sessions who hold no direct CREATE SESSION grant."""
    t = Tables(spark, root)
    holders = (t.privilege_grant.filter(F.col("privilege") == "CREATE SESSION")
               .select(F.col("grantee").alias("username")))
    sessions = distinct_sessions(t.session_snapshot).join(holders, "username", "left_anti")
    return _user_sessions(sessions).select("username", "sessions", "first_seen", "last_seen")


def locked_account_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of accounts whose status is anything but exactly 'OPEN'."""
    t = Tables(spark, root)
    closed = t.db_account.filter(F.col("account_status") != "OPEN").select(
        "username", "account_status")
    sessions = distinct_sessions(t.session_snapshot).join(closed.select("username"),
                                                          "username", "left_semi")
    return (_user_sessions(sessions).join(closed, "username")
            .select("username", "account_status", "sessions", "first_seen", "last_seen"))


def wait_periods(session_snapshot: DataFrame) -> DataFrame:
    """One row per period in which a session waited in snapshot after snapshot of its instance.

    (inst_id, sid, serial, started_at, ended_at, snapshots, blockers, ongoing).  A period
    goes on when the blocker changes, and ends with a snapshot in which the session is
    absent or doesn't wait; ``ongoing`` periods reach the instance's last snapshot.
    """
    taken = (session_snapshot.select("inst_id", "snapshot_ts").distinct()
             .withColumn("at", F.row_number().over(Window.partitionBy("inst_id").orderBy("snapshot_ts")))
             .withColumn("last", F.max("snapshot_ts").over(Window.partitionBy("inst_id"))))
    session = Window.partitionBy("inst_id", "sid", "serial").orderBy("snapshot_ts")
    # Within a run of successive snapshots, both numbers grow alike.
    return (waiting(session_snapshot).join(taken, ["inst_id", "snapshot_ts"])
            .withColumn("run", F.col("at") - F.row_number().over(session))
            .groupBy("inst_id", "sid", "serial", "run")
            .agg(F.min("snapshot_ts").alias("started_at"), F.max("snapshot_ts").alias("ended_at"),
                 F.count("*").alias("snapshots"), F.sort_array(F.collect_set("blocking_session")).alias("blockers"),
                 F.max(F.col("snapshot_ts") == F.col("last")).alias("ongoing")).drop("run"))


def wait_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long each session was stuck waiting, and on whom."""
    return wait_periods(Tables(spark, root).session_snapshot)


# ---------------------------------------------------------------- reference SQL
# Each statement states a job's result over the raw tables, for comparison in tests.

BLOCKED_SESSIONS_SQL = """
SELECT DISTINCT * FROM session_snapshot WHERE blocking_session IS NOT NULL"""

WAITING_SESSIONS_SQL = """
SELECT DISTINCT s.snapshot_ts, s.inst_id, s.sid, s.serial, s.status, s.username
FROM session_snapshot s
WHERE EXISTS (SELECT 1 FROM session_snapshot w
              WHERE w.blocking_session IS NOT NULL AND w.snapshot_ts = s.snapshot_ts
                AND w.inst_id = s.inst_id AND w.sid = s.sid)"""

BLOCKER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM session_snapshot),
w AS (SELECT snapshot_ts, inst_id, blocking_session AS sid, count(*)::BIGINT AS waiters
      FROM d WHERE blocking_session IS NOT NULL GROUP BY ALL)
SELECT w.snapshot_ts, w.inst_id, w.sid, d.serial, d.status, d.username,
       d.sid IS NOT NULL AS present, w.waiters
FROM w LEFT JOIN d ON d.snapshot_ts = w.snapshot_ts AND d.inst_id = w.inst_id AND d.sid = w.sid"""

ROOT_BLOCKERS_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM session_snapshot),
waits AS (SELECT snapshot_ts, inst_id, sid, blocking_session FROM d
          WHERE blocking_session IS NOT NULL),
walk AS (
  SELECT snapshot_ts, inst_id, sid, blocking_session AS cur, 1 AS hops FROM waits
  UNION ALL
  SELECT k.snapshot_ts, k.inst_id, k.sid, w.blocking_session, k.hops + 1
  FROM walk k JOIN waits w ON w.snapshot_ts = k.snapshot_ts AND w.inst_id = k.inst_id
                          AND w.sid = k.cur
  WHERE k.hops <= (SELECT count(*) FROM session_snapshot)),
heads AS (
  SELECT k.* FROM walk k
  WHERE NOT EXISTS (SELECT 1 FROM waits w WHERE w.snapshot_ts = k.snapshot_ts
                    AND w.inst_id = k.inst_id AND w.sid = k.cur))
SELECT w.snapshot_ts, w.inst_id, w.sid, h.cur AS root_sid, h.hops::INTEGER AS hops,
       h.cur IS NULL AS in_cycle
FROM waits w LEFT JOIN heads h ON h.snapshot_ts = w.snapshot_ts AND h.inst_id = w.inst_id
                              AND h.sid = w.sid"""

DEADLOCK_CYCLES_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM session_snapshot),
edges AS (
  SELECT a.snapshot_ts, a.inst_id, a.sid, a.blocking_session AS nxt FROM d a
  WHERE a.blocking_session IS NOT NULL AND EXISTS (
    SELECT 1 FROM d b WHERE b.snapshot_ts = a.snapshot_ts AND b.inst_id = a.inst_id
                        AND b.sid = a.blocking_session)),
walk AS (
  SELECT snapshot_ts, inst_id, sid, nxt AS cur, 1 AS steps, least(sid, nxt) AS low FROM edges
  UNION ALL
  SELECT k.snapshot_ts, k.inst_id, k.sid, e.nxt, k.steps + 1, least(k.low, e.nxt)
  FROM walk k JOIN edges e ON e.snapshot_ts = k.snapshot_ts AND e.inst_id = k.inst_id
                          AND e.sid = k.cur
  WHERE k.cur <> k.sid AND k.steps <= (SELECT count(*) FROM session_snapshot))
SELECT snapshot_ts, inst_id, sid, min(steps)::INTEGER AS cycle_size,
       arg_min(low, steps) AS cycle_min_sid
FROM walk WHERE cur = sid GROUP BY ALL"""

PRIVILEGES_OF_SQL = """
SELECT DISTINCT grantee, privilege, admin_option FROM privilege_grant
WHERE grantee = 'APP_BATCH'"""

HAS_PRIVILEGE_SQL = """
SELECT DISTINCT grantee, privilege, admin_option FROM privilege_grant
WHERE grantee = 'APP_BATCH' AND privilege = 'CREATE SESSION'"""

ACCOUNT_STATUS_SQL = """
SELECT username, account_status FROM db_account WHERE username = 'APP_BATCH'"""

PRIVILEGE_REPORT_SQL = """
WITH g AS (SELECT DISTINCT grantee, privilege, admin_option FROM privilege_grant),
p AS (
  SELECT grantee, list_sort(list(DISTINCT privilege)) AS privileges,
         coalesce(list_sort(list(DISTINCT privilege) FILTER (WHERE admin_option = 'YES')),
                  []::VARCHAR[]) AS admin_privileges
  FROM g GROUP BY grantee)
SELECT p.grantee, p.privileges, p.admin_privileges, a.account_status
FROM p LEFT JOIN db_account a ON a.username = p.grantee"""

SESSIONS_WITHOUT_CREATE_SESSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM session_snapshot WHERE username IS NOT NULL)
SELECT username, count(*)::BIGINT AS sessions, min(snapshot_ts) AS first_seen,
       max(snapshot_ts) AS last_seen
FROM d WHERE username NOT IN (
  SELECT grantee FROM privilege_grant WHERE privilege = 'CREATE SESSION')
GROUP BY username"""

LOCKED_ACCOUNT_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM session_snapshot)
SELECT a.username, a.account_status, count(*)::BIGINT AS sessions,
       min(d.snapshot_ts) AS first_seen, max(d.snapshot_ts) AS last_seen
FROM d JOIN db_account a ON a.username = d.username
WHERE a.account_status <> 'OPEN' GROUP BY ALL"""

WAIT_EPISODES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM session_snapshot),
taken AS (
  SELECT inst_id, snapshot_ts, row_number() OVER (PARTITION BY inst_id ORDER BY snapshot_ts) AS at,
         max(snapshot_ts) OVER (PARTITION BY inst_id) AS last
  FROM (SELECT DISTINCT inst_id, snapshot_ts FROM rows)),
runs AS (
  SELECT r.*, t.last, t.at - row_number() OVER (PARTITION BY r.inst_id, sid, serial ORDER BY r.snapshot_ts) AS run
  FROM rows r JOIN taken t USING (inst_id, snapshot_ts) WHERE blocking_session IS NOT NULL)
SELECT inst_id, sid, serial, min(snapshot_ts) AS started_at, max(snapshot_ts) AS ended_at,
       count(*) AS snapshots, list_sort(list(DISTINCT blocking_session)) AS blockers,
       bool_or(snapshot_ts = last) AS ongoing
FROM runs GROUP BY inst_id, sid, serial, run"""
