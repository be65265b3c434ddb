"""Spark session settings used by the jobs.

The jobs run on any session; ``build_session`` is a convenience for local runs
and tests.  Settings that matter at scale:

* adaptive execution with partition coalescing and skew-join splitting, so hot
  keys (one popular course, one busy database account) are split at run time;
* the session time zone pinned to UTC, so timestamp text is stable;
* ``spark.checkpoint.dir`` names the shared folder that iterative jobs use to
  cut lineage.  It is read from the session, never invented by the library.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove a round's checkpoint files once the next round no longer needs them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "academica",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``checkpoint_dir`` is the folder, shared by all executors, for iterative
    jobs and streams.  A session that is already running takes it over too.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, ready for ``DataFrame.checkpoint()``.

    It is the folder in the setting ``spark.checkpoint.dir``, else the one given to
    the SparkContext.  A session that names none gets an error: a folder made up
    here would be local to one machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise ValueError("no checkpoint folder: set spark.checkpoint.dir (or pass checkpoint_dir "
                         "to build_session) to a folder that all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path
