"""Session construction and the shared working folder.

Jobs that must materialise data (checkpoints, exports, stores, streaming
state) write under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``.  Only when that setting is unset
(a laptop or a test session) do we fall back to a folder under the SQL
warehouse directory, which is shared storage on a cluster as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ADAPTIVE_KEY = "spark.sql.adaptive.enabled"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "phrasescope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Session time zone UTC: every instant in the data is UTC and every
    formatted day or minute is a UTC day or minute.  AQE on: joins against
    per-run or per-key summaries turn into broadcasts at run time only when
    the measured size is below the broadcast threshold, and skewed shuffle
    partitions are split.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``; when unset, derives a folder under the
    warehouse directory and registers it as the checkpoint folder so that
    ``DataFrame.checkpoint()`` works.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_phrasescope_shared"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def released_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each query as soon as it ends, instead of when they are collected."""
    return setting(spark, SHUFFLE_CLEANUP_KEY, "true")


def adaptive_plans(spark: SparkSession) -> AbstractContextManager[None]:
    """Plan the work on a micro-batch adaptively.

    Spark turns that off in the session of a stream with state. Without it, ``rebalance`` hints do nothing, and every
    task of a partitioned write leaves a file in nearly every folder."""
    return setting(spark, ADAPTIVE_KEY, "true")


def stored(df, purpose: str):
    """Write ``df`` once to a new folder under the shared folder and read it back.

    Cuts the lineage, so a lost executor never repeats the work behind it,
    and several results can be derived from one computation. The shuffles
    behind it are of no more use and leave the disks at once."""
    path = fresh_dir(df.sparkSession, purpose)
    with released_shuffles(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
