"""Session settings and shared output locations.

Anything the library writes goes under the session's ``spark.checkpoint.dir``
(shared storage on a cluster) or under ``squall.output.dir`` when that is
set. Only a single-machine session without either gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# Settings a job wants on any cluster: adaptive execution re-plans joins and
# splits skewed partitions at run time; ANSI stays on (the platform default).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "squall", driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the jobs are written for.

    ``checkpoint_dir`` is applied only when the session has none yet.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.session.timeZone", "UTC"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    unset = not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir and unset:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_dir_of(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (``spark.checkpoint.dir``). A single-machine
    session (``local`` master) with none set gets a fresh folder of its own,
    since there every task shares the one machine's disk.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="squall-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir() or value
    return None


def output_root(spark: SparkSession) -> str:
    """Folder for written result tables, models and stream state."""
    explicit = spark.conf.get("squall.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir_of(spark)
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (or squall.output.dir) to a shared folder")
    return base.rstrip("/") + "/squall-output"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the output root for one run's table."""
    return f"{output_root(spark)}/tmp/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether storage holds ``path``. A storage fault raises, so it is never taken for missing data."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def run_jobs(spark: SparkSession, run: Callable, items: Iterable, workers: int) -> list:
    """``run`` of each item, in order, as concurrent Spark jobs.

    Every job is wrapped by itself: it gets its own copy of the session's local properties, which
    Spark changes while a query runs.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        waiting = [pool.submit(inheritable_thread_target(spark)(run), item) for item in items]
        return [job.result() for job in waiting]
