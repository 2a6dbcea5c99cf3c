"""Session settings and the shared working folder used by jobs that store tables."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over large trip tables wants: adaptive execution re-plans joins,
# coalesces small shuffle partitions and splits skewed ones at run time; UTC keeps
# zoned conversions out of wall-clock trip times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def _local_cores(master: str) -> int | None:
    """Thread count of a ``local[N]`` / ``local[*]`` master, else None."""
    if not master.startswith("local"):
        return None
    inner = master[master.find("[") + 1:master.find("]")] if "[" in master else "1"
    inner = inner.split(",")[0]
    return (os.cpu_count() or 1) if inner == "*" else int(inner)


def build_session(master: str = "local[*]", app: str = "tripkit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    On a local master, folder listing of partitioned tables uses one task per
    core rather than one per folder; day-partitioned tables have hundreds of
    folders and each task costs more than listing a folder locally.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    cores = _local_cores(master)
    if cores:
        builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                                 str(cores))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; a
    cluster must name a shared one, since executors cannot see a local path.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tripkit-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/tripkit/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set SQL settings for the duration of a block, then restore them."""
    previous = {}
    for name, value in settings.items():
        previous[name] = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
