"""Spark session settings and the shared working folder of stateful jobs."""

from __future__ import annotations

import contextlib
import contextvars
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vatledger") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``shuffle_partitions`` is the starting point; adaptive execution coalesces small
    partitions and splits skewed join partitions at run time. Broadcasts are
    decided on measured sizes: a join side whose shuffle output is under 64 MB (in
    practice the dimension tables: items, templates, companies) is broadcast at run
    time, while the static plan keeps Spark's cautious 10 MB estimate threshold.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", str(64 << 20))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    one gets a fresh private folder, registered as the session's checkpoint folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for stateful jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vatledger-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def location_digest(path: str) -> str:
    """A short name for a table's location, the same from every working folder."""
    absolute = path.rstrip("/") if ":/" in path else os.path.abspath(path)
    return hashlib.sha1(absolute.encode()).hexdigest()[:12]


_STAGING: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("staging", default=None)


def materialize(df):
    """Compute ``df`` once into the shared working folder and continue from the files.

    Reports use a classified ledger several times (details, box totals, numbering);
    without this, each use would rescan and reshuffle the invoice lines. The rows are
    written once as parquet below ``spark.checkpoint.dir`` (so they survive lost
    executors and cut the lineage) and read back with the same schema; each later
    use reads only the columns it needs. Inside :func:`staged_run` the files are
    removed when the run ends.
    """
    spark = df.sparkSession
    path = os.path.join(work_root(spark), "staged", uuid.uuid4().hex)
    df.write.parquet(path)
    made = _STAGING.get()
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def staged_run(spark: SparkSession):
    """Remove the intermediates staged inside the block when it ends.

    Use it around a job whose result no longer depends on them, such as one that
    publishes its output and returns the published table. Only folders staged by
    this run are removed.
    """
    made: list[str] = []
    token = _STAGING.set(made)
    try:
        yield
    finally:
        _STAGING.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
