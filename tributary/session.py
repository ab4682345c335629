"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "spark.tributary.workRoot"


def build_session(app_name: str = "tributary", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps day and hour boundaries stable; adaptive execution
    coalesces small shuffles, splits skewed join partitions and turns joins
    into broadcasts only when the measured side is small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables and stream checkpoints.

    Order of preference: the ``spark.tributary.workRoot`` setting, then the
    cluster's checkpoint folder (``spark.checkpoint.dir``).  Only a local-mode
    session with neither set gets a folder of its own, which is then also
    registered as its checkpoint folder.
    """
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ck = _checkpoint_dir(spark)
    if ck:
        return ck.rstrip("/") + "/tributary"
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.tributary.workRoot) to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tributary-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set(WORK_ROOT_CONF, local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so reruns never append to old output."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
