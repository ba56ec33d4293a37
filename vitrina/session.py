"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

TABLES_CONF = "spark.vitrina.tables.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "vitrina") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoint files go when nothing refers to their rows any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Stored pages are up to tens of kilobytes: keep Arrow batches to the Python workers small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.vitrina.page.partitions", "8")
        .config("spark.driver.memory", "16g")
        # Python call-site capture costs several JVM round trips per API call while
        # plans are built; it only enriches error messages.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when none is set.

    Only a local session gets a private folder. On a cluster, ``spark.checkpoint.dir``
    must name shared storage; without it this raises ``RuntimeError``.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            conf = tempfile.mkdtemp(prefix="vitrina-ckpt-")
        spark.sparkContext.setCheckpointDir(conf)
        current = spark.sparkContext.getCheckpointDir()
    return current


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for published tables, models and stream state.

    ``spark.vitrina.tables.dir`` wins when set; otherwise a ``vitrina`` folder
    inside the session's checkpoint folder is used, so that on a cluster
    everything lands on the shared storage the cluster names.
    """
    root = spark.conf.get(TABLES_CONF, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/vitrina"
    return "/".join([root.rstrip("/"), *parts])


def run_id() -> str:
    """A fresh identifier for one run's outputs."""
    return uuid.uuid4().hex[:12]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Stages that run Python (the HTML pass, entity decoding) import the
    package on the executors. When it is not installed there, a zip of it is
    added to the context once, the way ``--py-files`` would ship it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="vitrina-pkg-")
    path = os.path.join(folder, "vitrina.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def materialize(df):
    """Write ``df`` to the session's checkpoint folder and return the checkpointed DataFrame.

    The rows are cached while the checkpoint is written, so the plan is
    computed once rather than once for the count and again for the write;
    the cache is released afterwards. The result survives executor loss
    and has no lineage to recompute.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
