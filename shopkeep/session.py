"""Session settings and the shared work folder.

Jobs that write tables or cut lineage put their files under the folder the cluster names
in ``spark.checkpoint.dir``. That folder must be shared by all executors (HDFS, S3, ...).
Only a local session (tests, a laptop) may fall back to a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from runtime sizes
# (broadcasting only sides measured below the threshold) and splits skewed join
# partitions; streams keep their state (seen order ids, running totals) in RocksDB, off
# the JVM heap, with changelog checkpoints. Results do not depend on the session zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("shopkeep")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``). A local
    session without one gets a fresh temporary folder; a cluster session without one is
    an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="shopkeep-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    path = f"{checkpoint_root(spark)}/shopkeep/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with vectorised Python steps run functions from this package on executors.
    When the package is not installed there, a zip of it is added with ``addPyFile``,
    the same as passing it with ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="shopkeep-pyfiles-")
    archive = shutil.make_archive(os.path.join(target, "shopkeep"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
