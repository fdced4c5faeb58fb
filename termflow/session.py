"""Session settings and the shared work folder used for checkpoints and job output.

Jobs that cut lineage, keep streaming checkpoints or land tables write below
the folder named by ``spark.checkpoint.dir``.  On a cluster that folder must
be shared storage (HDFS, S3, ...) set by the cluster; the library never picks
a machine-local folder there.  Only a ``local[...]`` session without the
setting gets a fresh temporary folder, which is what tests and laptops need.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job in this library assumes; see ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]", app_name: str = "termflow", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the jobs expect, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config(
        "spark.ui.enabled", "false"
    )
    if master.startswith("local"):
        # In local mode the driver JVM runs every task.
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings that can change at runtime."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    of the SparkContext).  When neither is set and the master is local, a
    fresh temporary folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs keep checkpoints and tables there"
        )
    root = tempfile.mkdtemp(prefix="termflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path below the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable by Python workers on the executors.

    Python functions that run in tasks (Pandas UDFs, ``mapInArrow``, state
    functions) may reference library modules.  A zip of the package is
    written below the work root (shared storage on a cluster) and added to
    the SparkContext once per application, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    token = sc.applicationId
    if token in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{fresh_path(spark, 'package')}/termflow.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(archive)
    _SHIPPED.add(token)
