"""Session helpers: shared checkpoint folder and per-run output folders.

Jobs that must cut lineage or write intermediate tables use the shared
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the running session; only a local-mode session without it (a laptop or
a unit test) gets a fresh folder under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "lendroll.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Raises on a cluster session without ``spark.checkpoint.dir``: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS/S3/ABFS) before running lendroll jobs"
            )
        configured = tempfile.mkdtemp(prefix="lendroll-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs (models, exports, streaming tables).

    Under ``lendroll.output.dir`` when set, else under the checkpoint
    folder.  Each call gets its own unique sub-folder, so reruns never
    overwrite or delete one another's files.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/outputs"
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def checkpoint(df, eager: bool = True):
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def write_once(df, name: str):
    """The frame written as Parquet into a fresh output folder and read back.

    Unlike a checkpoint, the table can skip columns, and Spark knows its size
    when it chooses a join.
    """
    path = output_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lendroll`` importable in Python workers (like ``--py-files``), once per application.

    Needed only by jobs that run Python inside tasks; a no-op where the
    package is already installed on the executors' Python path.
    """
    import importlib.util
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if importlib.util.find_spec("lendroll") is not None and "site-packages" in pkg_dir:
        _SHIPPED.add(app)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="lendroll-pkg-"), "lendroll.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
