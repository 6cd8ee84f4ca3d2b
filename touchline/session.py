"""Session helpers: a local session for tools and tests, and the shared
checkpoint folder that cuts lineage in iterative and streaming jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.driver.memory": "8g",  # a local session's driver does the work of all executors
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", app: str = "touchline", **conf: str) -> SparkSession:
    """A local[N] session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be configured to shared storage. Only a local
    session without the setting gets a fresh folder of its own, so local
    runs and tests work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="touchline-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, mapInPandas).

    On a cluster the package must be installed on the executors or passed with
    `--py-files`; this is then a no-op. A local session that runs from a source
    checkout gets the package zipped once and distributed with `addPyFile`.
    """
    flag = "spark.touchline.shipped"
    if spark.conf.get(flag, "false") == "true" or not spark.sparkContext.master.startswith("local"):
        return
    import importlib.util
    import zipfile

    here = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(here)
    spec_dirs = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if root not in spec_dirs and importlib.util.find_spec("touchline") is not None:
        target = os.path.join(tempfile.mkdtemp(prefix="touchline-pkg-"), "touchline.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(here):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        spark.sparkContext.addPyFile(target)
    spark.conf.set(flag, "true")
