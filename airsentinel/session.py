"""Session helpers: a Spark session for the command line and the shared work folder.

Jobs that materialise intermediate tables, checkpoint a stream or land a sink write under
the folder the cluster names in `spark.checkpoint.dir`. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from airsentinel.model.compiled import CLASS_FILE, compile_steps


def build_session(master: str | None = None, app_name: str = "airsentinel",
                  shuffle_partitions: int | None = None) -> SparkSession:
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Per-device models in streaming state are large; RocksDB keeps them off the
               # JVM heap and checkpoints only changed files.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for `DataFrame.checkpoint`.

    It comes from `spark.checkpoint.dir` (or one already set on the context). A local
    session without one gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="airsentinel-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session's executors.

    Jobs that run Python on executors (the per-device models) need the package there. It
    is zipped in memory once per Spark application, written to a new folder under the
    shared checkpoint folder and added with `addPyFile`, which Spark copies to every
    executor; a package already installed on the executors is simply shadowed by the
    same code. The compiled model steps go along in the same archive.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import io
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, files in os.walk(root):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("airsentinel", os.path.relpath(full, root)))
        with tempfile.TemporaryDirectory(prefix="airsentinel-classes-") as folder:
            if compile_steps(folder):
                z.write(os.path.join(folder, CLASS_FILE), CLASS_FILE)
    archive = f"{work_folder(spark, 'pyfiles')}/airsentinel.zip"
    _write_bytes(spark, archive, buf.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write `data` to `path` on any file system Hadoop can reach (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
