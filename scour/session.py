"""Where a job may keep intermediate data on the cluster.

Lineage is cut with ``DataFrame.checkpoint()`` into the shared folder the
cluster names in ``spark.checkpoint.dir`` (a reliable file system), never
with a local checkpoint and never in a machine-local temporary folder, so a
lost executor costs a recomputation of at most one stage.  Folders for
tables a job writes and reads back are created under the same setting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Spark knows the size of a table that it reads from files, so a later join
    broadcasts it if it is small and shuffles it otherwise.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    if "://" not in base and not base.startswith("/"):
        base = "/" + base
    return f"{base}/scour-{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by pandas UDFs), once per application.

    Workers unpickle UDFs by module name; clusters that install the package
    on every node do not need this.  Otherwise the package is zipped in
    memory, written to the shared checkpoint folder through Hadoop's file
    system API (so any cluster file system works) and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("scour", os.path.relpath(full, root)))
    target = scratch_path(spark, "pyfiles") + "/scour.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
