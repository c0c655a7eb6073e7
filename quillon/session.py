"""Session helpers: where jobs keep intermediate and output data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session defines it; on a cluster that
    is the shared folder every executor can reach.  When it is unset (a local
    session), a folder under the SQL warehouse directory is used instead and
    registered as the checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quillon_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _write_shared_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` on any Hadoop-supported file system (local, HDFS, object stores)."""
    fs, target = hadoop_path(spark, path)
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``), once per context.

    Operators that run Python on executors (``mapInPandas``) call this.  The
    package's modules are zipped in memory and written to a fresh folder of the
    shared work root, which every executor can read, then registered with
    ``addPyFile``.  When the package is already installed on the executors the
    shipped copy is simply an equivalent extra path entry.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_quillon_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, subfolders, files in os.walk(package_dir):
            subfolders[:] = sorted(d for d in subfolders if d != "__pycache__")
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    shipped = run_folder(spark, "py-files") + "/quillon.zip"
    _write_shared_bytes(spark, shipped, buffer.getvalue())
    sc.addPyFile(shipped)
    sc._quillon_shipped = True


def stage_table(df, job: str):
    """Write ``df`` once as Parquet under a fresh shared folder and read it back.

    Jobs that pass over the same derived rows several times (a size check, a
    fit, then scoring) stage them here so each later pass scans a columnar
    table, pruned to the columns it needs, instead of recomputing the whole
    lineage (scan, deduplication, windows).  The staged table is also the
    point a restarted job can resume from, since it lives in the shared
    folder rather than in executor memory.
    """
    spark = df.sparkSession
    path = run_folder(spark, job) + "/staged"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
