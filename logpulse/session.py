"""Session helpers: time zone, shared scratch folders and lineage cuts.

Every job reads wall-clock times as UTC, so entry points pin the session time zone.
Intermediate tables that several later steps read are materialised with
``DataFrame.checkpoint`` into the folder the cluster names in ``spark.checkpoint.dir``;
sink jobs write their output folders under the same shared root. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Read and print timestamps as UTC, the zone every job in this library assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local session without it
    gets a fresh temporary folder; a cluster session without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="logpulse-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, for code that doesn't know Spark's default one."""
    context = spark.sparkContext
    plain = context._jvm.org.apache.hadoop.fs.Path(path)
    return plain.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(plain).toString()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    This cuts lineage, so a lost executor recomputes from the checkpoint rather than
    from the raw input, and lets several later steps reuse one computation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers before pandas functions run.

    The package is zipped once per application into the shared root and added with
    ``SparkContext.addPyFile``, as ``--py-files`` would do at submit time.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="logpulse-package-")
    archive = shutil.make_archive(
        os.path.join(folder, "logpulse"), "zip", root_dir=os.path.dirname(package_dir), base_dir="logpulse"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
