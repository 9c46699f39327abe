"""Session settings and shared working folders.

All time arithmetic in this library assumes a UTC session time zone: Spark's
``date_trunc`` and casts between ``TIMESTAMP`` and ``TIMESTAMP_NTZ`` follow the
session zone. Every job calls :func:`use_utc` before it builds a plan.

Stores, quarantine tables and streaming checkpoints are written below the
folder named by ``spark.checkpoint.dir``, which on a cluster must be a shared
file system (HDFS, S3, ABFS ...). Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (see module docstring)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stores and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset and
    the master is local (tests, notebooks) does it create a temporary folder
    and register it as the checkpoint folder.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(value)
        except Exception:
            pass
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach")
    folder = tempfile.mkdtemp(prefix="gridloom-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/gridloom-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Python UDFs refer to library functions by module, so executors must be
    able to import the package. It is zipped once per application into the
    shared folder and added with ``addPyFile``, which Spark distributes to
    every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = f"{new_run_dir(spark, 'package')}/gridloom.zip"
    write_file(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds at least one data file."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs(spark, path)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file, replacing it if it exists."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of one small UTF-8 file, or None if there is none."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    source = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Put an empty file ``name`` into ``folder``."""
    fs, path = _fs(spark, f"{folder}/{name}")
    fs.create(path, True).close()


def marked(spark: SparkSession, folder: str, name: str) -> set[str]:
    """The folders directly below ``folder`` that hold a file ``name``."""
    fs, pattern = _fs(spark, f"{folder}/*/{name}")
    return {found.getPath().getParent().toString() for found in fs.globStatus(pattern) or ()}


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``."""
    fs, path = _fs(spark, folder)
    return sorted(found.getPath().getName() for found in fs.listStatus(path) if found.isDirectory())
