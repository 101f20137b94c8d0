"""Session helpers: the shared work folder and Hadoop file-system access.

Everything the library writes (bundles, stream checkpoints, sink tables,
lineage cuts) goes under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session with no such setting
gets a fresh folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _configured_root(spark: SparkSession) -> str | None:
    return spark.sparkContext.getConf().get(_CONF_KEY, None) or spark.conf.get(_CONF_KEY, None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already given to
    ``setCheckpointDir``).  When neither is set and the master is local, a
    new folder is made and registered; on a cluster the setting is required,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_root(spark)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that checkpoints and bundles survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revsense-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "revsense", *parts])


def durable_path(spark: SparkSession, *parts: str) -> str:
    """A path that later applications with the same ``spark.checkpoint.dir`` find again.

    Spark gives each application its own sub-folder for checkpoints; this path
    lies beside those folders.  Without the setting it lasts for one application.
    """
    root = (_configured_root(spark) or checkpoint_root(spark)).rstrip("/")
    return "/".join([root, "revsense", *parts])


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the work folder for one run of a job."""
    return work_path(spark, kind, uuid.uuid4().hex)


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new table in the work folder and read from there.

    For frames that are used more than once: unlike a cached frame, the table
    takes no executor memory once its job has ended, and outlives lost executors.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files right under ``path``, in order; those that begin with a dot are left out."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith("."))


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Add a small text file to a folder so that readers see it whole or not at all."""
    draft = f"{folder.rstrip('/')}/.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, source = _fs_and_path(spark, draft)
    if not fs.rename(source, _fs_and_path(spark, f"{folder.rstrip('/')}/{name}")[1]):
        raise OSError(f"could not publish {name} in {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file through Hadoop I/O (any path scheme)."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def file_fingerprint(spark: SparkSession, path: str) -> list:
    """(name, length, modification time) of every file under ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        s = it.next()
        out.append((s.getPath().toString(), int(s.getLen()), int(s.getModificationTime())))
    return sorted(out)
