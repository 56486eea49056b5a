"""Small file-system helpers that go through Hadoop's FileSystem API, so the
same code works on local disks, HDFS and object stores."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and staged outputs go there,
    never to a machine-local temporary folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return root


def fresh_path(parent: str, name: str) -> str:
    """A new, unused path below ``parent`` whose last part starts with ``name``."""
    return posixpath.join(parent, f"{name}-{uuid.uuid4().hex[:12]}")


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder``."""
    fs, jpath = _fs_and_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of everything directly inside ``folder``; none if it doesn't exist."""
    fs, jpath = _fs_and_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and its folder if needed; one already there stays."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        fs.create(jpath, False).close()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target``, replacing a file already there.

    ``source`` must lie in a staging folder of this run: on checksummed
    file systems its hidden ``.crc`` companion there is dropped first, so
    the target arrives alone."""
    fs, src_path = _fs_and_path(spark, source)
    crc = _jvm(spark).org.apache.hadoop.fs.Path(
        src_path.getParent(), "." + src_path.getName() + ".crc"
    )
    if fs.exists(crc):
        fs.delete(crc, False)
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    rename_option = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context.rename(src, dst, options)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this process created itself earlier in the same run."""
    fs, jpath = _fs_and_path(spark, folder)
    fs.delete(jpath, True)
