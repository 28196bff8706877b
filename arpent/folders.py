"""Utilities for the cluster's shared file system, accessed through the session's Hadoop configuration."""

from __future__ import annotations

import atexit
import contextlib
import re
import shutil
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write in chunks: Py4J sends bytes to the JVM as text, which is copied several times on each side.
_BYTES_PER_CALL = 2**18
_WRITTEN_BY_SPARK = re.compile(r"part-|_temporary|\.spark-staging-|\w+=")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder that lasts as long as the process. On
    a cluster no machine's own disk will do, so there the setting is required.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        conf_dir and not current_dir.startswith(qualify_path(spark, conf_dir))
    ):
        sc.setCheckpointDir(conf_dir or _create_local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_safe_overwrite(folder: str, df: DataFrame) -> None:
    """Raise ``ValueError`` if overwriting ``folder`` would delete non-table data or input files of ``df``."""
    spark = df.sparkSession
    if not exists(spark, folder):
        return
    if not exists(spark, f"{folder}/_SUCCESS"):
        non_spark_entries = [
            name
            for name in list_entry_names(spark, folder)
            if not _WRITTEN_BY_SPARK.match(name)
        ]
        if non_spark_entries:
            raise ValueError(
                f"Cannot replace {folder}, which holds {non_spark_entries[0]} and so is not a table."
            )
    if _reads_from_folder(df, folder):
        raise ValueError(
            f"Cannot replace {folder} by rows that are read from it; write them elsewhere."
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path, False)) as stream:
        for offset in range(0, len(content), _BYTES_PER_CALL):
            stream.write(content[offset : offset + _BYTES_PER_CALL])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _reads_from_folder(df: DataFrame, folder: str) -> bool:
    spark = df.sparkSession
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    folder_prefix = (
        fs.makeQualified(hadoop_path).toUri().getRawSchemeSpecificPart().strip("/")
    )
    # Concatenate the paths in the JVM, since fetching a large file list would take one Py4J call per file.
    input_files = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        df._jdf.inputFiles()
    )
    return re.search(f":/+{re.escape(folder_prefix)}[/,}}]", input_files) is not None


def _create_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="arpent-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
