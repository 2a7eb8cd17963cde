"""List, rename and delete paths on any file system that Spark is configured to access."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write options for tables that only become visible once complete, and so need no `_SUCCESS` marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(glob_path)
    if not matches:
        return []
    # Fetch a single "{path,path}" string from the JVM to avoid several Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
    return sorted(f",{listing[1:-1]}".split(f",{root}/")[1:])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the file system and is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def new_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging directory that is renamed to `name` on success and deleted on failure."""
    staging_dir = f"{parent}/_staging-{uuid4().hex}"
    try:
        yield staging_dir
        rename(spark, staging_dir, f"{parent}/{name}")
    except Exception:
        remove_temp_dir(spark, staging_dir)
        raise


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary directory. Use only on directories that this run created and named."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
