"""File-system helpers through Hadoop's FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """(name, full path, is_file) of the direct children of `folder`."""
    fs, p = _fs_and_path(spark, folder)
    return [(st.getPath().getName(), st.getPath().toString(), st.isFile()) for st in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`; callers pass only paths they created themselves."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def file_states(spark: SparkSession, paths: list[str]) -> list[str]:
    """Path, size and time of the last change of each file, in order of their paths."""
    states = []
    for path in sorted(paths):
        fs, p = _fs_and_path(spark, path)
        state = fs.getFileStatus(p)
        states.append(f"{path} {state.getLen()} {state.getModificationTime()}")
    return states
