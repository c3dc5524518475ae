"""Small file-system helpers over the Hadoop API of the session (any supported store)."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the `column=value` sub-folders of a path (unescaped); [] when it is missing.

    Lists one folder level, so it costs one listing call whatever the data size.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    prefix = column + "="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(unquote(name[len(prefix):]))
    return out


def write_observed(df: DataFrame, write: Callable[[DataFrame], None], **metrics: Column) -> dict:
    """Writes `df` and returns aggregates over the written rows, from the same pass; {} if there were none."""
    seen = Observation()
    write(df.observe(seen, *[metric.alias(name) for name, metric in metrics.items()]))
    try:
        return seen.get
    except Py4JJavaError:  # Spark saw that there were no rows, and left the aggregates out with them
        return {}


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; [] when it is missing."""
    fs, p = _fs_path(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Replaces a small text file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def delete_file(spark: SparkSession, path: str) -> None:
    """Deletes one file; for files that the caller wrote itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, False)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder with all it holds; for folders that the caller made itself in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
