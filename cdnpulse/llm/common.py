"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.session import work_dir
from cdnpulse.sinks.storage import delete_folder


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 500  # whole texts handed to Python in one batch


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, name: str, at_once: int | None = None) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a recomputation,
    and gives the next join measured sizes on both sides. Shuffle files are removed
    once the table is written, so a chain of steps needs the disk of one.

    `at_once` bounds the rows of a batch that Python functions in `df` get. Each of them holds a batch on both
    sides, in Spark and in Python, so with long texts the session's setting can take much memory.
    """
    path = work_dir(df.sparkSession, name)
    if _staged:
        _staged[-1].append(path)
    table = written(df, path, at_once)
    _paths[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Removes a table that `stage` returned in this run and that nothing will read again."""
    delete_folder(table.sparkSession, _paths.pop(table))


_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_staged: list[list[str]] = []  # the tables that each running `tidy` function has staged


def tidy(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stages the frame that a function returns, and removes all tables that it has staged on the way."""

    @wraps(function)
    def run(*args, **options) -> DataFrame:
        _staged.append([])
        try:
            result = stage(function(*args, **options), function.__name__)
        finally:
            made = _staged.pop()
        for path in made[:-1]:
            delete_folder(result.sparkSession, path)
        if _staged:
            _staged[-1].append(made[-1])
        return result

    return run


def written(df: DataFrame, path: str, at_once: int | None = None) -> DataFrame:
    """Write a frame to a new folder and read it back; see `stage`."""
    conf = df.sparkSession.conf
    before = {CLEAN_UP: conf.get(CLEAN_UP, "false"), AT_ONCE: conf.get(AT_ONCE)}
    conf.set(CLEAN_UP, "true")
    conf.set(AT_ONCE, str(at_once or before[AT_ONCE]))
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(docs: DataFrame, name: str) -> DataFrame:
    """`docs` with a further column `name` that tells all rows apart, whatever their identifiers.

    The numbers are written along with the rows, so they stay the same wherever they are used.
    """
    return stage(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def text_digest(text: Column) -> Column:
    """32 bytes that stand for a text wherever rows are chosen by their text alone; null is the empty text.

    Filters can join on it what they found out, without a copy of the table that gives each row a number.
    """
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of an Arrow column in one array, and where each text starts (and the last ends)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def byte_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, as views without a copy."""
    data, ends = joined_bytes(column)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield data[a:b]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one array per row."""
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
