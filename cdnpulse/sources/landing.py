"""Landing-area sources.

Log files land as `<root>/yyyy_MM_dd/HH/mm/<node>.log`. Two sources give the
same landing-line table `(seq, file_path, arrival, landed_at, line)`:

* `read_landing_files` reads the text files of the minute folders of a range;
* `landing_lines` takes a landing-line table (one row per line read from the
  landing area, possibly with several deliveries of one path) and applies the
  same rules: only `*.log` files, `start <= arrival < end`.

`arrival` is the folder's minute in epoch seconds; report time comes from it,
never from timestamps inside a line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdnpulse.functions.columns import utc_ntz

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("arrival", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

LOG_SUFFIX = ".log"

# Up to so many files, what is known of each is sent to every machine instead of moving the lines to it.
BROADCAST_FILES = 100_000


def is_log_file(path_col="file_path"):
    """Only files ending exactly in '.log' (case-sensitive) belong to the landing data."""
    return F.col(path_col).endswith(LOG_SUFFIX)


def landing_lines(table: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Landing lines of `*.log` files with `start <= arrival < end` (bounds optional).

    Lines are never trimmed or de-duplicated: empty lines, repeated lines and
    files delivered twice each keep their own rows. The filters are simple
    comparisons, so they reach the Parquet scan as pushed filters.
    """
    cond = is_log_file()
    if start is not None:
        cond = cond & (F.col("arrival") >= F.lit(int(start)))
    if end is not None:
        cond = cond & (F.col("arrival") < F.lit(int(end)))
    return table.where(cond)


def spread(lines: DataFrame) -> DataFrame:
    """Deals lines over as many tasks as the setting `spark.cdnpulse.parseTasks` says; off by default.

    Parsing is bound by the processor, so a landing table stored as one large row group is
    worth a shuffle before it. A landing area of many files has enough splits by itself.
    """
    tasks = lines.sparkSession.conf.get("spark.cdnpulse.parseTasks", None)
    return lines.repartition(int(tasks)) if tasks and not lines.isStreaming else lines


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A landing-line table stored as Parquet."""
    return spark.read.parquet(path)


def minute_folders(start: int, end: int) -> list[tuple[int, str]]:
    """(epoch minute, 'yyyy_MM_dd/HH/mm') for every minute in [start, end), UTC."""
    first = start - start % 60 + (60 if start % 60 else 0)
    out = []
    for m in range(first, end, 60):
        out.append((m, _dt.datetime.fromtimestamp(m, _dt.timezone.utc).strftime("%Y_%m_%d/%H/%M")))
    return out


def _minute_globs(root: str, folders: list[tuple[int, str]]) -> list[str]:
    """One glob per hour folder, listing that hour's wanted minutes in braces."""
    by_hour: dict[str, list[str]] = {}
    for _, rel in folders:
        hour, minute = rel.rsplit("/", 1)
        by_hour.setdefault(hour, []).append(minute)
    return [f"{root}/{hour}/{{{','.join(minutes)}}}" for hour, minutes in by_hour.items()]


def _existing(spark: SparkSession, globs: list[str]) -> list[str]:
    """The globs that match at least one folder: one listing call per hour, not per minute."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for g in globs:
        hp = jvm.org.apache.hadoop.fs.Path(g)
        matches = hp.getFileSystem(conf).globStatus(hp)
        if matches is not None and len(matches) > 0:
            found.append(g)
    return found


def in_input_order(lines: DataFrame, by: str = "arrival", few_files: bool = False) -> DataFrame:
    """Adds `seq`, the place of each line in the whole input: by the column `by`, then path, then place in the file.

    Lines need `abs_path`, `block` (where their file split begins) and `row`, a rising row id.

    Spark reads large files first, so row ids alone don't follow the input. They do inside a
    file split, which one task reads in one go. A first read counts the lines of each split, and
    the counts of all earlier groups and splits give the number that a split starts from. With
    `few_files` these starts go to the lines; otherwise both are shuffled.
    """
    split, before = ["abs_path", "block"], (Window.unboundedPreceding, -1)

    def earlier(window):
        return F.coalesce(F.sum("lines").over(window.rowsBetween(*before)), F.lit(0))

    splits = lines.groupBy(by, *split).agg(F.count(F.lit(1)).alias("lines"), F.min("row").alias("first"))
    # One row for each minute of the range (or each landing time of a batch), whatever the traffic.
    groups = splits.groupBy(by).agg(F.sum("lines").alias("lines"))
    groups = groups.select(by, earlier(Window.orderBy(by)).alias("group_start"))
    start = earlier(Window.partitionBy(by).orderBy(*split)) - F.col("first")
    starts = splits.select(by, *split, start.alias("start")).join(groups, by)
    starts = starts.select(*split, (F.col("start") + F.col("group_start")).alias("start"))
    return lines.join(F.broadcast(starts) if few_files else starts, split).withColumn("seq", F.col("start") + F.col("row"))


def read_landing_files(spark: SparkSession, root: str, start: int, end: int) -> DataFrame:
    """Reads the `*.log` files of every minute folder in [start, end).

    A missing minute folder contributes nothing. `seq` numbers the lines from 0 in input
    order: by minute, path and place in the file. `arrival` is the folder's minute and
    `landed_at` the file's modification time (UTC wall clock).
    """
    root = root.rstrip("/")
    present = _existing(spark, _minute_globs(root, minute_folders(start, end)))
    if not present:
        return spark.createDataFrame([], LANDING_SCHEMA)
    raw = (
        spark.read.option("pathGlobFilter", "*" + LOG_SUFFIX)
        .option("wholetext", "false")
        .text(present)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("abs_path"),
            F.col("_metadata.file_modification_time").alias("mtime"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    rel = F.regexp_extract("abs_path", r"(\d{4}_\d{2}_\d{2}/\d{2}/\d{2}/[^/]+)$", 1)
    folder = F.regexp_extract(rel, r"^(\d{4}_\d{2}_\d{2}/\d{2}/\d{2})/", 1)
    # unix_timestamp of a TIMESTAMP_NTZ reads it as UTC, whatever the session zone.
    arrival = F.unix_timestamp(F.to_timestamp_ntz(folder, F.lit("yyyy_MM_dd/HH/mm")))
    few_files = len(raw.inputFiles()) <= BROADCAST_FILES
    raw = in_input_order(raw.withColumn("arrival", arrival.cast("bigint")), few_files=few_files)
    return raw.select(
        "seq",
        rel.alias("file_path"),
        "arrival",
        utc_ntz(F.unix_micros("mtime") / F.lit(1_000_000)).alias("landed_at"),
        F.col("line"),
    )
