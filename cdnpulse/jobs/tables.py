"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdnpulse.operators.geo import load_cidr_table
from cdnpulse.operators.parse import requests_from_lines
from cdnpulse.session import work_dir
from cdnpulse.sources.landing import landing_lines, spread

# The span the landing data covers: 2024-03-31 21:00 to 2024-04-01 03:00 UTC.
DATA_BEGIN = 1711918800
DATA_END = 1711940400


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Landing lines (`*.log` files only) of the data folder, spread over all cores."""
    return spread(landing_lines(table(spark, data_dir, "log_lines"), start, end))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests of all landing lines."""
    return requests_from_lines(landing(spark, data_dir))


def stored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests without their original lines, written to the shared work folder and read back.

    For jobs that use the requests more than once: the lines are then parsed once only.
    """
    path = work_dir(spark, "requests")
    parsed = requests(spark, data_dir).drop("line")
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def cidr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disjoint labelled prefixes of the data folder's IP file."""
    return load_cidr_table(table(spark, data_dir, "ip_lines"))
