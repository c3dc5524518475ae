"""Jobs: parsing, windows and the bandwidth family of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from cdnpulse.jobs.tables import landing, requests
from cdnpulse.operators import bandwidth as bw
from cdnpulse.operators import parse


def scan_minute_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines of `*.log` files over the whole range, unchanged."""
    return landing(spark, data_dir).select("seq", "arrival", "file_path", "line")


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing line's five-minute window start, window label and month label."""
    return parse.assign_windows(landing(spark, data_dir)).select("seq", "arrival", "ctime", "window", "month")


def parse_access_logs(spark: SparkSession, data_dir: str, counts: Observation | str = "parsed lines") -> DataFrame:
    """Typed request rows of the lines that match the access-log grammar (any id length).

    The lines that don't are counted per window in the same pass; see `operators.parse.unparsed_counts`.
    """
    return parse.parse_access_logs(landing(spark, data_dir), counts=counts)


def filter_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid requests (22-character customer id) that every report starts from."""
    return requests(spark, data_dir)


def parse_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines that are not requests, counted per window and reason."""
    return parse.parse_reject_summary(landing(spark, data_dir))


def reject_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rejected line per window, with the field where the grammar breaks."""
    return parse.reject_samples(landing(spark, data_dir))


def edge_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-tier bytes and hits per customer and window: total, pass-through and miss."""
    return bw.edge_traffic(requests(spark, data_dir))


def upper_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-tier bytes and hits per customer and window: total and miss."""
    return bw.upper_traffic(requests(spark, data_dir))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error counts (5xx, 502, 503, 504, 4xx, 403, 404) per customer and window, per side."""
    return bw.error_counts(requests(spark, data_dir))


def bandwidth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bandwidth report: 24 counters in four arrays per customer and window, plus 'all'."""
    return bw.bandwidth_report(requests(spark, data_dir))


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge cache hit ratios per customer and window, by bytes and by requests."""
    return bw.cache_hit_ratio(requests(spark, data_dir))


def hourly_bandwidth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bandwidth report rolled up to hours per customer, 'all' included."""
    return bw.rollup_bandwidth(bw.bandwidth_report(requests(spark, data_dir)), 3600, "hour")


def cache_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and share per cache status and tier, per customer and window."""
    return bw.cache_status_mix(requests(spark, data_dir))
