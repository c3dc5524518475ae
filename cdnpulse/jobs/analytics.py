"""Jobs: rankings, sizes, locations, routing, quality checks, billing and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from cdnpulse.jobs.tables import DATA_BEGIN, DATA_END, cidr, landing, requests, stored_requests, table
from cdnpulse.functions.columns import month_label
from cdnpulse.operators import billing, caching, forecast, geo, quality, rankings, routing, sessions, sizes, sketches
from cdnpulse.operators.bandwidth import bandwidth_report
from cdnpulse.operators.parse import requests_from_lines


# Rankings

def url_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and hits per URL (query string ignored) per customer and window."""
    return rankings.url_stats(requests(spark, data_dir))


def top_urls_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 25 heaviest URLs per window."""
    return rankings.top_urls_by_bytes(rankings.url_stats(requests(spark, data_dir)))


def top_urls_by_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 25 most requested URLs per window."""
    return rankings.top_urls_by_hits(rankings.url_stats(requests(spark, data_dir)))


def top_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both URL rankings per customer and window as positional JSON text."""
    return rankings.top_url_report(requests(spark, data_dir))


def ip_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per client address per customer and window."""
    return rankings.ip_hits(requests(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 25 busiest client addresses per window."""
    return rankings.top_ips(rankings.ip_hits(requests(spark, data_dir)))


def error_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 25 URLs with the most error responses per window."""
    return rankings.error_top_urls(requests(spark, data_dir))


def cache_miss_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 25 URLs with the most cache-miss bytes per window."""
    return rankings.cache_miss_top_urls(requests(spark, data_dir))


def monthly_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 25 heaviest URLs over a whole month."""
    return rankings.monthly_top_urls(requests(spark, data_dir))


def monthly_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 25 busiest client addresses over a whole month."""
    return rankings.monthly_top_ips(requests(spark, data_dir))


# Sizes

def distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One size per status-200 object per customer and window: its first request's bytes."""
    return sizes.distinct_objects(requests(spark, data_dir))


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct objects per customer and window in each of the 16 size classes."""
    return sizes.size_histogram(sizes.distinct_objects(requests(spark, data_dir)))


def size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size report: zero-filled 16-class histograms per customer and window, plus 'all'."""
    return sizes.size_report(requests(spark, data_dir))


def hourly_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size report over one-hour windows."""
    return sizes.size_report(requests_from_lines(landing(spark, data_dir), interval=3600))


def monthly_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size report over whole months."""
    reqs = requests(spark, data_dir).withColumn("month", month_label("ctime"))
    return sizes.size_report(reqs, time_col="month").select("month", "cid", "filearea")


def url_size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects served at two or more sizes within a window (stale or changed content)."""
    return sizes.url_size_conflicts(requests(spark, data_dir))


# Locations

def load_cidr_table(spark: SparkSession, data_dir: str, counts: Observation | str = "IP lines") -> DataFrame:
    """The IP-location file as disjoint labelled prefixes; lines read and malformed ones are counted in the same pass."""
    return geo.load_cidr_table(table(spark, data_dir, "ip_lines"), counts)


def geo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the location label of the prefix covering its client address."""
    return geo.geo_join(requests(spark, data_dir), cidr(spark, data_dir))


def area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per home-country location per customer and window, others folded into one area."""
    return geo.area_traffic(requests(spark, data_dir), cidr(spark, data_dir))


def ip_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IP and area report: top addresses and bytes per area as JSON, plus 'all'."""
    return geo.ip_area_report(stored_requests(spark, data_dir), cidr(spark, data_dir))


def unmatched_ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic whose client address has no location, per customer and window."""
    return geo.unmatched_ip_report(requests(spark, data_dir), cidr(spark, data_dir))


def province_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform bytes and requests per home-country province per window."""
    return geo.province_traffic(requests(spark, data_dir), cidr(spark, data_dir))


def isp_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly home-country bytes per ISP and its share of home traffic."""
    return geo.isp_traffic_share(requests(spark, data_dir), cidr(spark, data_dir))


# Routing

def extract_marked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines in the bracketed marked format, parseable or not."""
    return routing.extract_marked_lines(landing(spark, data_dir))


def route_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's original line paired with its delivery tag (junk tags dropped)."""
    return routing.route_by_tag(requests(spark, data_dir))


def route_mixed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines routed in one pass: marked lines to a fixed tag, node-less cache tokens by tag."""
    return routing.route_mixed_logs(landing(spark, data_dir))


def tag_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per host for the partner delivery tag per window."""
    return routing.tag_host_traffic(requests(spark, data_dir))


def host_traffic_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and requests per tag and host per window, for every tag."""
    return routing.host_traffic_all_tags(requests(spark, data_dir))


def tag_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed lines, bytes and customers per tag and window."""
    return routing.tag_line_counts(requests(spark, data_dir))


# Quality

def window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window of the data's span: minute folders, files, lines and blank lines."""
    return quality.window_completeness(landing(spark, data_dir), DATA_BEGIN, DATA_END)


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """File deliveries that landed after their window's grace period."""
    return quality.late_file_report(landing(spark, data_dir), table(spark, data_dir, "staged_windows"))


def duplicate_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once under the same path."""
    return quality.duplicate_file_report(landing(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, whether requests, bandwidth, URL and area totals agree."""
    return quality.reconcile_requests(stored_requests(spark, data_dir), cidr(spark, data_dir))


def stored_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved bandwidth rows that are missing, stale or orphaned against the logs."""
    return quality.stored_report_audit(bandwidth_report(requests(spark, data_dir)), table(spark, data_dir, "saved_bandwidth"))


# Audience and caches

def _timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with their minute as `arrival`."""
    return requests_from_lines(landing(spark, data_dir), interval=60).withColumnRenamed("ctime", "arrival")


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's visits: requests that follow each other within half an hour."""
    return sessions.client_sessions(_timed_requests(spark, data_dir))


def cache_lifetime_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin traffic per customer for cache lifetimes of 5 minutes, 30 minutes and 2 hours."""
    return caching.cache_lifetime_plan(_timed_requests(spark, data_dir))


# Billing

def monthly_customer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, requests and active windows per customer and month."""
    return billing.monthly_customer_traffic(requests(spark, data_dir))


def monthly_95th_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month, the nearest-rank 95th-percentile edge bandwidth."""
    return billing.monthly_95th_bandwidth(requests(spark, data_dir))


def customer_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and day, the window with the most edge bytes."""
    return billing.customer_peak_window(requests(spark, data_dir))


# Sketches

def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses per customer and window."""
    return sketches.approx_distinct_ips(requests(spark, data_dir))


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URLs per customer and month."""
    return sketches.approx_distinct_objects(requests(spark, data_dir))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs taking at least 1% of their customer's requests in a window."""
    return sketches.approx_heavy_urls(requests(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile status-200 response size."""
    return sketches.approx_size_quantiles(requests(spark, data_dir))


# Planning and monitoring

def bandwidth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour edge bandwidth per customer from its recent five-minute history."""
    return forecast.bandwidth_forecast(requests(spark, data_dir))


def traffic_anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer windows whose traffic or error share departs from the customer's norm."""
    return forecast.traffic_anomaly_windows(requests(spark, data_dir))
