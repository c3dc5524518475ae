"""Jobs that write outputs: report upserts, text exports, line tables and whole runs.

Outputs go to a fresh folder under the session's shared checkpoint folder;
each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.jobs.tables import DATA_BEGIN, DATA_END, cidr, landing, requests, stored_requests, table
from cdnpulse.operators import bandwidth
from cdnpulse.operators import bandwidth as bw
from cdnpulse.operators import geo, parse, rankings, routing, sizes
from cdnpulse.plans import window_run
from cdnpulse.session import work_dir
from cdnpulse.sinks import lines as line_sinks
from cdnpulse.sinks import reports as report_sinks
from cdnpulse.sinks import text as text_sinks

# The instant of the periodic run: 2024-04-01 01:07:30 UTC.
RUN_NOW = 1711933650
# The window rerun from all its lines: 2024-03-31 21:20 UTC.
RERUN_CTIME = 1711920000


def _seeded_layout(spark: SparkSession, data_dir: str, name: str) -> window_run.OutputLayout:
    """A fresh output layout whose bandwidth table holds the saved report rows."""
    layout = window_run.OutputLayout(work_dir(spark, name))
    report_sinks.import_report_rows(table(spark, data_dir, "saved_bandwidth"), layout.report("bandwidth"), "bandwidth")
    return layout


def bandwidth_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the bandwidth report into a monthly table seeded with the saved rows."""
    layout = _seeded_layout(spark, data_dir, "bandwidth-upsert")
    new = bw.bandwidth_report(requests(spark, data_dir))
    return report_sinks.upsert_monthly_report(new, layout.report("bandwidth"), "bandwidth")


def topurl_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the top-URL report into a new monthly table."""
    path = work_dir(spark, "topurl-upsert")
    return report_sinks.upsert_monthly_report(rankings.top_url_report(requests(spark, data_dir)), path, "topurl")


def filearea_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the size report into a new monthly table."""
    path = work_dir(spark, "filearea-upsert")
    return report_sinks.upsert_monthly_report(sizes.size_report(requests(spark, data_dir)), path, "filearea")


def areatopip_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the IP and area report into a new monthly table."""
    path = work_dir(spark, "areatopip-upsert")
    report = geo.ip_area_report(stored_requests(spark, data_dir), cidr(spark, data_dir))
    return report_sinks.upsert_monthly_report(report, path, "areatopip")


def tag_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each tag's original lines per window as text and reads them back."""
    path = work_dir(spark, "tag-files")
    routed = routing.route_by_tag(requests(spark, data_dir)).select(
        C.window_label("ctime").alias("window"), "tag", F.col("line").alias("value")
    )
    text_sinks.write_tag_files(routed, path)
    return text_sinks.read_text_table(spark, path, ("window", "tag")).withColumnRenamed("value", "line")


def marked_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each window's marked lines as text and reads them back."""
    path = work_dir(spark, "marked")
    marked = routing.extract_marked_lines(landing(spark, data_dir)).select(
        C.window_label("ctime").alias("window"), F.col("line").alias("value")
    )
    text_sinks.write_window_text(marked, path)
    return text_sinks.read_text_table(spark, path).withColumnRenamed("value", "line")


def host_traffic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the partner tag's per-host bytes as '(host,bytes)' text per window."""
    path = f"{work_dir(spark, 'hosts')}/{config.PARTNER_TAG}/bandwidth"
    hosts = routing.tag_host_traffic(requests(spark, data_dir), config.PARTNER_TAG)
    text = F.concat(F.lit("("), F.col("host"), F.lit(","), F.col("bytes").cast("string"), F.lit(")"))
    text_sinks.write_window_text(hosts.select(C.window_label("ctime").alias("window"), text.alias("value")), path)
    return text_sinks.read_text_table(spark, path).withColumnRenamed("value", "text")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every rejected landing line with its reason and reads the quarantine back."""
    return line_sinks.quarantine_bad_lines(landing(spark, data_dir), work_dir(spark, "quarantine"))


def build_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the typed request table (and reject counts) and reads it back."""
    root = work_dir(spark, "request-table")
    return line_sinks.build_request_table(landing(spark, data_dir), f"{root}/requests", f"{root}/rejects")


def compact_window_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages each unstaged window's lines as one set and returns the new sets."""
    return line_sinks.compact_window_logs(
        landing(spark, data_dir), table(spark, data_dir, "staged_windows"), work_dir(spark, "stage")
    )


def window_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periodic run at a fixed instant: all seven outputs of the last closed window."""
    layout = _seeded_layout(spark, data_dir, "window-run")
    return window_run.window_report_run(
        landing(spark, data_dir), cidr(spark, data_dir), table(spark, data_dir, "staged_windows"), layout, RUN_NOW
    )


def backfill_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven outputs for every window of the data's span in one run."""
    layout = _seeded_layout(spark, data_dir, "backfill")
    return window_run.backfill_reports(
        landing(spark, data_dir), cidr(spark, data_dir), table(spark, data_dir, "staged_windows"), layout,
        DATA_BEGIN, DATA_END,
    )


def rerun_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputes one window from all its lines and replaces it in every output."""
    layout = _seeded_layout(spark, data_dir, "rerun")
    return window_run.rerun_window(
        landing(spark, data_dir), cidr(spark, data_dir), table(spark, data_dir, "staged_windows"), layout, RERUN_CTIME
    )


# Reference SQL (DuckDB) for the tests.
_MONTH = "strftime(make_timestamp(ctime * 1000000), '%Y%m')"
_WINDOW = "strftime(make_timestamp(ctime * 1000000), '%Y_%m_%d-%H-%M')"


def _monthly(report_sql: str, columns: str) -> str:
    return f"SELECT {_MONTH} AS month, {columns} FROM ({report_sql})"


BANDWIDTH_MONTHLY_UPSERT_SQL = bandwidth.counters_sql() + f""", saved AS (SELECT DISTINCT * FROM saved_bandwidth)
SELECT {_MONTH} AS month, cid, ctime, edge, edgecode, up, upcode FROM report
UNION ALL
SELECT {_MONTH} AS month, cid, ctime, edge, edgecode, up, upcode FROM saved s
WHERE NOT EXISTS (SELECT 1 FROM report r WHERE r.cid = s.cid AND r.ctime = s.ctime)"""

TOPURL_MONTHLY_UPSERT_SQL = _monthly(rankings.TOP_URL_REPORT_SQL, "cid, ctime, topurlbytraffic, topurlbycount")
FILEAREA_MONTHLY_UPSERT_SQL = _monthly(sizes.SIZE_REPORT_SQL, "cid, ctime, filearea")
AREATOPIP_MONTHLY_UPSERT_SQL = _monthly(geo.IP_AREA_REPORT_SQL, "cid, ctime, iptop, iparea")

TAG_FILE_EXPORT_SQL = f"SELECT {_WINDOW} AS window, tag, line FROM ({routing.ROUTE_BY_TAG_SQL})"
MARKED_LINE_EXPORT_SQL = f"SELECT {_WINDOW} AS window, line FROM ({routing.EXTRACT_MARKED_LINES_SQL})"
HOST_TRAFFIC_EXPORT_SQL = (
    f"SELECT {_WINDOW} AS window, '(' || host || ',' || bytes || ')' AS text FROM ({routing.TAG_HOST_TRAFFIC_SQL})"
)
QUARANTINE_BAD_LINES_SQL = f"SELECT seq, ctime, file_path, reason, line FROM ({parse.REJECTED_LINES_SQL})"
BUILD_REQUEST_TABLE_SQL = parse.REQUESTS_CTE + f"""SELECT seq, ctime, {_WINDOW} AS window, {_MONTH} AS month, ip, url,
  cache_status, tag, node_role, status, bytes, cid, line FROM requests"""
COMPACT_WINDOW_LOGS_SQL = f"""WITH {parse.landing_sql()}
SELECT ctime, seq, line FROM landing WHERE ctime NOT IN (SELECT ctime FROM staged_windows)"""

WINDOW_REPORT_RUN_SQL = bandwidth.counters_sql(
    parse.requests_sql(where=f"ctime = {window_run.last_closed_window(RUN_NOW)} "
                             f"AND landed_at <= make_timestamp({RUN_NOW}::BIGINT * 1000000)")
) + "SELECT * FROM report"

BACKFILL_REPORTS_SQL = bandwidth.counters_sql(
    parse.requests_sql(where=f"""l0.ctime >= {DATA_BEGIN} AND l0.ctime < {DATA_END}
      AND NOT EXISTS (SELECT 1 FROM staged_windows s WHERE s.ctime = l0.ctime AND l0.landed_at > s.staged_at)""")
) + "SELECT * FROM report"

RERUN_WINDOW_SQL = bandwidth.counters_sql(parse.requests_sql(where=f"ctime = {RERUN_CTIME}")) + f""", saved AS (
  SELECT DISTINCT * FROM saved_bandwidth WHERE ctime = {RERUN_CTIME}
)
SELECT cid, ctime, edge, edgecode, up, upcode FROM report
UNION ALL
SELECT cid, ctime, edge, edgecode, up, upcode FROM saved s
WHERE NOT EXISTS (SELECT 1 FROM report r WHERE r.cid = s.cid AND r.ctime = s.ctime)"""
