"""Data-quality checks on the landing area and across reports.

Distinct counts are computed by pre-aggregating on the distinct key first and
counting rows afterwards, so no aggregation needs Spark's expanded
multi-distinct plan and every step runs with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.operators import bandwidth as bw
from cdnpulse.operators import geo
from cdnpulse.operators import rankings
from cdnpulse.operators.parse import landing_sql, with_ctime


def window_spine(spark: SparkSession, begin: int, end: int, interval: int = config.WINDOW_SECONDS) -> DataFrame:
    """Every window start in [begin, end), generated on the executors."""
    first = begin - begin % interval + (interval if begin % interval else 0)
    return spark.range(first, end, interval).select(F.col("id").alias("ctime"))


def window_completeness(
    lines: DataFrame, begin: int, end: int, interval: int = config.WINDOW_SECONDS
) -> DataFrame:
    """Per window of [begin, end): minute folders seen, files, lines and blank lines.

    Windows with no data appear with zeros; fewer than interval/60 minutes
    means a missing minute folder.
    """
    spark = lines.sparkSession
    lines = with_ctime(lines, interval).where((F.col("ctime") >= begin) & (F.col("ctime") < end))
    per_file = lines.groupBy("ctime", "file_path").agg(
        F.min("arrival").alias("arrival"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(C.is_blank("line"), F.lit(1)).otherwise(F.lit(0))).alias("empty_lines"),
    )
    per_minute = per_file.groupBy("ctime", "arrival").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("empty_lines").alias("empty_lines")
    )
    per_window = per_minute.groupBy("ctime").agg(
        F.count(F.lit(1)).cast("int").alias("minutes"),
        F.sum("files").cast("bigint").alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("empty_lines").cast("bigint").alias("empty_lines"),
    )
    spine = window_spine(spark, begin, end, interval)
    return spine.join(per_window, "ctime", "left").select(
        "ctime",
        F.coalesce("minutes", F.lit(0)).cast("int").alias("minutes"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("empty_lines", F.lit(0)).cast("bigint").alias("empty_lines"),
    )


def deliveries(lines: DataFrame, interval: int = config.WINDOW_SECONDS) -> DataFrame:
    """One row per delivery, a distinct (file_path, landed_at), with its window and line count."""
    return with_ctime(lines, interval).groupBy("file_path", "landed_at").agg(
        F.min("ctime").alias("ctime"), F.count(F.lit(1)).alias("lines")
    )


def late_file_report(
    lines: DataFrame,
    staged_windows: DataFrame,
    interval: int = config.WINDOW_SECONDS,
    grace: int = config.GRACE_SECONDS,
) -> DataFrame:
    """Deliveries that landed after their window end plus grace.

    `delay_seconds` counts whole seconds from the window end; `missed_stage`
    tells whether the window's staged file was written before the delivery.
    """
    d = deliveries(lines, interval)
    late = d.where(F.col("landed_at") > C.utc_ntz(F.col("ctime") + F.lit(interval + grace)))
    staged = staged_windows.groupBy("ctime").agg(F.max("staged_at").alias("staged_at"))
    joined = late.join(staged, "ctime", "left")
    delay = F.floor(
        (C.epoch_micros_of_utc("landed_at") - (F.col("ctime") + F.lit(interval)) * F.lit(1_000_000)) / F.lit(1_000_000)
    )
    return joined.select(
        "file_path",
        "landed_at",
        "ctime",
        delay.cast("bigint").alias("delay_seconds"),
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("landed_at") > F.col("staged_at"), F.lit(False)).alias("missed_stage"),
    )


def duplicate_file_report(lines: DataFrame, interval: int = config.WINDOW_SECONDS) -> DataFrame:
    """Paths delivered more than once, with first and last delivery and all their lines."""
    d = deliveries(lines, interval)
    return (
        d.groupBy("file_path")
        .agg(
            F.min("ctime").alias("ctime"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
        .where(F.col("deliveries") >= 2)
    )


def report_reconciliation(requests: DataFrame, bandwidth: DataFrame, url_stats: DataFrame, areas: DataFrame) -> DataFrame:
    """Per window: total bytes by the requests, the bandwidth 'all' row, the URL
    statistics and the 'all' areas; `agree` when all four are equal."""
    req = requests.groupBy("ctime").agg(F.sum("bytes").cast("bigint").alias("request_bytes"))
    bwb = bandwidth.where(F.col("cid") == F.lit(config.ALL_CID)).select(
        "ctime", (F.get("edge", 0) + F.get("up", 0)).cast("bigint").alias("bandwidth_bytes")
    )
    url = url_stats.groupBy("ctime").agg(F.sum("bytes").cast("bigint").alias("url_bytes"))
    area = (
        areas.where(F.col("cid") == F.lit(config.ALL_CID))
        .groupBy("ctime")
        .agg(F.sum("bytes").cast("bigint").alias("area_bytes"))
    )
    out = req.join(bwb, "ctime", "left").join(url, "ctime", "left").join(area, "ctime", "left")
    agree = (
        (F.col("request_bytes") == F.col("bandwidth_bytes"))
        & (F.col("request_bytes") == F.col("url_bytes"))
        & (F.col("request_bytes") == F.col("area_bytes"))
    )
    return out.select(
        "ctime", "request_bytes", "bandwidth_bytes", "url_bytes", "area_bytes", F.coalesce(agree, F.lit(False)).alias("agree")
    )


def reconcile_requests(requests: DataFrame, cidr: DataFrame) -> DataFrame:
    """`report_reconciliation` over the reports built from one request table."""
    return report_reconciliation(
        requests, bw.bandwidth_report(requests), rankings.url_stats(requests), geo.area_traffic(requests, cidr)
    )


def stored_report_audit(actual: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows in which a stored bandwidth report differs from the actual one, for windows with actual rows.

    `state` is 'missing' (no stored row), 'orphan' (no actual row) or 'stale' (any counter differs; a
    null array or counter of a stored row differs too). Both byte totals are given where they exist.
    Copies of a stored row count once. Rerunning the windows of missing and stale rows mends them.
    """
    arrays = ("edge", "edgecode", "up", "upcode")

    def side(report: DataFrame, name: str) -> DataFrame:
        total = F.get("edge", F.lit(0)) + F.get("up", F.lit(0))
        return report.select("ctime", "cid", F.struct(*arrays).alias(name), total.cast("bigint").alias(f"{name}_bytes"))

    windows = actual.select("ctime").distinct()
    judged = stored.join(windows, "ctime", "left_semi").dropDuplicates(["ctime", "cid"])
    both = side(judged, "stored").join(side(actual, "actual"), ["ctime", "cid"], "full")
    state = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("actual").isNull(), F.lit("orphan"))
        .when(~F.col("stored").eqNullSafe(F.col("actual")), F.lit("stale"))
    )
    return both.select("ctime", "cid", state.alias("state"), "stored_bytes", "actual_bytes").where("state is not null")


# Reference SQL (DuckDB) for the tests.
STORED_REPORT_AUDIT_SQL = bw.counters_sql() + """, s AS (
  SELECT DISTINCT * FROM saved_bandwidth WHERE ctime IN (SELECT ctime FROM report)
)
SELECT ctime, cid, CASE WHEN s.edge IS NULL AND s.edgecode IS NULL AND s.up IS NULL AND s.ctime IS NULL THEN 'missing'
    WHEN r.ctime IS NULL THEN 'orphan' ELSE 'stale' END AS state,
  (s.edge[1] + s.up[1])::BIGINT AS stored_bytes, (r.edge[1] + r.up[1])::BIGINT AS actual_bytes
FROM s FULL JOIN report r USING (ctime, cid)
WHERE (s.edge, s.edgecode, s.up, s.upcode) IS DISTINCT FROM (r.edge, r.edgecode, r.up, r.upcode)"""

WINDOW_COMPLETENESS_SQL = f"""WITH {landing_sql()}, w AS (
  SELECT ctime, COUNT(DISTINCT arrival)::INT AS minutes, COUNT(DISTINCT file_path) AS files, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')) AS empty_lines
  FROM landing GROUP BY ctime
), spine AS (SELECT range AS ctime FROM range(1711918800, 1711940400, 300))
SELECT s.ctime, COALESCE(minutes, 0)::INT AS minutes, COALESCE(files, 0) AS files, COALESCE(lines, 0) AS lines,
       COALESCE(empty_lines, 0) AS empty_lines
FROM spine s LEFT JOIN w USING (ctime)"""

_DELIVERIES_SQL = f"""WITH {landing_sql()}, d AS (
  SELECT file_path, landed_at, MIN(ctime) AS ctime, COUNT(*) AS lines FROM landing GROUP BY 1, 2
)
"""

LATE_FILE_REPORT_SQL = _DELIVERIES_SQL + """, s AS (SELECT ctime, MAX(staged_at) AS staged_at FROM staged_windows GROUP BY 1)
SELECT d.file_path, d.landed_at, d.ctime,
       floor((epoch_us(d.landed_at) - (d.ctime + 300) * 1000000) / 1000000)::BIGINT AS delay_seconds,
       d.lines, COALESCE(d.landed_at > s.staged_at, false) AS missed_stage
FROM d LEFT JOIN s USING (ctime)
WHERE d.landed_at > make_timestamp((d.ctime + 600) * 1000000)"""

DUPLICATE_FILE_REPORT_SQL = _DELIVERIES_SQL + """SELECT file_path, MIN(ctime) AS ctime, COUNT(*) AS deliveries,
  MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed, SUM(lines)::BIGINT AS lines
FROM d GROUP BY file_path HAVING COUNT(*) >= 2"""
