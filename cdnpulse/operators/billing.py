"""Billing summaries: monthly totals, 95th-percentile bandwidth and daily peaks.

Each works from per-window edge counters (one row per customer and window),
so the ordered steps sort at most one month of windows per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.operators import bandwidth as bw
from cdnpulse.operators.parse import REQUESTS_CTE


def monthly_customer_traffic(requests: DataFrame, tz: str = "UTC") -> DataFrame:
    """Bytes, requests and active windows per (month, cid), both tiers, every status."""
    per_window = requests.groupBy("ctime", "cid").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("hits")
    )
    return (
        per_window.withColumn("month", C.month_label("ctime", tz))
        .groupBy("month", "cid")
        .agg(
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.sum("hits").cast("bigint").alias("hits"),
            F.count(F.lit(1)).alias("windows"),
        )
    )


def monthly_95th_bandwidth(
    requests: DataFrame, interval: int = config.WINDOW_SECONDS, tz: str = "UTC", percent: int = 95
) -> DataFrame:
    """Per (month, cid): the nearest-rank 95th percentile of five-minute edge rates, in bits/s.

    Samples are the windows with edge traffic; with n samples the percentile is
    the one at 1-based position ceil(percent * n / 100), computed in integers.
    """
    rates = (
        bw.edge_traffic(requests)
        .select("ctime", "cid", (F.col("edge_bytes") * F.lit(8) / F.lit(interval)).cast("double").alias("bps"))
        .withColumn("month", C.month_label("ctime", tz))
    )
    w = Window.partitionBy("month", "cid")
    ranked = rates.withColumn("pos", F.row_number().over(w.orderBy("bps", "ctime"))).withColumn(
        "n", F.count(F.lit(1)).over(w)
    )
    target = F.floor((F.col("n") * F.lit(percent) + F.lit(99)) / F.lit(100))
    return ranked.groupBy("month", "cid").agg(
        F.max("n").cast("bigint").alias("samples"),
        F.max(F.when(F.col("pos") == target, F.col("bps"))).alias("p95_bps"),
        F.max("bps").alias("peak_bps"),
    )


def customer_peak_window(requests: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per (day, cid), the window with the most edge bytes; ties go to the earliest."""
    e = bw.edge_traffic(requests).withColumn("day", C.day_label("ctime", tz))
    best = F.max_by(F.struct("ctime", "edge_bytes", "edge_hits"), F.struct(F.col("edge_bytes"), -F.col("ctime")))
    return (
        e.groupBy("day", "cid")
        .agg(best.alias("b"))
        .select("day", "cid", "b.ctime", "b.edge_bytes", "b.edge_hits")
    )


# Reference SQL (DuckDB) for the tests.
_MONTH = "strftime(make_timestamp(ctime * 1000000), '%Y%m')"

MONTHLY_CUSTOMER_TRAFFIC_SQL = REQUESTS_CTE + f"""SELECT {_MONTH} AS month, cid, SUM(bytes)::BIGINT AS bytes,
  COUNT(*) AS hits, COUNT(DISTINCT ctime) AS windows FROM requests GROUP BY 1, 2"""

_EDGE_WINDOWS = REQUESTS_CTE + """, ew AS (
  SELECT ctime, cid, SUM(bytes)::BIGINT AS edge_bytes, COUNT(*) AS edge_hits
  FROM requests WHERE node_role <> 'm' GROUP BY 1, 2
)
"""

MONTHLY_95TH_BANDWIDTH_SQL = _EDGE_WINDOWS + f""", r AS (
  SELECT {_MONTH} AS month, cid, edge_bytes * 8 / 300.0 AS bps,
         row_number() OVER (PARTITION BY {_MONTH}, cid ORDER BY edge_bytes, ctime) AS pos,
         COUNT(*) OVER (PARTITION BY {_MONTH}, cid) AS n
  FROM ew
)
SELECT month, cid, MAX(n) AS samples, MAX(bps) FILTER (WHERE pos = (n * 95 + 99) // 100) AS p95_bps,
       MAX(bps) AS peak_bps
FROM r GROUP BY 1, 2"""

CUSTOMER_PEAK_WINDOW_SQL = _EDGE_WINDOWS + """SELECT strftime(make_timestamp(ctime * 1000000), '%Y-%m-%d') AS day, cid,
  ctime, edge_bytes, edge_hits FROM ew
QUALIFY row_number() OVER (PARTITION BY day, cid ORDER BY edge_bytes DESC, ctime) = 1"""
