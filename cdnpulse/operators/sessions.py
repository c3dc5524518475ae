"""Client visits: a client's requests up to its next long pause.

Requests are first counted per client, minute and object. Visits are then found on the minutes
of a client alone, of which there are few however many requests it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdnpulse.functions import columns as C
from cdnpulse.operators.parse import requests_sql

GAP_SECONDS = 1800


def client_sessions(requests: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per visit of a (cid, ip): its first and last request time, requests, bytes and distinct objects.

    `requests` also has `arrival`, the request time. A visit ends where no request follows for more than `gap` seconds,
    across windows, days and months. Every request is in exactly one visit.
    """
    per_object = requests.groupBy("cid", "ip", "arrival", C.url_key().alias("url_key")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    client = Window.partitionBy("cid", "ip").orderBy("arrival")
    minutes = per_object.select("cid", "ip", "arrival").distinct()
    pause = F.col("arrival") - F.lag("arrival").over(client)
    minutes = minutes.withColumn("start", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("arrival")))
    minutes = minutes.withColumn("session_start", F.max("start").over(client)).drop("start")
    objects = (
        per_object.join(minutes, ["cid", "ip", "arrival"])
        .groupBy("cid", "ip", "session_start", "url_key")
        .agg(F.max("arrival").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    )
    return objects.groupBy("cid", "ip", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("objects"),
    )


# Reference SQL (DuckDB) for the tests.
CLIENT_SESSIONS_SQL = requests_sql(interval=60) + f""", marked AS (
  SELECT *, CASE WHEN ctime - LAG(ctime) OVER w <= {GAP_SECONDS} THEN 0 ELSE 1 END AS fresh FROM requests
  WINDOW w AS (PARTITION BY cid, ip ORDER BY ctime)
), numbered AS (
  SELECT *, SUM(fresh) OVER (PARTITION BY cid, ip ORDER BY ctime) AS session FROM marked
)
SELECT cid, ip, MIN(ctime) AS session_start, MAX(ctime) AS session_end, COUNT(*) AS requests,
  SUM(bytes)::BIGINT AS bytes, COUNT(DISTINCT split_part(url, '?', 1)) AS objects
FROM numbered GROUP BY cid, ip, session"""
