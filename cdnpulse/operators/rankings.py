"""URL and client-address statistics and their per-group top-k lists.

Top-k uses `row_number() <= n` over a window, which Spark plans with a
`WindowGroupLimit` on both sides of the shuffle: every task keeps at most n
rows per group before sending, so a hot customer ships n rows per task, never
its whole URL list. Ties break by the key text, ascending by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.operators.parse import REQUESTS_CTE

KEY = ("ctime", "cid")


def top_k(
    stats: DataFrame,
    group: tuple[str, ...] | list[str],
    order_by: list,
    n: int = config.TOP_N,
    rank_col: str = "rank",
) -> DataFrame:
    """The first n rows per group in the given order, numbered from 1 (no ties extension)."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return stats.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def url_stats(requests: DataFrame) -> DataFrame:
    """Bytes and hits per (ctime, cid, url_key); the query string is ignored."""
    return (
        requests.select(*KEY, C.url_key().alias("url_key"), "bytes")
        .groupBy(*KEY, "url_key")
        .agg(F.sum("bytes").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("hits"))
    )


def top_urls_by_bytes(stats: DataFrame, n: int = config.TOP_N) -> DataFrame:
    r = top_k(stats, KEY, [F.desc("bytes"), F.asc("url_key")], n)
    return r.select(*KEY, F.col("rank").cast("int"), "url_key", "bytes", "hits")


def top_urls_by_hits(stats: DataFrame, n: int = config.TOP_N) -> DataFrame:
    r = top_k(stats, KEY, [F.desc("hits"), F.asc("url_key")], n)
    return r.select(*KEY, F.col("rank").cast("int"), "url_key", "bytes", "hits")


def ranked_json(ranked: DataFrame, group, key: str, value, out: str, carry=()) -> DataFrame:
    """One row per group: its ranked entries as compact positional JSON, in rank order.

    Each group holds at most n entries, so the collected list is bounded.
    `carry` names columns kept in the collected entries without being
    rendered; two reports that carry the same measures from one aggregate
    keep that aggregate identical, so Spark computes it once and reuses it.
    """
    fields = [key] + (value if isinstance(value, list) else [value]) + list(carry)
    entries = F.sort_array(F.collect_list(F.struct(F.col("rank"), *[F.col(f) for f in fields])))
    return ranked.groupBy(*group).agg(C.json_pairs(entries, key, value).alias(out))


def top_url_report(requests: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """Both URL rankings of each (ctime, cid) as JSON text in one row; no 'all' row."""
    stats = url_stats(requests)
    by_bytes = ranked_json(top_urls_by_bytes(stats, n), KEY, "url_key", ["bytes", "hits"], "topurlbytraffic")
    by_hits = ranked_json(top_urls_by_hits(stats, n), KEY, "url_key", ["bytes", "hits"], "topurlbycount")
    return by_bytes.join(by_hits, list(KEY), "inner").select("cid", "ctime", "topurlbytraffic", "topurlbycount")


def ip_hits(requests: DataFrame) -> DataFrame:
    """Requests and bytes per (ctime, cid, ip), the address text as logged."""
    return requests.groupBy(*KEY, "ip").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def top_ips(hits: DataFrame, n: int = config.TOP_N, group=KEY) -> DataFrame:
    """Each group's n busiest addresses by requests, ties by address text."""
    r = top_k(hits, group, [F.desc("hits"), F.asc("ip")], n)
    return r.select(*group, F.col("rank").cast("int"), "ip", "hits")


def error_top_urls(requests: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """Per (ctime, cid), the n URLs with the most 4xx/5xx responses."""
    errs = (
        requests.where(C.is_error())
        .select(*KEY, C.url_key().alias("url_key"), "bytes")
        .groupBy(*KEY, "url_key")
        .agg(F.count(F.lit(1)).alias("errors"), F.sum("bytes").cast("bigint").alias("error_bytes"))
    )
    r = top_k(errs, KEY, [F.desc("errors"), F.asc("url_key")], n)
    return r.select(*KEY, F.col("rank").cast("int"), "url_key", "errors", "error_bytes")


def cache_miss_top_urls(requests: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """Per (ctime, cid), the n URLs with the most bytes served as cache misses (both tiers)."""
    miss = (
        requests.where(F.col("cache_status") == F.lit("miss"))
        .select(*KEY, C.url_key().alias("url_key"), "bytes")
        .groupBy(*KEY, "url_key")
        .agg(F.sum("bytes").cast("bigint").alias("miss_bytes"), F.count(F.lit(1)).alias("miss_hits"))
    )
    r = top_k(miss, KEY, [F.desc("miss_bytes"), F.asc("url_key")], n)
    return r.select(*KEY, F.col("rank").cast("int"), "url_key", "miss_bytes", "miss_hits")


def monthly_top_urls(requests: DataFrame, n: int = config.TOP_N, tz: str = "UTC") -> DataFrame:
    """Per (month, cid), the n heaviest URLs by bytes over the whole month.

    Totals are summed over the month first, so a URL outside every window's
    top list can still rank.
    """
    stats = (
        requests.select(C.month_label("ctime", tz).alias("month"), "cid", C.url_key().alias("url_key"), "bytes")
        .groupBy("month", "cid", "url_key")
        .agg(F.sum("bytes").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("hits"))
    )
    r = top_k(stats, ("month", "cid"), [F.desc("bytes"), F.asc("url_key")], n)
    return r.select("month", "cid", F.col("rank").cast("int"), "url_key", "bytes", "hits")


def monthly_top_ips(requests: DataFrame, n: int = config.TOP_N, tz: str = "UTC") -> DataFrame:
    """Per (month, cid), the n busiest client addresses by requests over the month."""
    hits = (
        requests.select(C.month_label("ctime", tz).alias("month"), "cid", "ip")
        .groupBy("month", "cid", "ip")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return top_ips(hits, n, group=("month", "cid"))


# Reference SQL (DuckDB) for the tests.
_URLS_CTE = REQUESTS_CTE + """, url_stats AS (
  SELECT ctime, cid, split_part(url, '?', 1) AS url_key, SUM(bytes)::BIGINT AS bytes, COUNT(*) AS hits
  FROM requests GROUP BY ctime, cid, split_part(url, '?', 1)
), by_bytes AS (
  SELECT ctime, cid, row_number() OVER (PARTITION BY ctime, cid ORDER BY bytes DESC, url_key)::INT AS rank,
         url_key, bytes, hits FROM url_stats QUALIFY rank <= 25
), by_hits AS (
  SELECT ctime, cid, row_number() OVER (PARTITION BY ctime, cid ORDER BY hits DESC, url_key)::INT AS rank,
         url_key, bytes, hits FROM url_stats QUALIFY rank <= 25
)
"""

URL_STATS_SQL = _URLS_CTE + "SELECT * FROM url_stats"
TOP_URLS_BY_BYTES_SQL = _URLS_CTE + "SELECT * FROM by_bytes"
TOP_URLS_BY_HITS_SQL = _URLS_CTE + "SELECT * FROM by_hits"


def _json_list_sql(key: str, value_sql: str) -> str:
    return f"'[' || string_agg('[' || to_json({key}) || ',' || {value_sql} || ']', ',' ORDER BY rank) || ']'"


TOP_URL_REPORT_SQL = _URLS_CTE + f""", jb AS (
  SELECT ctime, cid, {_json_list_sql('url_key', "'[' || bytes || ',' || hits || ']'")} AS topurlbytraffic
  FROM by_bytes GROUP BY ctime, cid
), jh AS (
  SELECT ctime, cid, {_json_list_sql('url_key', "'[' || bytes || ',' || hits || ']'")} AS topurlbycount
  FROM by_hits GROUP BY ctime, cid
)
SELECT jb.cid, jb.ctime, topurlbytraffic, topurlbycount FROM jb JOIN jh USING (ctime, cid)"""

_IPS_CTE = REQUESTS_CTE + """, ip_hits AS (
  SELECT ctime, cid, ip, COUNT(*) AS hits, SUM(bytes)::BIGINT AS bytes FROM requests GROUP BY ctime, cid, ip
), top_ips AS (
  SELECT ctime, cid, row_number() OVER (PARTITION BY ctime, cid ORDER BY hits DESC, ip)::INT AS rank, ip, hits
  FROM ip_hits QUALIFY rank <= 25
)
"""

IP_HITS_SQL = _IPS_CTE + "SELECT * FROM ip_hits"
TOP_IPS_SQL = _IPS_CTE + "SELECT * FROM top_ips"

ERROR_TOP_URLS_SQL = REQUESTS_CTE + """, e AS (
  SELECT ctime, cid, split_part(url, '?', 1) AS url_key, COUNT(*) AS errors, SUM(bytes)::BIGINT AS error_bytes
  FROM requests WHERE status LIKE '4%' OR status LIKE '5%' GROUP BY 1, 2, 3
)
SELECT ctime, cid, row_number() OVER (PARTITION BY ctime, cid ORDER BY errors DESC, url_key)::INT AS rank,
       url_key, errors, error_bytes FROM e QUALIFY rank <= 25"""

CACHE_MISS_TOP_URLS_SQL = REQUESTS_CTE + """, m AS (
  SELECT ctime, cid, split_part(url, '?', 1) AS url_key, SUM(bytes)::BIGINT AS miss_bytes, COUNT(*) AS miss_hits
  FROM requests WHERE cache_status = 'miss' GROUP BY 1, 2, 3
)
SELECT ctime, cid, row_number() OVER (PARTITION BY ctime, cid ORDER BY miss_bytes DESC, url_key)::INT AS rank,
       url_key, miss_bytes, miss_hits FROM m QUALIFY rank <= 25"""

MONTHLY_TOP_URLS_SQL = REQUESTS_CTE + """, m AS (
  SELECT strftime(make_timestamp(ctime * 1000000), '%Y%m') AS month, cid, split_part(url, '?', 1) AS url_key,
         SUM(bytes)::BIGINT AS bytes, COUNT(*) AS hits
  FROM requests GROUP BY 1, 2, 3
)
SELECT month, cid, row_number() OVER (PARTITION BY month, cid ORDER BY bytes DESC, url_key)::INT AS rank,
       url_key, bytes, hits FROM m QUALIFY rank <= 25"""

MONTHLY_TOP_IPS_SQL = REQUESTS_CTE + """, m AS (
  SELECT strftime(make_timestamp(ctime * 1000000), '%Y%m') AS month, cid, ip, COUNT(*) AS hits
  FROM requests GROUP BY 1, 2, 3
)
SELECT month, cid, row_number() OVER (PARTITION BY month, cid ORDER BY hits DESC, ip)::INT AS rank, ip, hits
FROM m QUALIFY rank <= 25"""
