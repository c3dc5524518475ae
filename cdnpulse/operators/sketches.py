"""Bounded-memory estimates: distinct counts, heavy hitters and size quantiles.

Each estimate is a sketch of fixed size per group. Tasks merge their sketches, so neither
the shuffle nor any task's memory grows with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnpulse.functions import columns as C

# HyperLogLog registers as a power of two: a standard error of 0.8 %, and exact for small groups.
DISTINCT_REGISTERS = 14
# Values that a heavy-hitter sketch tracks: counts are off by about 0.01 % of the group at most.
TRACKED = 20_000
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_count(df: DataFrame, group, value: str, out: str) -> DataFrame:
    """Requests and the estimated number of distinct `value`s per group."""
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(value, DISTINCT_REGISTERS))
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("requests"), distinct.cast("double").alias(out))


def approx_distinct_ips(requests: DataFrame) -> DataFrame:
    """Distinct client addresses per (ctime, cid), with the request count."""
    return distinct_count(requests.select("ctime", "cid", "ip"), ("ctime", "cid"), "ip", "distinct_ips")


def approx_distinct_objects(requests: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct URLs (query string ignored) per (month, cid), with the request count."""
    urls = requests.select(C.month_label("ctime", tz).alias("month"), "cid", C.url_key().alias("url_key"))
    return distinct_count(urls, ("month", "cid"), "url_key", "distinct_urls")


def approx_heavy_urls(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """URLs holding at least `share` of their customer's requests in a window, in one pass.

    The cut is 5 % below the share, so that a URL at the share is never missed by the
    sketch's error. More than 1 / cut URLs cannot reach it, which bounds the list asked for.
    """
    cut = 0.95 * share
    top = F.expr(f"approx_top_k(url_key, {int(1 / cut) + 15}, {TRACKED})")
    return (
        requests.select("ctime", "cid", C.url_key().alias("url_key"))
        .groupBy("ctime", "cid")
        .agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
        .select("ctime", "cid", "total", F.explode("top").alias("url"))
        .where(F.col("url.count") >= F.col("total") * F.lit(cut))
        .select("ctime", "cid", F.col("url.item").alias("url_key"), F.col("url.count").cast("double").alias("hits_est"))
    )


def approx_size_quantiles(requests: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile bytes of status-200 responses per (ctime, cid)."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        requests.where(C.status_is_200())
        .groupBy("ctime", "cid")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select("ctime", "cid", "requests", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"), F.get("q", 2).alias("p99"))
    )
