"""Traffic and error counters per customer and window, and the bandwidth report.

All counters are plain sums, so every aggregation here runs partial (map-side)
before its shuffle; a hot customer costs one partial row per task, not a hot
reducer. The platform row 'all' comes from a second grouping set of the same
aggregation, so the requests are read and parsed once for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.operators.parse import REQUESTS_CTE

KEY = ("ctime", "cid")

EDGE_FIELDS = ("edge_bytes", "edge_hits", "pass_bytes", "pass_hits", "miss_bytes", "miss_hits")
UP_FIELDS = ("up_bytes", "up_hits", "up_miss_bytes", "up_miss_hits")
EDGE_CODE_FIELDS = tuple("edge_" + name for name, _, _ in config.ERROR_SLOTS)
UP_CODE_FIELDS = tuple("up_" + name for name, _, _ in config.ERROR_SLOTS)
ALL_COUNTERS = EDGE_FIELDS + EDGE_CODE_FIELDS + UP_FIELDS + UP_CODE_FIELDS


def _sum_if(cond: Column, value: Column | str = "bytes") -> Column:
    return F.sum(F.when(cond, C.col_of(value)).otherwise(F.lit(0))).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _edge_aggs() -> list[Column]:
    edge = C.is_edge()
    is_pass = F.col("cache_status") == F.lit("pass")
    is_miss = F.col("cache_status") == F.lit("miss")
    return [
        _sum_if(edge).alias("edge_bytes"),
        _count_if(edge).alias("edge_hits"),
        _sum_if(edge & is_pass).alias("pass_bytes"),
        _count_if(edge & is_pass).alias("pass_hits"),
        _sum_if(edge & is_miss).alias("miss_bytes"),
        _count_if(edge & is_miss).alias("miss_hits"),
    ]


def _up_aggs() -> list[Column]:
    up = C.is_upper()
    is_miss = F.col("cache_status") == F.lit("miss")
    return [
        _sum_if(up).alias("up_bytes"),
        _count_if(up).alias("up_hits"),
        _sum_if(up & is_miss).alias("up_miss_bytes"),
        _count_if(up & is_miss).alias("up_miss_hits"),
    ]


def _code_aggs() -> list[Column]:
    # An error counts on the edge side only for an edge row with bytes > 0;
    # every other row, a zero-byte edge error included, counts on the up side.
    edge_side = C.is_edge() & (F.col("bytes") > 0)
    out = []
    for name, kind, value in config.ERROR_SLOTS:
        out.append(_count_if(edge_side & C.error_slot_condition(kind, value)).alias("edge_" + name))
    for name, kind, value in config.ERROR_SLOTS:
        out.append(_count_if(~edge_side & C.error_slot_condition(kind, value)).alias("up_" + name))
    return out


def edge_traffic(requests: DataFrame) -> DataFrame:
    """Edge-tier bytes and hits per (ctime, cid): total, 'pass' and 'miss'."""
    return (
        requests.where(C.is_edge())
        .groupBy(*KEY)
        .agg(*_edge_aggs())
    )


def upper_traffic(requests: DataFrame) -> DataFrame:
    """Upper-tier bytes and hits per (ctime, cid): total and 'miss'."""
    return requests.where(C.is_upper()).groupBy(*KEY).agg(*_up_aggs())


def error_counts(requests: DataFrame) -> DataFrame:
    """5xx, 502, 503, 504, 4xx, 403 and 404 counts per (ctime, cid) for each side."""
    codes = _code_aggs()
    return requests.groupBy(*KEY).agg(*codes).select(*KEY, *EDGE_CODE_FIELDS, *UP_CODE_FIELDS)


def bandwidth_counters(requests: DataFrame) -> DataFrame:
    """All 24 counters per (ctime, cid) in one aggregation, zero where nothing qualifies."""
    return requests.groupBy(*KEY).agg(*_edge_aggs(), *_code_aggs(), *_up_aggs())


def with_platform_rows(per_customer: DataFrame, counters, key=KEY, cid_col="cid") -> DataFrame:
    """Appends one 'all' row per remaining key, summed from the customer rows."""
    others = [k for k in key if k != cid_col]
    totals = per_customer.groupBy(*others).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counters]
    )
    totals = totals.select(*others, F.lit(config.ALL_CID).alias(cid_col), *counters)
    return per_customer.select(*others, cid_col, *counters).unionByName(totals)


def pack_bandwidth(counters: DataFrame) -> DataFrame:
    """Packs the 24 counter columns into the report's four arrays."""
    return counters.select(
        "cid",
        "ctime",
        F.array(*EDGE_FIELDS).alias("edge"),
        F.array(*EDGE_CODE_FIELDS).alias("edgecode"),
        F.array(*UP_FIELDS).alias("up"),
        F.array(*UP_CODE_FIELDS).alias("upcode"),
    )


def with_platform_groups(df: DataFrame, key, aggs, cid_col: str = "cid") -> DataFrame:
    """Aggregates per `key` and, in the same pass, per `key` without the customer,
    labelling those rows 'all' (grouping sets: one scan, partial aggregation)."""
    others = [k for k in key if k != cid_col]
    out = df.groupingSets([list(key), others], *key).agg(*aggs, F.grouping(cid_col).alias("_platform"))
    cid = F.when(F.col("_platform") == 1, F.lit(config.ALL_CID)).otherwise(F.col(cid_col))
    return out.withColumn(cid_col, cid).drop("_platform")


def bandwidth_report(requests: DataFrame) -> DataFrame:
    """The bandwidth report: four counter arrays per (cid, ctime), plus 'all' per window."""
    counters = with_platform_groups(requests, KEY, [*_edge_aggs(), *_code_aggs(), *_up_aggs()])
    return pack_bandwidth(counters)


def unpack_bandwidth(report: DataFrame) -> DataFrame:
    """The four arrays of a bandwidth table back to 24 counter columns (null slots stay null)."""
    cols = []
    for arr, names in (("edge", EDGE_FIELDS), ("edgecode", EDGE_CODE_FIELDS), ("up", UP_FIELDS), ("upcode", UP_CODE_FIELDS)):
        for i, n in enumerate(names):
            cols.append(F.try_element_at(arr, F.lit(i + 1)).alias(n))
    extra = [c for c in report.columns if c not in ("edge", "edgecode", "up", "upcode")]
    return report.select(*extra, *cols)


def cache_hit_ratio(requests: DataFrame) -> DataFrame:
    """Edge hit ratios per (ctime, cid), by bytes and by requests; only 'miss' is a miss."""
    e = edge_traffic(requests)
    return e.select(
        *KEY,
        F.when(F.col("edge_bytes") != 0, (F.col("edge_bytes") - F.col("miss_bytes")) / F.col("edge_bytes"))
        .cast("double")
        .alias("byte_hit_ratio"),
        ((F.col("edge_hits") - F.col("miss_hits")) / F.col("edge_hits")).cast("double").alias("request_hit_ratio"),
    )


def cache_status_mix(requests: DataFrame) -> DataFrame:
    """Requests and bytes per cache status and tier per (ctime, cid), with each
    status's share of the tier's requests, to watch hit, miss, expired and
    refresh behaviour per customer."""
    per_status = requests.groupBy(*KEY, C.tier().alias("tier"), "cache_status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")
    )
    tier_total = F.sum("requests").over(Window.partitionBy(*KEY, "tier"))
    return per_status.withColumn("share", (F.col("requests") / tier_total).cast("double"))


def rollup_bandwidth(report: DataFrame, interval: int = 3600, time_col: str = "hour") -> DataFrame:
    """Rolls a bandwidth report up to longer windows by slot-wise sums per cid.

    The 'all' rows roll up like any customer, so they stay the sums of the
    customer rows of the longer window.
    """
    counters = unpack_bandwidth(report.select("cid", "ctime", "edge", "edgecode", "up", "upcode"))
    rolled = counters.withColumn(time_col, C.window_start("ctime", interval)).groupBy("cid", time_col).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ALL_COUNTERS]
    )
    return rolled.select(
        "cid",
        time_col,
        F.array(*EDGE_FIELDS).alias("edge"),
        F.array(*EDGE_CODE_FIELDS).alias("edgecode"),
        F.array(*UP_FIELDS).alias("up"),
        F.array(*UP_CODE_FIELDS).alias("upcode"),
    )


# Reference SQL (DuckDB) for the tests.

_EDGE_SQL = """SUM(CASE WHEN node_role <> 'm' THEN bytes ELSE 0 END)::BIGINT AS edge_bytes,
  SUM(CASE WHEN node_role <> 'm' THEN 1 ELSE 0 END)::BIGINT AS edge_hits,
  SUM(CASE WHEN node_role <> 'm' AND cache_status = 'pass' THEN bytes ELSE 0 END)::BIGINT AS pass_bytes,
  SUM(CASE WHEN node_role <> 'm' AND cache_status = 'pass' THEN 1 ELSE 0 END)::BIGINT AS pass_hits,
  SUM(CASE WHEN node_role <> 'm' AND cache_status = 'miss' THEN bytes ELSE 0 END)::BIGINT AS miss_bytes,
  SUM(CASE WHEN node_role <> 'm' AND cache_status = 'miss' THEN 1 ELSE 0 END)::BIGINT AS miss_hits"""

_UP_SQL = """SUM(CASE WHEN node_role = 'm' THEN bytes ELSE 0 END)::BIGINT AS up_bytes,
  SUM(CASE WHEN node_role = 'm' THEN 1 ELSE 0 END)::BIGINT AS up_hits,
  SUM(CASE WHEN node_role = 'm' AND cache_status = 'miss' THEN bytes ELSE 0 END)::BIGINT AS up_miss_bytes,
  SUM(CASE WHEN node_role = 'm' AND cache_status = 'miss' THEN 1 ELSE 0 END)::BIGINT AS up_miss_hits"""


def _codes_sql(side: str) -> str:
    cond = "(node_role <> 'm' AND bytes > 0)" if side == "edge" else "NOT (node_role <> 'm' AND bytes > 0)"
    tests = {
        "5xx": "status LIKE '5%'", "502": "status = '502'", "503": "status = '503'", "504": "status = '504'",
        "4xx": "status LIKE '4%'", "403": "status = '403'", "404": "status = '404'",
    }
    return ",\n  ".join(
        f"SUM(CASE WHEN {cond} AND {t} THEN 1 ELSE 0 END)::BIGINT AS {side}_{n}" for n, t in tests.items()
    )


EDGE_TRAFFIC_SQL = REQUESTS_CTE + f"SELECT ctime, cid, {_EDGE_SQL} FROM requests WHERE node_role <> 'm' GROUP BY ctime, cid"

UPPER_TRAFFIC_SQL = REQUESTS_CTE + f"SELECT ctime, cid, {_UP_SQL} FROM requests WHERE node_role = 'm' GROUP BY ctime, cid"

ERROR_COUNTS_SQL = REQUESTS_CTE + f"""SELECT ctime, cid, {_codes_sql('edge')},
  {_codes_sql('up')} FROM requests GROUP BY ctime, cid"""

def counters_sql(requests_cte: str = REQUESTS_CTE) -> str:
    """CTEs `per_cid`, `counters` (with 'all') and `report` over a requests CTE."""
    return requests_cte + f""", per_cid AS (
  SELECT ctime, cid, {_EDGE_SQL}, {_codes_sql('edge')}, {_UP_SQL}, {_codes_sql('up')}
  FROM requests GROUP BY ctime, cid
), counters AS (
  SELECT * FROM per_cid
  UNION ALL
  SELECT ctime, 'all', {", ".join(f"SUM({c})::BIGINT" for c in ALL_COUNTERS)}
  FROM per_cid GROUP BY ctime
), report AS (
  SELECT cid, ctime, [{", ".join(EDGE_FIELDS)}] AS edge, [{", ".join(EDGE_CODE_FIELDS)}] AS edgecode,
         [{", ".join(UP_FIELDS)}] AS up, [{", ".join(UP_CODE_FIELDS)}] AS upcode
  FROM counters
)
"""


_COUNTERS_CTE = counters_sql()

BANDWIDTH_REPORT_SQL = _COUNTERS_CTE + "SELECT * FROM report"

HOURLY_BANDWIDTH_ROLLUP_SQL = _COUNTERS_CTE + f""", hourly AS (
  SELECT cid, ctime - ctime % 3600 AS hour, {", ".join(f"SUM({c})::BIGINT AS {c}" for c in ALL_COUNTERS)}
  FROM counters GROUP BY cid, ctime - ctime % 3600
)
SELECT cid, hour, [{", ".join(EDGE_FIELDS)}] AS edge, [{", ".join(EDGE_CODE_FIELDS)}] AS edgecode,
       [{", ".join(UP_FIELDS)}] AS up, [{", ".join(UP_CODE_FIELDS)}] AS upcode
FROM hourly"""

CACHE_HIT_RATIO_SQL = REQUESTS_CTE + f""", e AS (
  SELECT ctime, cid, {_EDGE_SQL} FROM requests WHERE node_role <> 'm' GROUP BY ctime, cid
)
SELECT ctime, cid,
  CASE WHEN edge_bytes <> 0 THEN (edge_bytes - miss_bytes)::DOUBLE / edge_bytes END AS byte_hit_ratio,
  (edge_hits - miss_hits)::DOUBLE / edge_hits AS request_hit_ratio
FROM e"""

CACHE_STATUS_MIX_SQL = REQUESTS_CTE + """, m AS (
  SELECT ctime, cid, CASE WHEN node_role = 'm' THEN 'up' ELSE 'edge' END AS tier, cache_status,
         COUNT(*) AS requests, SUM(bytes)::BIGINT AS bytes
  FROM requests GROUP BY 1, 2, 3, 4
)
SELECT *, requests::DOUBLE / SUM(requests) OVER (PARTITION BY ctime, cid, tier) AS share FROM m"""
