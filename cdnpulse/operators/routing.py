"""Routing raw lines to delivery tags, and per-tag traffic.

All of these are narrow transformations (filters and projections) except the
per-host and per-tag aggregations, which run partial before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.operators.parse import REQUESTS_CTE, landing_sql, with_ctime


def kept_tag(tag: Column | str = "tag") -> Column:
    """False for tags never routed: empty, '-', 'pass', or containing 'origin', '.' or 'mozilla'."""
    t = C.col_of(tag)
    keep = ~t.isin(*config.DROPPED_TAGS)
    for part in config.DROPPED_TAG_PARTS:
        keep = keep & ~t.contains(part)
    return keep


def extract_marked_lines(lines: DataFrame, marker: str = config.MARKER) -> DataFrame:
    """Landing lines that contain the marker (case-sensitive), parseable or not."""
    return with_ctime(lines).where(F.col("line").contains(marker)).select("ctime", "seq", "line")


def route_by_tag(requests: DataFrame) -> DataFrame:
    """Each valid request's original line with its (lower-case) tag, junk tags dropped."""
    return requests.where(kept_tag()).select("ctime", "tag", "seq", "line")


# A cache token with no node name: a quote, blanks, `<cache>:<tag>/` and a blank.
_NODELESS = r'(?d)^.*"\s+\S+:(\S+)/ .*$'


def route_mixed_logs(
    lines: DataFrame, marker: str = config.MARKER, marker_tag: str = config.MARKER_TAG
) -> DataFrame:
    """One pass over raw lines: marked lines get `marker_tag`; otherwise a line whose
    cache token has no node name is routed by that token's tag. No id or grammar check."""
    lines = with_ctime(lines)
    # An empty tag is never routed, so it also stands for a line without such a token.
    tag = F.when(F.col("line").contains(marker), F.lit(marker_tag)).otherwise(
        F.regexp_extract(F.lower(F.col("line")), _NODELESS, 1)
    )
    # The optimizer doesn't look through a generator, so the filter on the tag repeats no regex.
    routed = lines.select("ctime", F.explode(F.array(tag)).alias("tag"), "seq", "line")
    return routed.where((F.col("tag") == F.lit(marker_tag)) & F.col("line").contains(marker) | kept_tag())


def tag_host_traffic(requests: DataFrame, tag: str = config.PARTNER_TAG) -> DataFrame:
    """Bytes per host for one delivery tag per window, across all customers."""
    return (
        requests.where(F.col("tag") == F.lit(tag))
        .select("ctime", C.host().alias("host"), "bytes")
        .groupBy("ctime", "host")
        .agg(F.sum("bytes").cast("bigint").alias("bytes"))
    )


def host_traffic_all_tags(requests: DataFrame) -> DataFrame:
    """Bytes and requests per (ctime, tag, host) for every tag, reserved ones included."""
    return (
        requests.select("ctime", "tag", C.host().alias("host"), "bytes")
        .groupBy("ctime", "tag", "host")
        .agg(F.sum("bytes").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("hits"))
    )


def tag_line_counts(requests: DataFrame) -> DataFrame:
    """Routed lines, their bytes and distinct customers per (ctime, tag).

    Distinct customers come from a (ctime, tag, cid) pre-aggregation, so no
    aggregation needs an expanded distinct plan.
    """
    per_cid = (
        requests.where(kept_tag())
        .groupBy("ctime", "tag", "cid")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
    )
    return per_cid.groupBy("ctime", "tag").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("customers"),
    )


# Reference SQL (DuckDB) for the tests.
_KEPT_SQL = ("tag NOT IN ('', '-', 'pass') AND NOT contains(tag, 'origin') AND NOT contains(tag, '.')"
             " AND NOT contains(tag, 'mozilla')")

EXTRACT_MARKED_LINES_SQL = f"WITH {landing_sql()} SELECT ctime, seq, line FROM landing WHERE contains(line, '] \"')"

ROUTE_BY_TAG_SQL = REQUESTS_CTE + f"SELECT ctime, tag, seq, line FROM requests WHERE {_KEPT_SQL}"

_NODELESS_SQL = r"""'.*"[\t\n\x0B\f\r ]+[^\t\n\x0B\f\r ]+:([^\t\n\x0B\f\r ]+)/ .*'"""

ROUTE_MIXED_LOGS_SQL = f"""WITH {landing_sql()}, t AS (
  SELECT ctime, seq, line, contains(line, '] "') AS marked,
         CASE WHEN contains(line, '] "') THEN 'marked'
              WHEN regexp_full_match(lower(line), {_NODELESS_SQL})
              THEN regexp_extract(lower(line), {_NODELESS_SQL}, 1) END AS tag
  FROM landing
)
SELECT ctime, tag, seq, line FROM t WHERE tag IS NOT NULL AND (marked OR ({_KEPT_SQL}))"""

TAG_HOST_TRAFFIC_SQL = REQUESTS_CTE + """SELECT ctime, split_part(url, '/', 1) AS host, SUM(bytes)::BIGINT AS bytes
FROM requests WHERE tag = 'kestrel' GROUP BY 1, 2"""

HOST_TRAFFIC_ALL_TAGS_SQL = REQUESTS_CTE + """SELECT ctime, tag, split_part(url, '/', 1) AS host,
  SUM(bytes)::BIGINT AS bytes, COUNT(*) AS hits FROM requests GROUP BY 1, 2, 3"""

TAG_LINE_COUNTS_SQL = REQUESTS_CTE + f"""SELECT ctime, tag, COUNT(*) AS lines, SUM(bytes)::BIGINT AS bytes,
  COUNT(DISTINCT cid) AS customers FROM requests WHERE {_KEPT_SQL} GROUP BY 1, 2"""
