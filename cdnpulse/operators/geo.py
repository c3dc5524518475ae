"""IP-location lookups and the reports built on them.

The IP-location file maps `a.b.c.d/len` prefixes to labels. After
`load_cidr_table` the remaining prefixes are disjoint, so every address has at
most one covering prefix and the lookup is a range join. A bare range join is
a nested loop; here each prefix is cut into the /16 blocks it touches and the
join is an equi-join on the block with the range as a residual condition. That
adds at most 65,536 rows to the dimension and never duplicates a request.

Spark chooses the join by the measured size of the dimension: a broadcast when it
is small, else a shuffle join on the block, where adaptive execution splits skewed
blocks (hot client addresses).

The location of a request depends only on its address, so reports aggregate
requests per (ctime, cid, ip) first and look up each distinct address once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.operators import bandwidth as bw
from cdnpulse.operators import rankings
from cdnpulse.operators.parse import REQUESTS_CTE

_CIDR_LINE = r"(?s)^(\d+)\.(\d+)\.(\d+)\.(\d+)/(\d+),(.*)$"


def _clear_host_bits(address, prefix_len):
    """The address with its (32 - prefix_len) low bits cleared; longs, so /0 works."""
    host_bits = F.lit(32) - prefix_len
    return F.call_function("shiftleft", F.call_function("shiftright", address, host_bits), host_bits)


def _block_size(prefix_len):
    """Number of addresses of a prefix, 2^(32 - prefix_len), as a long."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - prefix_len)


def parse_ip_lines(ip_lines: DataFrame) -> DataFrame:
    """Every line of the IP file with its parsed prefix, or `ok = false` when malformed.

    Well formed: four decimal octets 0-255, '/', a length 0-32, a comma, then
    the label (the rest of the line, verbatim, possibly empty).
    """
    line = F.col("line")
    matches = line.rlike(_CIDR_LINE)
    octets = [F.regexp_extract(line, _CIDR_LINE, i + 1).try_cast("bigint") for i in range(4)]
    plen = F.regexp_extract(line, _CIDR_LINE, 5).try_cast("int")
    label = F.regexp_extract(line, _CIDR_LINE, 6)
    ok = matches & (plen <= 32)
    for o in octets:
        ok = ok & (o <= 255)
    address = F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16) + F.shiftleft(octets[2], 8) + octets[3]
    network = _clear_host_bits(address, plen)
    return ip_lines.select(
        "line_no",
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, plen).alias("prefix_len"),
        F.when(ok, network).alias("network"),
        F.when(ok, label).alias("label"),
    )


def malformed_ip_lines(ip_lines: DataFrame) -> DataFrame:
    """The lines `load_cidr_table` skips."""
    return parse_ip_lines(ip_lines).where(~F.col("ok")).select("line_no")


def load_cidr_table(ip_lines: DataFrame, observation=None) -> DataFrame:
    """Disjoint labelled prefixes `(prefix_len, network, label)`.

    Host bits are cleared; a repeated prefix keeps the label of its highest
    line number (even an empty one); empty labels are dropped; then every
    prefix covered by a shorter remaining prefix is dropped, so the shortest
    labelled prefix wins. Shadowing is an anti-join against each entry's (at
    most 32) ancestors, not a pairwise comparison. Pass a
    `pyspark.sql.Observation` to receive the counts of lines read and of
    malformed lines skipped once the table is first computed.
    """
    parsed = parse_ip_lines(ip_lines)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(F.col("ok"), F.lit(0)).otherwise(F.lit(1))).alias("malformed"),
        )
    parsed = parsed.where("ok")
    latest = parsed.groupBy("network", "prefix_len").agg(F.max_by("label", "line_no").alias("label"))
    kept = latest.where(F.col("label") != F.lit(""))
    ancestors = kept.select(
        "network",
        "prefix_len",
        F.explode(F.sequence(F.lit(0), F.col("prefix_len") - 1)).alias("a_len"),
    ).where(F.col("prefix_len") > 0)
    ancestors = ancestors.select(
        "network",
        "prefix_len",
        "a_len",
        _clear_host_bits(F.col("network"), F.col("a_len")).alias("a_net"),
    )
    keys = kept.select(F.col("network").alias("k_net"), F.col("prefix_len").alias("k_len"))
    shadowed = ancestors.join(
        keys, (ancestors.a_net == keys.k_net) & (ancestors.a_len == keys.k_len), "left_semi"
    ).select("network", "prefix_len")
    return kept.join(shadowed, ["network", "prefix_len"], "left_anti").select(
        F.col("prefix_len").cast("int"), F.col("network").cast("bigint"), "label"
    )


def geo_ranges(cidr: DataFrame) -> DataFrame:
    """Prefixes as address ranges, one row per /16 block each range touches."""
    last = F.col("network") + _block_size(F.col("prefix_len")) - F.lit(1)
    return cidr.select(
        F.col("network").alias("lo"),
        last.alias("hi"),
        "label",
    ).select(
        F.explode(F.sequence(F.shiftright("lo", 16), F.shiftright("hi", 16))).alias("block"),
        "lo",
        "hi",
        "label",
    )


def attach_labels(
    df: DataFrame,
    cidr: DataFrame,
    ip_col: str = "ip",
) -> DataFrame:
    """Left-joins `label` of the covering prefix to each row (null when none or
    when an octet exceeds 255). Row count is unchanged."""
    ranges = geo_ranges(cidr)
    num = df.withColumn("_ipnum", C.ipv4_number(ip_col)).withColumn("_block", F.shiftright("_ipnum", 16))
    joined = num.join(
        ranges,
        (num["_block"] == ranges["block"]) & num["_ipnum"].between(ranges["lo"], ranges["hi"]),
        "left",
    )
    return joined.select(*df.columns, F.col("label"))


def geo_join(requests: DataFrame, cidr: DataFrame) -> DataFrame:
    """Each request with the label of the prefix covering its client address, or null."""
    cols = requests.select("seq", "ctime", "cid", "ip", "bytes")
    return attach_labels(cols, cidr, "ip")


def labelled_ip_hits(requests: DataFrame, cidr: DataFrame) -> DataFrame:
    """Hits and bytes per (ctime, cid, ip) with the address's label."""
    return attach_labels(rankings.ip_hits(requests), cidr, "ip")


def area_traffic_from_hits(
    labelled_hits: DataFrame, home: str = config.HOME_COUNTRY, other: str = config.OTHER_AREA
) -> DataFrame:
    """Bytes per (ctime, cid, area), plus 'all' rows over all customers. The area is
    the whole label for `home`-country addresses and `other` for the rest."""
    measures = ["bytes"] + (["hits"] if "hits" in labelled_hits.columns else [])
    areas = labelled_hits.select("ctime", "cid", C.area_of("label", home, other).alias("area"), *measures)
    return bw.with_platform_groups(
        areas, ("ctime", "cid", "area"), [F.sum(m).cast("bigint").alias(m) for m in measures]
    ).select("ctime", "cid", "area", *measures)


def area_traffic(
    requests: DataFrame,
    cidr: DataFrame,
    home: str = config.HOME_COUNTRY,
    other: str = config.OTHER_AREA,
) -> DataFrame:
    """Bytes per home-country label per (ctime, cid); foreign and unknown fold into one area."""
    areas = area_traffic_from_hits(labelled_ip_hits(requests, cidr), home, other)
    return areas.select("ctime", "cid", "area", "bytes")


def ip_area_report_from(ip_hits: DataFrame, areas: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """Top addresses and bytes per area as JSON per (cid, ctime), plus 'all'.

    `iptop` is the ranked [ip, hits] list ('all' gets [["",0]]); `iparea` lists
    every area of the row as [area, bytes], by bytes descending then area.
    """
    key = ("ctime", "cid")
    # Both lists carry both measures (requests and bytes per address), so the
    # per-address aggregate under them is one computation, not two.
    top_rows = rankings.top_k(ip_hits, key, [F.desc("hits"), F.asc("ip")], n)
    top = rankings.ranked_json(top_rows, key, "ip", "hits", "iptop", carry=["bytes"])
    ranked_areas = areas.withColumn("rank", F.struct(-F.col("bytes"), F.col("area")))
    area_json = rankings.ranked_json(ranked_areas, key, "area", "bytes", "iparea", carry=["hits"])
    placeholder = F.lit('[["",0]]')
    return area_json.join(top, ["ctime", "cid"], "left").select(
        "cid",
        "ctime",
        F.when(F.col("cid") == F.lit(config.ALL_CID), placeholder).otherwise(F.col("iptop")).alias("iptop"),
        "iparea",
    )


def ip_area_report(
    requests: DataFrame, cidr: DataFrame, n: int = config.TOP_N
) -> DataFrame:
    # Both lists start from the same labelled per-address rows, so their plans
    # share one shape below the fork and Spark can compute the rows once.
    labelled = attach_labels(rankings.ip_hits(requests), cidr, "ip")
    return ip_area_report_from(labelled, area_traffic_from_hits(labelled), n)


def unmatched_ip_report(
    requests: DataFrame, cidr: DataFrame
) -> DataFrame:
    """Per (ctime, cid): requests, bytes and distinct addresses with no location, and
    their share of the customer's requests in the window."""
    lab = labelled_ip_hits(requests, cidr)
    miss = F.col("label").isNull()
    agg = lab.groupBy("ctime", "cid").agg(
        F.sum(F.when(miss, F.col("hits")).otherwise(F.lit(0))).cast("bigint").alias("requests"),
        F.sum(F.when(miss, F.col("bytes")).otherwise(F.lit(0))).cast("bigint").alias("bytes"),
        F.sum(F.when(miss, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("distinct_ips"),
        F.sum("hits").cast("bigint").alias("_all"),
    )
    return agg.where(F.col("requests") > 0).select(
        "ctime",
        "cid",
        "requests",
        "bytes",
        "distinct_ips",
        (F.col("requests") / F.col("_all")).cast("double").alias("share"),
    )


def _home(labelled: DataFrame) -> DataFrame:
    return labelled.where(C.label_country("label") == F.lit(config.HOME_COUNTRY))


def province_traffic(requests: DataFrame, cidr: DataFrame) -> DataFrame:
    """Platform bytes and requests per home-country province (second label field) per window."""
    lab = _home(labelled_ip_hits(requests, cidr))
    return (
        lab.select("ctime", C.label_field("label", 1).alias("province"), "bytes", "hits")
        .groupBy("ctime", "province")
        .agg(F.sum("bytes").cast("bigint").alias("bytes"), F.sum("hits").cast("bigint").alias("hits"))
    )


def isp_traffic_share(
    requests: DataFrame, cidr: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Monthly home-country bytes per ISP (label text after its third comma) and share."""
    lab = _home(labelled_ip_hits(requests, cidr))
    isp = F.regexp_extract("label", r"(?s)^[^,]*,[^,]*,[^,]*,(.*)$", 1)
    per_isp = (
        lab.select(C.month_label("ctime", tz).alias("month"), isp.alias("isp"), "bytes")
        .groupBy("month", "isp")
        .agg(F.sum("bytes").cast("bigint").alias("bytes"))
    )
    totals = per_isp.groupBy("month").agg(F.sum("bytes").alias("_total"))
    return per_isp.join(totals, "month").select(
        "month", "isp", "bytes", F.try_divide(F.col("bytes"), F.col("_total")).cast("double").alias("share")
    )


# Reference SQL (DuckDB) for the tests. The range join is written directly.
_CIDR_CTE = r"""cidr_parsed AS (
  SELECT line_no,
         regexp_extract(line, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)/([0-9]+),((?s:.*))$',
                        ['a', 'b', 'c', 'd', 'len', 'label']) AS g
  FROM ip_lines
  WHERE regexp_matches(line, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)/([0-9]+),((?s:.*))$')
), cidr_ok AS (
  SELECT line_no, TRY_CAST(g.len AS INTEGER) AS prefix_len,
         (TRY_CAST(g.a AS BIGINT) << 24) + (TRY_CAST(g.b AS BIGINT) << 16)
           + (TRY_CAST(g.c AS BIGINT) << 8) + TRY_CAST(g.d AS BIGINT) AS address, g.label AS label
  FROM cidr_parsed
  WHERE TRY_CAST(g.a AS BIGINT) <= 255 AND TRY_CAST(g.b AS BIGINT) <= 255 AND TRY_CAST(g.c AS BIGINT) <= 255
    AND TRY_CAST(g.d AS BIGINT) <= 255 AND TRY_CAST(g.len AS INTEGER) <= 32
), cidr_latest AS (
  SELECT (address >> (32 - prefix_len)) << (32 - prefix_len) AS network, prefix_len,
         arg_max(label, line_no) AS label
  FROM cidr_ok GROUP BY 1, 2
), cidr_kept AS (SELECT * FROM cidr_latest WHERE label <> ''),
cidr AS (
  SELECT k.prefix_len, k.network, k.label FROM cidr_kept k
  WHERE NOT EXISTS (
    SELECT 1 FROM cidr_kept s
    WHERE s.prefix_len < k.prefix_len
      AND (k.network >> (32 - s.prefix_len)) << (32 - s.prefix_len) = s.network)
)"""

_GEO_CTE = REQUESTS_CTE + ", " + _CIDR_CTE + r""", req_ip AS (
  SELECT *, CASE WHEN len(string_split(ip, '.')) = 4
                  AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) <= 255
                  AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) <= 255
                  AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) <= 255
                  AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) <= 255
             THEN (TRY_CAST(string_split(ip, '.')[1] AS BIGINT) << 24)
                + (TRY_CAST(string_split(ip, '.')[2] AS BIGINT) << 16)
                + (TRY_CAST(string_split(ip, '.')[3] AS BIGINT) << 8)
                + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ipnum
  FROM requests
), located AS (
  SELECT r.seq, r.ctime, r.cid, r.ip, r.bytes, c.label
  FROM req_ip r LEFT JOIN cidr c
    ON r.ipnum BETWEEN c.network AND c.network + (CAST(1 AS BIGINT) << (32 - c.prefix_len)) - 1
), areas_cid AS (
  SELECT ctime, cid, CASE WHEN split_part(label, ',', 1) = '中国' THEN label ELSE '其他' END AS area,
         SUM(bytes)::BIGINT AS bytes
  FROM located GROUP BY 1, 2, 3
), areas AS (
  SELECT * FROM areas_cid
  UNION ALL
  SELECT ctime, 'all', area, SUM(bytes)::BIGINT FROM areas_cid GROUP BY ctime, area
)
"""

LOAD_CIDR_TABLE_SQL = "WITH " + _CIDR_CTE + " SELECT prefix_len, network, label FROM cidr"

GEO_JOIN_SQL = _GEO_CTE + "SELECT * FROM located"

AREA_TRAFFIC_SQL = _GEO_CTE + "SELECT * FROM areas"

IP_AREA_REPORT_SQL = _GEO_CTE + """, ip_hits AS (
  SELECT ctime, cid, ip, COUNT(*) AS hits FROM requests GROUP BY 1, 2, 3
), top_ips AS (
  SELECT ctime, cid, row_number() OVER (PARTITION BY ctime, cid ORDER BY hits DESC, ip) AS rank, ip, hits
  FROM ip_hits QUALIFY rank <= 25
), iptop AS (
  SELECT ctime, cid, '[' || string_agg('[' || to_json(ip) || ',' || hits || ']', ',' ORDER BY rank) || ']' AS iptop
  FROM top_ips GROUP BY 1, 2
), iparea AS (
  SELECT ctime, cid,
         '[' || string_agg('[' || to_json(area) || ',' || bytes || ']', ',' ORDER BY bytes DESC, area) || ']' AS iparea
  FROM areas GROUP BY 1, 2
)
SELECT a.cid, a.ctime, CASE WHEN a.cid = 'all' THEN '[["",0]]' ELSE i.iptop END AS iptop, a.iparea
FROM iparea a LEFT JOIN iptop i USING (ctime, cid)"""

UNMATCHED_IP_REPORT_SQL = _GEO_CTE + """SELECT ctime, cid,
  COUNT(*) FILTER (WHERE label IS NULL) AS requests,
  COALESCE(SUM(bytes) FILTER (WHERE label IS NULL), 0)::BIGINT AS bytes,
  COUNT(DISTINCT ip) FILTER (WHERE label IS NULL) AS distinct_ips,
  (COUNT(*) FILTER (WHERE label IS NULL))::DOUBLE / COUNT(*) AS share
FROM located GROUP BY ctime, cid HAVING COUNT(*) FILTER (WHERE label IS NULL) > 0"""

PROVINCE_TRAFFIC_SQL = _GEO_CTE + """SELECT ctime, split_part(label, ',', 2) AS province,
  SUM(bytes)::BIGINT AS bytes, COUNT(*) AS hits
FROM located WHERE split_part(label, ',', 1) = '中国' GROUP BY 1, 2"""

ISP_TRAFFIC_SHARE_SQL = _GEO_CTE + r""", isp AS (
  SELECT strftime(make_timestamp(ctime * 1000000), '%Y%m') AS month,
         COALESCE(regexp_extract(label, '^[^,]*,[^,]*,[^,]*,((?s:.*))$', 1), '') AS isp, SUM(bytes)::BIGINT AS bytes
  FROM located WHERE split_part(label, ',', 1) = '中国' GROUP BY 1, 2
)
SELECT month, isp, bytes, bytes::DOUBLE / SUM(bytes) OVER (PARTITION BY month) AS share FROM isp"""
