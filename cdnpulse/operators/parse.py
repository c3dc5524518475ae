"""Windows, parsing and validation: landing lines to the typed request table.

Every report starts from `filter_valid_requests(parse_access_logs(...))`.
Landing lines are `(seq, arrival, line, ...)`; `ctime` comes from `arrival`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.functions.grammar import DUCKDB_LOG_PATTERN, FIELDS, broken_field, split_fields

REQUEST_COLUMNS = (
    "seq",
    "ctime",
    "ip",
    "url",
    "cache_status",
    "tag",
    "node_role",
    "status",
    "bytes",
    "cid",
    "line",
)

# A histogram with a bin for each value is an exact count. One pass can tell this many windows apart, 19 years of them.
COUNTED_WINDOWS = 2_000_000

# Reasons a landing line is not a request, in the order they are checked.
REJECT_REASONS = ("empty", "overflow", "no_match", "bad_cid")


def assign_windows(
    lines: DataFrame, interval: int = config.WINDOW_SECONDS, tz: str = "UTC"
) -> DataFrame:
    """Adds `ctime` (epoch-aligned window start), `window` and `month` labels.

    Time comes from the folder minute (`arrival`), never from inside the line.
    """
    if interval <= 0 or interval % 60:
        raise ValueError("interval must be a positive multiple of 60 seconds")
    ctime = C.window_start("arrival", interval)
    return lines.withColumn("ctime", ctime).select(
        "*",
        C.window_label("ctime", tz).alias("window"),
        C.month_label("ctime", tz).alias("month"),
    )


def with_ctime(lines: DataFrame, interval: int = config.WINDOW_SECONDS) -> DataFrame:
    """Adds only `ctime`, for callers that need no labels."""
    if "ctime" in lines.columns:
        return lines
    return lines.withColumn("ctime", C.window_start("arrival", interval))


def _matched(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Runs the grammar once per line and exposes its pieces.

    The split array is produced by a generator, which the optimizer does not
    look through, so filters on it are not rewritten into extra regex copies.
    """
    parts = split_fields(F.lower(F.col("line")))
    return lines.select(*keep, F.explode(F.array(parts)).alias("_parts"))


def _fields(parts: str = "_parts") -> list:
    p = F.col(parts)
    out = []
    for i, name in enumerate(FIELDS):
        out.append(F.get(p, i + 1).alias(name))
    return out


def parse_access_logs(
    lines: DataFrame, interval: int = config.WINDOW_SECONDS, counts: Observation | str | None = None
) -> DataFrame:
    """Typed request rows of the lines that match the access-log grammar.

    The line is lower-cased before matching and kept in its original case in
    `line`. A byte count that does not fit a long rejects the line. `status`
    stays text. Customer ids of any length are kept.

    With `counts`, the pass also counts all lines and, per window, those that
    don't parse: read them with `unparsed_counts` once the result is computed. A name
    instead of an observation hands them to the session's query listeners and event log.
    """
    lines = with_ctime(lines, interval)
    m = _matched(lines, ["seq", "ctime", "line"])
    if counts is not None:
        failed = (F.size("_parts") != 9) | F.get("_parts", 7).try_cast("bigint").isNull()
        by_window = F.histogram_numeric(F.when(failed, F.col("ctime")), F.lit(COUNTED_WINDOWS))
        m = m.observe(counts, F.count(F.lit(1)).alias("lines"), by_window.alias("unparsed"))
    m = m.where(F.size("_parts") == 9)
    typed = m.select("seq", "ctime", "line", *_fields())
    return typed.select(
        "seq",
        "ctime",
        "ip",
        "url",
        "cache_status",
        "tag",
        "node_role",
        "status",
        F.col("bytes_text").try_cast("bigint").alias("bytes"),
        "cid",
        "line",
    ).where(F.col("bytes").isNotNull())


def unparsed_counts(counts: Observation) -> dict[int, int]:
    """Per window the lines that `parse_access_logs` dropped; windows without any are left out."""
    found: dict[int, int] = {}
    for bin in counts.get["unparsed"] or []:  # a window may have several bins, one for each task
        found[int(bin.x)] = found.get(int(bin.x), 0) + int(bin.y)
    return found


def filter_valid_requests(parsed: DataFrame, cid_length: int = config.CID_LENGTH) -> DataFrame:
    """Keeps rows whose customer id has exactly `cid_length` characters."""
    return parsed.where(F.length("cid") == F.lit(cid_length))


def requests_from_lines(
    lines: DataFrame,
    interval: int = config.WINDOW_SECONDS,
    cid_length: int = config.CID_LENGTH,
) -> DataFrame:
    """Landing lines to valid requests: the grammar, the byte range and the
    customer-id check as one filter.

    One filter keeps the plan shape the same wherever the requests are used,
    so Spark recognises two branches over the same requests as one
    computation and reuses its shuffle instead of parsing twice.
    """
    lines = with_ctime(lines, interval)
    m = _matched(lines, ["seq", "ctime", "line"])
    # Stating the not-null constraint up front leaves the optimizer nothing to
    # infer and prepend, so every branch keeps exactly this filter.
    valid = (
        F.col("_parts").isNotNull()
        & (F.size("_parts") == 9)
        & F.get("_parts", 7).try_cast("bigint").isNotNull()
        & (F.length(F.get("_parts", 8)) == F.lit(cid_length))
    )
    typed = m.where(valid).select("seq", "ctime", "line", *_fields())
    return typed.select(
        "seq",
        "ctime",
        "ip",
        "url",
        "cache_status",
        "tag",
        "node_role",
        "status",
        F.col("bytes_text").try_cast("bigint").alias("bytes"),
        "cid",
        "line",
    )


def classify_lines(
    lines: DataFrame,
    interval: int = config.WINDOW_SECONDS,
    cid_length: int = config.CID_LENGTH,
    keep: tuple[str, ...] = ("seq", "ctime", "file_path", "line"),
) -> DataFrame:
    """Every landing line with its `reason`: null for a request, else one of
    'empty', 'overflow', 'no_match', 'bad_cid' (checked in that order).

    One regex pass per line serves both the requests and the rejects.
    """
    lines = with_ctime(lines, interval)
    keep = [c for c in keep if c in lines.columns or c == "ctime"]
    m = _matched(lines, keep)
    matched = F.size("_parts") == 9
    bytes_ok = F.get("_parts", 7).try_cast("bigint").isNotNull()
    cid_ok = F.length(F.get("_parts", 8)) == F.lit(cid_length)
    reason = (
        F.when(C.is_blank("line"), F.lit("empty"))
        .when(matched & ~bytes_ok, F.lit("overflow"))
        .when(~matched, F.lit("no_match"))
        .when(~cid_ok, F.lit("bad_cid"))
    )
    return m.select(*keep, reason.alias("reason"))


def parse_with_reasons(
    lines: DataFrame,
    interval: int = config.WINDOW_SECONDS,
    cid_length: int = config.CID_LENGTH,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Every landing line, with the request fields when it parses and its reject
    `reason` (null for a valid request), from one regex pass. Write it once when
    both the requests and the rejects are needed. `also` names further columns to keep."""
    lines = with_ctime(lines, interval)
    keep = [c for c in ("seq", "ctime", "file_path", "landed_at", "arrival", "line", *also) if c in lines.columns]
    m = _matched(lines, keep)
    matched = F.size("_parts") == 9
    bytes_value = F.get("_parts", 7).try_cast("bigint")
    cid_ok = F.length(F.get("_parts", 8)) == F.lit(cid_length)
    reason = (
        F.when(C.is_blank("line"), F.lit("empty"))
        .when(matched & bytes_value.isNull(), F.lit("overflow"))
        .when(~matched, F.lit("no_match"))
        .when(~cid_ok, F.lit("bad_cid"))
    )
    return m.select(
        *keep,
        *_fields(),
        bytes_value.alias("bytes"),
        reason.alias("reason"),
    )


def requests_of(parsed_with_reasons: DataFrame) -> DataFrame:
    """The valid requests of `parse_with_reasons` output, in request-table columns."""
    return parsed_with_reasons.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS)


def reject_summary_of(parsed_with_reasons: DataFrame) -> DataFrame:
    """Per-window reject counts of `parse_with_reasons` output."""
    return (
        parsed_with_reasons.where(F.col("reason").isNotNull())
        .groupBy("ctime", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def rejected_lines(
    lines: DataFrame,
    interval: int = config.WINDOW_SECONDS,
    cid_length: int = config.CID_LENGTH,
    keep: tuple[str, ...] = ("seq", "ctime", "file_path", "line"),
) -> DataFrame:
    """Landing lines that do not become requests, each with its reason."""
    return classify_lines(lines, interval, cid_length, keep).where(F.col("reason").isNotNull())


def parse_reject_summary(
    lines: DataFrame,
    interval: int = config.WINDOW_SECONDS,
    cid_length: int = config.CID_LENGTH,
) -> DataFrame:
    """Rejected landing lines per window and reason, so losses are visible."""
    return (
        rejected_lines(lines, interval, cid_length, keep=("ctime", "line"))
        .groupBy("ctime", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def reject_samples(lines: DataFrame, interval: int = config.WINDOW_SECONDS, cid_length: int = config.CID_LENGTH) -> DataFrame:
    """Every distinct rejected line per window: its reason, the field where the grammar breaks,
    its copies and the lowest `seq` among them.

    `field` counts the pattern's 14 blank-separated fields. It is 12 (bytes sent) for an overflow, 14
    for a bad customer id and null for an empty line. Copies add up to `parse_reject_summary`.
    """
    found = rejected_lines(lines, interval, cid_length, keep=("seq", "ctime", "line"))
    distinct = found.groupBy("ctime", "line", "reason").agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
    field = (
        F.when(F.col("reason") == "no_match", broken_field(F.lower("line")))
        .when(F.col("reason") == "overflow", F.lit(12))
        .when(F.col("reason") == "bad_cid", F.lit(14))
    )
    return distinct.select("ctime", "line", "reason", field.cast("int").alias("field"), "copies", "first_seq")


# Reference SQL (DuckDB) for the tests: the same grammar over the landing table,
# written independently of the DataFrame code above.
def landing_sql(interval: int = config.WINDOW_SECONDS, where: str = "TRUE") -> str:
    """The landing lines; `where` may add a condition on them (it sees `ctime`)."""
    return f"""landing AS (
  SELECT * FROM (
    SELECT seq, file_path, arrival, landed_at, line, arrival - arrival % {interval} AS ctime
    FROM log_lines WHERE file_path LIKE '%.log'
  ) AS l0 WHERE {where}
)"""


def requests_sql(
    interval: int = config.WINDOW_SECONDS, cid_length: int = config.CID_LENGTH, where: str = "TRUE"
) -> str:
    pat = DUCKDB_LOG_PATTERN.replace("'", "''")
    return f"""WITH {landing_sql(interval, where)},
matched AS (
  SELECT seq, ctime, line,
         regexp_extract(lower(line), '{pat}',
           ['ip','url','cache_status','tag','node_role','status','bytes_text','cid']) AS g
  FROM landing WHERE regexp_matches(lower(line), '{pat}')
),
parsed AS (
  SELECT seq, ctime, g.ip AS ip, g.url AS url, g.cache_status AS cache_status, g.tag AS tag,
         g.node_role AS node_role, g.status AS status, TRY_CAST(g.bytes_text AS BIGINT) AS bytes,
         g.cid AS cid, line
  FROM matched WHERE TRY_CAST(g.bytes_text AS BIGINT) IS NOT NULL
),
requests AS (SELECT * FROM parsed WHERE length(cid) = {cid_length})
"""


REQUESTS_CTE = requests_sql()

SCAN_MINUTE_LOGS_SQL = "SELECT seq, arrival, file_path, line FROM log_lines WHERE file_path LIKE '%.log'"

ASSIGN_WINDOWS_SQL = f"""WITH {landing_sql()}
SELECT seq, arrival, ctime,
       strftime(make_timestamp(ctime * 1000000), '%Y_%m_%d-%H-%M') AS window,
       strftime(make_timestamp(ctime * 1000000), '%Y%m') AS month
FROM landing"""

PARSE_ACCESS_LOGS_SQL = REQUESTS_CTE + "SELECT * FROM parsed"

FILTER_VALID_REQUESTS_SQL = REQUESTS_CTE + "SELECT * FROM requests"

_BLANK = r"regexp_full_match(l.line, '[ \t\n\x0B\f\r]*')"

REJECTED_LINES_SQL = REQUESTS_CTE + f""",
classified AS (
  SELECT l.seq, l.ctime, l.file_path, l.line,
    CASE WHEN {_BLANK} THEN 'empty'
         WHEN m.seq IS NOT NULL AND TRY_CAST(m.g.bytes_text AS BIGINT) IS NULL THEN 'overflow'
         WHEN m.seq IS NULL THEN 'no_match'
         WHEN length(m.g.cid) <> 22 THEN 'bad_cid' END AS reason
  FROM landing l LEFT JOIN matched m ON l.seq = m.seq
)
SELECT * FROM classified WHERE reason IS NOT NULL"""

PARSE_REJECT_SUMMARY_SQL = f"SELECT ctime, reason, COUNT(*) AS lines FROM ({REJECTED_LINES_SQL}) GROUP BY ctime, reason"


_FIELD_PATTERNS = (
    r"\S+", r"\S+", r"\d+\.\d+\.\d+\.\d+", r"\S+", r'"https?://\S+"/\S*', r"\S+", '".+"', '".+"', '".+"',
    r"\S+:\S+/\S+\S\d{3}", r"\d+", r"\d+", r"\d+", r"\S*$",
)


def _breaks_at(k: int) -> str:
    pattern = r"\s+".join(_FIELD_PATTERNS[k - 1 :]).replace(r"\S", r"[^\t\n\x0B\f\r ]").replace(r"\s", r"[\t\n\x0B\f\r ]")
    return f"WHEN NOT regexp_matches(lower(line), '{pattern}') THEN {k}"


REJECT_SAMPLES_SQL = f"""SELECT ctime, line, reason,
  (CASE reason WHEN 'empty' THEN NULL WHEN 'overflow' THEN 12 WHEN 'bad_cid' THEN 14
   ELSE CASE {" ".join(_breaks_at(k) for k in range(14, 0, -1))} END END)::INT AS field,
  COUNT(*) AS copies, MIN(seq) AS first_seq
FROM ({REJECTED_LINES_SQL}) GROUP BY ctime, line, reason"""
