"""Where rejected lines break the grammar, at what cost, and the counts that jobs report. All lines are made up."""

import random
import re
import time

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cdnpulse.functions.grammar import LOG_PATTERN, broken_field
from cdnpulse.jobs import analytics, outputs, traffic
from cdnpulse.operators import bandwidth, parse, quality
from helpers import spark_rows

FIELDS = ["t1", "t2", "1.2.3.4", "get", '"http://h.example/x"/1.1', "-", '"a"', '"b c"', '"d"', "hit:t/nodec001", "200", "100", "9", "cid"]
PATTERNS = re.sub(r"[()]", "", LOG_PATTERN).split(r"\s+")


def plain(line):
    """By definition: the highest k for which the last fields from k on have no match up to the end."""
    for k in range(14, 0, -1):
        if not re.search(r"\s+".join(PATTERNS[k - 1 :]), line, re.ASCII):
            return k
    return None


def test_broken_fields_match_the_definition(spark):
    rng, lines = random.Random(11), ["", " ", '"', " ".join(FIELDS)]
    for _ in range(3000):
        line = list(FIELDS)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 2)] = rng.choices(['""', '"', "x", "", '"a" "b"', "a:b/c123", "7", "1.2.3", '"http://y"/'], k=rng.randint(0, 2))
        lines.append(rng.choice([" ", "  "]).join(line))
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", broken_field(F.col("line")).alias("k"))
    assert [(r.line, r.k) for r in rows.collect() if r.k != plain(r.line)] == []


def test_junk_with_many_quotes_is_cheap(spark):
    quoted = ['"x"'] * 400
    rows = []
    for i, broken in enumerate([4, 9]):  # a URL or a cache token that doesn't match, among valid fields
        line = [*FIELDS[:6], *quoted, *FIELDS[9:]]
        line[4 if broken == 4 else -5] = "broken"
        rows.append((i, 0, " ".join(line)))
    rows.append((2, 0, " ".join([*FIELDS[:6], *quoted, *FIELDS[9:]])))
    df = spark.createDataFrame(rows, "seq long, arrival long, line string")
    parse.parse_access_logs(df.where("seq = 2")).collect()  # compiles the query
    start = time.time()
    assert [r.seq for r in parse.parse_access_logs(df).collect()] == [2]
    assert time.time() - start < 3


def test_jobs_report_what_they_leave_out(spark, sf_dir, duck):
    counts = Observation()
    parsed = traffic.parse_access_logs(spark, sf_dir, counts).count()
    want = duck.execute(
        f"SELECT ctime, COUNT(*) FROM ({parse.REJECTED_LINES_SQL}) WHERE reason <> 'bad_cid' GROUP BY 1"
    ).fetchall()
    assert parse.unparsed_counts(counts) == dict(want)
    assert counts.get["lines"] == parsed + sum(n for _, n in want)
    counts = Observation()
    analytics.load_cidr_table(spark, sf_dir, counts).collect()
    assert counts.get["lines"] == duck.execute("SELECT COUNT(*) FROM ip_lines").fetchone()[0]
    assert counts.get["malformed"] > 0


def test_an_upsert_leaves_only_orphans(spark, sf_dir):
    stored = outputs.bandwidth_monthly_upsert(spark, sf_dir)
    actual = bandwidth.bandwidth_report(traffic.filter_valid_requests(spark, sf_dir))
    states = {row[0] for row in spark_rows(quality.stored_report_audit(actual, stored).select("state"))}
    assert states == {"orphan"}
