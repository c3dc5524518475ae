"""Hand-worked expectations over a dozen log lines.

All lines, ids and the IP file below are made up for the test. Customer A is
22 'a's and customer B 22 'b's; every line lands in the 2024-01-31 23:45 UTC minute.
"""

import datetime

import pytest

from cdnpulse.operators import bandwidth, geo, parse, rankings, routing

A = "a" * 22
B = "b" * 22
ARRIVAL = 1706744700

GOLDEN = [
    f't1 t2 10.1.2.3 GET "http://IMG.example.com/A.js?v=1"/1.1 - "text/js" "Agent 1.0" "-" HIT:ORIGIN/nodec001 200 100 80 {A}',
    f't1 t2 10.1.2.3 GET "http://img.example.com/a.js?v=2"/1.1 - "text/js" "Agent 1.0" "-" MISS:PARTNER/nodec001 200 101 80 {A}',
    f't1 t2 11.2.0.7 GET "https://dl.example.com/big.bin"/1.1 - "-" "Agent 1.0" "-" PASS:acme/nodec002 200 104857601 9 {A}',
    f't1 t2 12.0.0.1 GET "http://img.example.com/gone"/1.1 - "-" "Agent 1.0" "-" MISS:ORIGIN/nodec001 404 0 0 {A}',
    f't1 t2 99.0.0.1 GET "http://img.example.com/err"/1.1 - "-" "Agent 1.0" "-" MISS:PARTNER/nodem001 502 300 9 {A}',
    f't1 t2 13.3.1.9 GET "http://img.example.com/a.js"/1.1 - "text/js" "Agent 1.0" "-" HIT:-/nodec001 200 1024 9 {B}',
    f't1 t2 13.3.1.9 POST "http://b.example.com:8080/x"/1.1 - "-" "Agent 1.0" "-" PASS:PARTNER/nodem002 403 50 9 {B}',
    f't1 t2 13.9.9.9 GET "http://b.example.com/y"/1.1 - "-" "Agent 1.0" "-" HIT:a.b/nodec003 503 70 9 {B}',
    't1 t2 10.0.0.1 GET "http://b.example.com/y"/1.1 - "-" "Agent 1.0" "-" HIT:acme/nodec001 200 999 9 short',
    '10.0.0.2 - - [31/Jan/2024:23:45:10 +0000] "GET /fund HTTP/1.1" 200 512',
    f't1 t2 10.0.0.3 GET "http://old.example.com/z"/1.1 - "-" "Agent 1.0" "-" HIT:Beta/ 200 10 9 {B}',
    "not a log line",
]

IP_FILE = [
    "10.0.0.0/8,中国,上海,上海,电信",
    "10.1.0.0/16,中国,北京,北京,联通",
    "11.0.0.0/15,中国,浙江,杭州,电信",
    "11.2.0.0/16,中国,广东,广州,联通",
    "11.2.9.9/16,中国,广东,深圳,移动",
    "12.0.0.0/8,美国,,,",
    "13.0.0.0/8,",
    "13.3.1.0/24,中国,四川,成都,电信",
    "14.0.0.1/32,中国,江苏,南京,移动",
]


@pytest.fixture(scope="module")
def lines(spark):
    landed = datetime.datetime(2024, 1, 31, 23, 46, 0)
    rows = [(i + 1, "2024_01_31/23/45/nodec001.log", ARRIVAL, landed, text) for i, text in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, "seq bigint, file_path string, arrival bigint, landed_at timestamp_ntz, line string")


@pytest.fixture(scope="module")
def requests(lines):
    return parse.requests_from_lines(lines)


@pytest.fixture(scope="module")
def cidr(spark):
    return geo.load_cidr_table(spark.createDataFrame(list(enumerate(IP_FILE, 1)), "line_no bigint, line string"))


def by_cid(df, *cols):
    return {r["cid"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_parsing_keeps_lines_1_to_9_and_valid_1_to_8(lines, requests):
    assert sorted(r.seq for r in parse.parse_access_logs(lines).collect()) == list(range(1, 10))
    assert sorted(r.seq for r in requests.collect()) == list(range(1, 9))


def test_windows(lines):
    row = parse.assign_windows(lines).where("seq = 1").collect()[0]
    assert (row.ctime, row.window, row.month) == (1706744700, "2024_01_31-23-45", "202401")


def test_bandwidth_counts_zero_byte_edge_error_upstairs(requests):
    got = by_cid(bandwidth.bandwidth_report(requests), "edge", "edgecode", "up", "upcode")
    assert got[A] == ([104857802, 4, 104857601, 1, 101, 2], [0] * 7, [300, 1, 300, 1], [1, 1, 0, 0, 1, 0, 1])
    assert got[B] == ([1094, 2, 0, 0, 0, 0], [1, 0, 1, 0, 0, 0, 0], [50, 1, 0, 0], [0, 0, 0, 0, 1, 1, 0])
    assert got["all"] == (
        [104858896, 6, 104857601, 1, 101, 2], [1, 0, 1, 0, 0, 0, 0], [350, 2, 300, 1], [1, 1, 0, 0, 2, 1, 1]
    )


def test_top_url_report_with_two_entries(requests):
    got = by_cid(rankings.top_url_report(requests, n=2), "topurlbytraffic", "topurlbycount")
    assert got[A] == (
        '[["dl.example.com/big.bin",[104857601,1]],["img.example.com/err",[300,1]]]',
        '[["img.example.com/a.js",[201,2]],["dl.example.com/big.bin",[104857601,1]]]',
    )
    assert got[B] == (
        '[["img.example.com/a.js",[1024,1]],["b.example.com/y",[70,1]]]',
        '[["b.example.com/y",[70,1]],["b.example.com:8080/x",[50,1]]]',
    )


def test_cidr_table_keeps_disjoint_shortest_prefixes(cidr):
    got = {(r.prefix_len, r.network, r.label) for r in cidr.collect()}
    assert got == {
        (8, 10 << 24, "中国,上海,上海,电信"),
        (15, 11 << 24, "中国,浙江,杭州,电信"),
        (16, (11 << 24) + (2 << 16), "中国,广东,深圳,移动"),
        (8, 12 << 24, "美国,,,"),
        (24, (13 << 24) + (3 << 16) + (1 << 8), "中国,四川,成都,电信"),
        (32, (14 << 24) + 1, "中国,江苏,南京,移动"),
    }


def test_ip_area_report(requests, cidr):
    got = by_cid(geo.ip_area_report(requests, cidr, n=2), "iptop", "iparea")
    assert got[A] == (
        '[["10.1.2.3",2],["11.2.0.7",1]]',
        '[["中国,广东,深圳,移动",104857601],["其他",300],["中国,上海,上海,电信",201]]',
    )
    assert got[B] == ('[["13.3.1.9",2],["13.9.9.9",1]]', '[["中国,四川,成都,电信",1074],["其他",70]]')
    assert got["all"] == (
        '[["",0]]',
        '[["中国,广东,深圳,移动",104857601],["中国,四川,成都,电信",1074],["其他",370],["中国,上海,上海,电信",201]]',
    )


def test_host_traffic_and_routing(lines, requests):
    hosts = {(r.host, r.bytes) for r in routing.tag_host_traffic(requests, "partner").collect()}
    assert hosts == {("img.example.com", 401), ("b.example.com:8080", 50)}
    assert [r.seq for r in routing.extract_marked_lines(lines).collect()] == [10]
    routed = {(r.tag, r.seq) for r in routing.route_by_tag(requests).collect()}
    assert routed == {("partner", 2), ("partner", 5), ("partner", 7), ("acme", 3)}
    mixed = {(r.tag, r.seq) for r in routing.route_mixed_logs(lines).collect()}
    assert mixed == {("marked", 10), ("beta", 11)}


def test_rejects_split_every_line(lines):
    got = {(r.reason, r.lines) for r in parse.parse_reject_summary(lines).collect()}
    assert got == {("no_match", 3), ("bad_cid", 1)}


def test_blank_means_ascii_whitespace_only(spark):
    # Made-up lines: blank ones, and one ending in a Unicode line separator.
    rows = [(1, "p.log", ARRIVAL, None, ""), (2, "p.log", ARRIVAL, None, " \t\x0b\x0c\r"), (3, "p.log", ARRIVAL, None, "  \u2028")]
    df = spark.createDataFrame(rows, "seq bigint, file_path string, arrival bigint, landed_at timestamp_ntz, line string")
    got = {r.seq: r.reason for r in parse.rejected_lines(df).collect()}
    assert got == {1: "empty", 2: "empty", 3: "no_match"}


def test_junk_with_many_quotes_is_rejected_quickly(spark):
    # A made-up junk line: many quoted pairs and no valid ending. Without the
    # tail screen the quoted fields backtrack for minutes on a line like this.
    import time

    junk = 't1 t2 1.2.3.4 GET "http://a/b"/1.1 - ' + '"x" ' * 1500 + "end"
    df = spark.createDataFrame([(1, "p.log", ARRIVAL, None, junk)], "seq bigint, file_path string, arrival bigint, landed_at timestamp_ntz, line string")
    start = time.time()
    assert [r.reason for r in parse.rejected_lines(df).collect()] == ["no_match"]
    assert time.time() - start < 30
