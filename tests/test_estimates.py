"""Approximate queries stay within their stated bounds of the exact answers,
and the forecast equals a direct computation."""

import math

import numpy as np

from cdnpulse.jobs import analytics
from cdnpulse.operators import forecast, parse
from cdnpulse.operators.parse import REQUESTS_CTE


def exact(duck, sql):
    return duck.execute(REQUESTS_CTE + sql).fetchall()


def test_distinct_ips_within_five_percent(spark, sf_dir, duck):
    want = {(c, t): (n, d) for c, t, n, d in exact(duck, "SELECT cid, ctime, COUNT(*), COUNT(DISTINCT ip) FROM requests GROUP BY 1, 2")}
    got = analytics.approx_distinct_ips(spark, sf_dir).collect()
    assert len(got) == len(want)
    for r in got:
        n, d = want[(r.cid, r.ctime)]
        assert r.requests == n
        assert abs(r.distinct_ips - d) <= 0.05 * d


def test_distinct_objects_within_five_percent(spark, sf_dir, duck):
    rows = exact(
        duck,
        "SELECT strftime(make_timestamp(ctime * 1000000), '%Y%m'), cid, COUNT(*), COUNT(DISTINCT split_part(url, '?', 1)) "
        "FROM requests GROUP BY 1, 2",
    )
    want = {(m, c): (n, d) for m, c, n, d in rows}
    got = analytics.approx_distinct_objects(spark, sf_dir).collect()
    assert len(got) == len(want)
    for r in got:
        n, d = want[(r.month, r.cid)]
        assert r.requests == n and abs(r.distinct_urls - d) <= 0.05 * d


def test_heavy_urls_bounds(spark, sf_dir, duck):
    rows = exact(
        duck,
        "SELECT ctime, cid, split_part(url, '?', 1), COUNT(*), SUM(COUNT(*)) OVER (PARTITION BY ctime, cid) "
        "FROM requests GROUP BY 1, 2, 3",
    )
    hits = {(t, c, u): (h, total) for t, c, u, h, total in rows}
    got = {(r.ctime, r.cid, r.url_key): r.hits_est for r in analytics.approx_heavy_urls(spark, sf_dir).collect()}
    for key, (h, total) in hits.items():
        if h >= 0.01 * total:
            assert key in got
        if h < 0.009 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - h) <= 0.001 * total


def test_size_quantiles_rank_bounds(spark, sf_dir, duck):
    rows = exact(
        duck, "SELECT ctime, cid, list(bytes ORDER BY bytes) FROM requests WHERE TRY_CAST(status AS INTEGER) = 200 GROUP BY 1, 2"
    )
    values = {(t, c): v for t, c, v in rows}
    for r in analytics.approx_size_quantiles(spark, sf_dir).collect():
        v = values[(r.ctime, r.cid)]
        n = len(v)
        assert r.requests == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_forecast_matches_direct_computation(spark):
    # Made-up traffic: one customer, edge bytes growing by 1000 per window, one
    # silent window, and an upper-tier request that must not count.
    cid = "c" * 22
    base = 1711929600
    lines = []
    for k in range(10):
        if k == 6:
            continue
        lines.append(f't1 t2 1.2.3.4 GET "http://h.example/x"/1.1 - "a" "b" "c" HIT:T/nodec001 200 {1000 * (k + 1)} 9 {cid}')
    lines.append(f't1 t2 1.2.3.4 GET "http://h.example/x"/1.1 - "a" "b" "c" HIT:T/nodem001 200 555 9 {cid}')
    arrivals = [base + 300 * k for k in range(10) if k != 6] + [base]
    df = spark.createDataFrame(
        [(i, "p.log", a, None, line) for i, (a, line) in enumerate(zip(arrivals, lines))],
        "seq bigint, file_path string, arrival bigint, landed_at timestamp_ntz, line string",
    )
    got = forecast.bandwidth_forecast(parse.requests_from_lines(df), lookback=12, alpha=0.3, horizon=12).collect()[0]
    y = np.zeros(12)
    for k in range(10):
        if k != 6:
            y[k + 2] = 1000 * (k + 1) * 8 / 300
    t = np.arange(12, dtype=float)
    slope = np.polyfit(t, y, 1)[0]
    w = 0.3 * (0.7 ** (11 - t))
    level = (w * y).sum() / w.sum()
    assert math.isclose(got.trend_bps_per_window, slope, rel_tol=1e-9)
    assert math.isclose(got.level_bps, level, rel_tol=1e-9)
    assert math.isclose(got.forecast_bps, max(level + slope * 6.5, 0.0), rel_tol=1e-9)
    assert got.as_of == base + 300 * 10


def test_anomalies_flag_a_spike(spark):
    # Made-up traffic: 20 quiet windows of 100 bytes and one of 10 MB.
    cid = "d" * 22
    base = 1711929600
    rows = []
    for k in range(21):
        size = 10_000_000 if k == 20 else 100
        line = f't1 t2 1.2.3.4 GET "http://h.example/x"/1.1 - "a" "b" "c" HIT:T/nodec001 200 {size} 9 {cid}'
        rows.append((k, "p.log", base + 300 * k, None, line))
    df = spark.createDataFrame(rows, "seq bigint, file_path string, arrival bigint, landed_at timestamp_ntz, line string")
    flagged = forecast.traffic_anomaly_windows(parse.requests_from_lines(df)).collect()
    assert [(r.ctime, r.reason) for r in flagged] == [(base + 6000, "traffic_spike")]


def test_anomalies_flag_an_outage(spark):
    # Made-up traffic: steady windows, one of them without any request.
    line = 't1 t2 1.2.3.4 GET "http://h.example/x"/1.1 - "a" "b" "c" HIT:T/nodec001 200 100 9 ' + "d" * 22
    rows = [(k, "p.log", 1711929600 + 300 * k, None, line) for k in range(20) if k != 12]
    df = spark.createDataFrame(rows, "seq bigint, file_path string, arrival bigint, landed_at timestamp_ntz, line string")
    flagged = forecast.traffic_anomaly_windows(parse.requests_from_lines(df)).collect()
    assert [(r.ctime, r.requests, r.reason) for r in flagged] == [(1711929600 + 3600, 0, "traffic_drop")]


def test_a_short_history_is_judged_too(spark):
    # Made-up traffic: steady customers, and one with three windows.
    line = 't1 t2 1.2.3.4 GET "http://h.example/x"/1.1 - "a" "b" "c" HIT:T/nodec001 {} {} 9 {}'
    rows = [(k, "p.log", 1711929600 + 300 * k, None, line.format(200, 100 + k % 3, c * 22)) for k in range(30) for c in "ab"]
    rows += [(k, "p.log", 1711929600 + 300 * k, None, line.format(200, 10**7 if k == 2 else 100, "c" * 22)) for k in range(3)]
    df = spark.createDataFrame(rows, "seq bigint, file_path string, arrival bigint, landed_at timestamp_ntz, line string")
    flagged = forecast.traffic_anomaly_windows(parse.requests_from_lines(df)).collect()
    assert [(r.cid, r.reason) for r in flagged] == [("c" * 22, "traffic_spike")]


def test_reconciliation_agrees_with_request_totals(spark, sf_dir, duck):
    want = dict(exact(duck, "SELECT ctime, SUM(bytes)::BIGINT FROM requests GROUP BY ctime"))
    rows = analytics.report_reconciliation(spark, sf_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        total = want[r.ctime]
        assert (r.request_bytes, r.bandwidth_bytes, r.url_bytes, r.area_bytes) == (total,) * 4
        assert r.agree


def test_forecast_on_real_data_matches_direct_computation(spark, sf_dir, duck):
    rows = exact(
        duck, "SELECT cid, ctime, SUM(bytes)::BIGINT FROM requests WHERE node_role <> 'm' GROUP BY cid, ctime"
    )
    last = max(c for _, c, _ in rows)
    first, alpha = min(c for _, c, _ in rows), 0.2
    lookback = (last - first) // 300 + 1
    series = {}
    for cid, ctime, b in rows:
        if ctime >= first:
            series.setdefault(cid, np.zeros(lookback))[(ctime - first) // 300] = b * 8 / 300
    t = np.arange(lookback, dtype=float)
    w = alpha * (1 - alpha) ** (lookback - 1 - t)
    got = {r.cid: r for r in analytics.bandwidth_forecast(spark, sf_dir).collect()}
    assert set(got) == set(series)
    for cid, y in series.items():
        slope = np.polyfit(t, y, 1)[0]
        level = (w * y).sum() / w.sum()
        assert math.isclose(got[cid].trend_bps_per_window, slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(got[cid].level_bps, level, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(got[cid].forecast_bps, max(level + slope * 6.5, 0.0), rel_tol=1e-6, abs_tol=1e-6)
