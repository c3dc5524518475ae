"""Runs that produce all seven outputs for a set of windows.

A run, whatever its size (one window, a backfill range, a rerun):

1. reads the raw lines of its range once, parses them and stages them as typed lines, one set
   per window. A window staged before by others gets the lines that its staged file held; a
   window that this stage holds already is not read again;
2. reads the sets back, which cuts the lineage, so a lost executor never sends later steps
   back to the raw text;
3. builds the seven outputs from them, each a separate job that reads only the columns it
   needs: marked lines, per-tag log files, partner host traffic, and the bandwidth, top-URL,
   size and IP/area reports, which are upserted into their monthly tables.

Every window is in every grouping key, so a range of windows runs as one job
per output; the result equals running each window alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.operators import bandwidth as bw
from cdnpulse.operators import geo, rankings, routing, sizes
from cdnpulse.operators.parse import requests_of, with_ctime
from cdnpulse.sinks import lines as line_sinks
from cdnpulse.sinks import reports as report_sinks
from cdnpulse.sinks import text as text_sinks
from cdnpulse.sources.landing import landing_lines


@dataclass(frozen=True)
class OutputLayout:
    """Where a run keeps its inputs and outputs, all under one root folder."""

    root: str
    partner_tag: str = config.PARTNER_TAG

    @property
    def stage(self) -> str:
        return f"{self.root}/stage"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def marked(self) -> str:
        return f"{self.root}/marked"

    @property
    def tags(self) -> str:
        return f"{self.root}/tags"

    @property
    def partner_hosts(self) -> str:
        return f"{self.root}/{self.partner_tag}/bandwidth"

    def report(self, kind: str) -> str:
        return f"{self.root}/reports/{kind}"


def stored_reports(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """The four stored reports side by side: a row for each customer and window that the runs have
    reported, and one for all customers. A report without a row there is null."""
    ip_area, bandwidth, top_url, sizes_ = (
        report_sinks.read_report_table(spark, layout.report(kind), kind).drop("month")
        for kind in ("areatopip", "bandwidth", "topurl", "filearea")
    )
    joined = ip_area  # it has a row wherever there was a request
    for report in (bandwidth, top_url, sizes_):
        joined = joined.join(report, ["cid", "ctime"], "left")
    return joined.select(
        "cid", "ctime", "edge", "edgecode", "up", "upcode", "topurlbytraffic", "topurlbycount", "filearea", "iptop", "iparea"
    )


def staged_input(lines: DataFrame, staged_windows: DataFrame, interval: int = config.WINDOW_SECONDS) -> DataFrame:
    """For windows staged before: only the lines their staged file holds (landed
    at or before it was written). Other windows keep all their lines."""
    lines = with_ctime(lines, interval)
    staged = staged_windows.groupBy("ctime").agg(F.max("staged_at").alias("_staged_at"))
    joined = lines.join(staged, "ctime", "left")
    keep = F.col("_staged_at").isNull() | (F.col("landed_at") <= F.col("_staged_at"))
    return joined.where(keep).drop("_staged_at")


def _window_text(df: DataFrame, value, tz: str) -> DataFrame:
    return df.select(C.window_label("ctime", tz).alias("window"), value.alias("value"))


def write_outputs(
    typed: DataFrame,
    cidr: DataFrame,
    layout: OutputLayout,
    replaced: list[int] | None = None,
    n: int = config.TOP_N,
    marker: str = config.MARKER,
    tz: str = "UTC",
) -> DataFrame:
    """Builds and writes the seven outputs of the windows of typed lines, and their reject counts.
    Text outputs of the windows in `replaced` that no longer occur are removed.

    The outputs are independent, so they are submitted as concurrent Spark
    jobs from driver threads; the scheduler interleaves their tasks. Returns
    the bandwidth report rows of the run.
    """
    requests = requests_of(typed)
    windows = typed.sparkSession.createDataFrame([(w,) for w in replaced or []], "ctime bigint")
    labels = [r[0] for r in windows.select(C.window_label("ctime", tz)).collect()]
    # Marked lines come from the raw input, parseable or not.
    marked = routing.extract_marked_lines(typed, marker)
    routed = routing.route_by_tag(requests).select(
        C.window_label("ctime", tz).alias("window"), "tag", F.col("line").alias("value")
    )
    hosts = routing.tag_host_traffic(requests, layout.partner_tag)
    host_text = F.concat(F.lit("("), F.col("host"), F.lit(","), F.col("bytes").cast("string"), F.lit(")"))
    report = bw.bandwidth_report(requests)

    def areatopip():
        hits = rankings.ip_hits(requests)
        areas = geo.area_traffic_from_hits(geo.attach_labels(hits, cidr))
        report_sinks.upsert_monthly_report(
            geo.ip_area_report_from(hits, areas, n), layout.report("areatopip"), "areatopip", tz
        )

    run_concurrently(
        [
            lambda: text_sinks.write_window_text(_window_text(marked, F.col("line"), tz), layout.marked, labels),
            lambda: text_sinks.write_tag_files(routed, layout.tags, labels),
            lambda: text_sinks.write_window_text(_window_text(hosts, host_text, tz), layout.partner_hosts, labels),
            lambda: report_sinks.upsert_monthly_report(report, layout.report("bandwidth"), "bandwidth", tz),
            lambda: report_sinks.upsert_monthly_report(
                rankings.top_url_report(requests, n), layout.report("topurl"), "topurl", tz
            ),
            lambda: report_sinks.upsert_monthly_report(
                sizes.size_report(requests), layout.report("filearea"), "filearea", tz
            ),
            areatopip,
            lambda: line_sinks.write_reject_counts(typed, layout.rejects),
        ]
    )
    return report


def run_concurrently(tasks) -> None:
    """Runs callables that each submit Spark jobs on a thread pool; re-raises the
    first failure after all have finished."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def run_windows(
    lines: DataFrame,
    cidr: DataFrame,
    staged_windows: DataFrame,
    layout: OutputLayout,
    begin: int,
    end: int,
    replace: bool = False,
    interval: int = config.WINDOW_SECONDS,
    n: int = config.TOP_N,
    tz: str = "UTC",
) -> DataFrame:
    """All seven outputs for the windows with begin <= ctime < end of landing lines.

    With `replace` (a rerun) every line of the windows is used, they are staged again and their
    outputs replaced. Returns the run's bandwidth report, computed from the staged lines.
    """
    first, last = (-(-t // interval) * interval for t in (begin, end))
    lines = with_ctime(landing_lines(lines, first, last), interval)  # a range of `arrival` prunes the scan
    if not replace:
        lines = staged_input(lines, staged_windows, interval)
    line_sinks.compact_window_logs(lines, None, layout.stage, interval, replace, tz)
    spark = lines.sparkSession
    windows = [w for w in line_sinks.staged_set_windows(spark, layout.stage) if first <= w < last]
    typed = line_sinks.read_staged_sets(spark, layout.stage, windows)
    return write_outputs(typed, cidr, layout, windows if replace else None, n=n, tz=tz)


def last_closed_window(now: float, interval: int = config.WINDOW_SECONDS) -> int:
    """The window a run at `now` handles: the last one that has fully ended."""
    return int(now // interval) * interval - interval


def window_report_run(
    lines: DataFrame,
    cidr: DataFrame,
    staged_windows: DataFrame,
    layout: OutputLayout,
    now: float,
    interval: int = config.WINDOW_SECONDS,
    tz: str = "UTC",
) -> DataFrame:
    """The periodic run: the last closed window at `now`, over the files landed by then."""
    ctime = last_closed_window(now, interval)
    visible = lines.where(F.col("landed_at") <= C.utc_ntz(F.lit(now)))
    return run_windows(visible, cidr, staged_windows, layout, ctime, ctime + interval, interval=interval, tz=tz)


def backfill_reports(
    lines: DataFrame,
    cidr: DataFrame,
    staged_windows: DataFrame,
    layout: OutputLayout,
    begin: int,
    end: int,
    interval: int = config.WINDOW_SECONDS,
    tz: str = "UTC",
) -> DataFrame:
    """All outputs for every window with begin <= ctime < end, in one pass per output."""
    return run_windows(lines, cidr, staged_windows, layout, begin, end, interval=interval, tz=tz)


def rerun_window(
    lines: DataFrame,
    cidr: DataFrame,
    staged_windows: DataFrame,
    layout: OutputLayout,
    ctime: int,
    interval: int = config.WINDOW_SECONDS,
    tz: str = "UTC",
) -> DataFrame:
    """Recomputes one window from all its landing lines, late ones included, and
    replaces it in every output. Returns the monthly bandwidth rows of the window."""
    run_windows(lines, cidr, staged_windows, layout, ctime, ctime + interval, replace=True, interval=interval, tz=tz)
    table = report_sinks.read_report_table(lines.sparkSession, layout.report("bandwidth"), "bandwidth")
    return table.where(F.col("ctime") == F.lit(ctime)).select("cid", "ctime", "edge", "edgecode", "up", "upcode")
