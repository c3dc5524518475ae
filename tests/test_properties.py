"""Properties: results do not depend on partitioning, and a backfill over a
range equals running its windows one at a time."""

import os
import tempfile

from cdnpulse.jobs.tables import table
from cdnpulse.operators import geo
from cdnpulse.plans.window_run import OutputLayout, backfill_reports, rerun_window
from cdnpulse.sources.landing import landing_lines
from helpers import spark_rows
from sparkfixtures import data_root


def small(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return folder, landing_lines(table(spark, folder, "log_lines"))


def test_backfill_equals_windows_one_by_one(spark):
    folder, lines = small(spark)
    cidr = geo.load_cidr_table(table(spark, folder, "ip_lines"))
    staged = table(spark, folder, "staged_windows")
    begin, end = 1711929000, 1711929900  # three windows around the month end
    together = backfill_reports(lines, cidr, staged, OutputLayout(tempfile.mkdtemp(prefix="run-")), begin, end)
    one_by_one = []
    for start in range(begin, end, 300):
        layout = OutputLayout(tempfile.mkdtemp(prefix="run-"))
        one_by_one.append(spark_rows(backfill_reports(lines, cidr, staged, layout, start, start + 300)))
    merged = one_by_one[0] + one_by_one[1] + one_by_one[2]
    assert spark_rows(together) == merged
    assert sum(merged.values()) > 0


def test_rerun_twice_changes_nothing(spark):
    folder, lines = small(spark)
    cidr = geo.load_cidr_table(table(spark, folder, "ip_lines"))
    staged = table(spark, folder, "staged_windows")
    layout = OutputLayout(tempfile.mkdtemp(prefix="run-"))
    first = spark_rows(rerun_window(lines, cidr, staged, layout, 1711920000))
    tags_first = spark.read.text(layout.tags).count()
    second = spark_rows(rerun_window(lines, cidr, staged, layout, 1711920000))
    assert first == second and sum(first.values()) > 0
    assert spark.read.text(layout.tags).count() == tags_first
