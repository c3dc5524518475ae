"""Jobs that write outputs return, read back, exactly the rows of their reference SQL."""

import pytest

from cdnpulse.jobs import outputs
from helpers import assert_same, duck_rows, spark_rows

CASES = [
    (outputs.bandwidth_monthly_upsert, outputs.BANDWIDTH_MONTHLY_UPSERT_SQL),
    (outputs.topurl_monthly_upsert, outputs.TOPURL_MONTHLY_UPSERT_SQL),
    (outputs.filearea_monthly_upsert, outputs.FILEAREA_MONTHLY_UPSERT_SQL),
    (outputs.areatopip_monthly_upsert, outputs.AREATOPIP_MONTHLY_UPSERT_SQL),
    (outputs.tag_file_export, outputs.TAG_FILE_EXPORT_SQL),
    (outputs.marked_line_export, outputs.MARKED_LINE_EXPORT_SQL),
    (outputs.host_traffic_export, outputs.HOST_TRAFFIC_EXPORT_SQL),
    (outputs.quarantine_bad_lines, outputs.QUARANTINE_BAD_LINES_SQL),
    (outputs.build_request_table, outputs.BUILD_REQUEST_TABLE_SQL),
    (outputs.compact_window_logs, outputs.COMPACT_WINDOW_LOGS_SQL),
    (outputs.window_report_run, outputs.WINDOW_REPORT_RUN_SQL),
    (outputs.backfill_reports, outputs.BACKFILL_REPORTS_SQL),
    (outputs.rerun_window, outputs.RERUN_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_output_matches_reference_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    got = spark_rows(df)
    want = duck_rows(duck, sql, df.columns)
    assert sum(want.values()) > 0
    assert_same(got, want, job.__name__)
