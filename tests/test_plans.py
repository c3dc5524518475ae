"""The physical plans have the shape the design relies on."""

from cdnpulse.jobs import analytics, traffic
from cdnpulse.sources.landing import read_landing_files


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_one_regex_pass_per_line(spark, sf_dir):
    text = traffic.bandwidth_report(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    # One copy of the grammar per scan of the input (the optimized plan has one scan).
    assert text.count("regexp_replace") == text.count("Relation [")


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    text = traffic.edge_traffic(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(file_path,.log)" in text
    assert "landed_at" not in text.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in text else True


def test_top_k_limits_before_the_shuffle(spark, sf_dir):
    df = analytics.top_urls_by_bytes(spark, sf_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_ip_lookup_is_a_block_equi_join(spark, sf_dir):
    df = analytics.geo_join(spark, sf_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_python_in_the_hot_path(spark, sf_dir):
    for job in (traffic.bandwidth_report, analytics.top_url_report, analytics.size_report, analytics.ip_area_report):
        text = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lines_of_few_files_are_numbered_without_moving_them(spark, tmp_path):
    folder = tmp_path / "2024_03_31" / "21" / "05"
    folder.mkdir(parents=True)
    (folder / "node.log").write_text("made up\nfor the test\n")
    text = read_landing_files(spark, str(tmp_path), 1711918800, 1711922400)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in text
