"""Physical plans: where Python runs, what is shuffled, what reaches the scan."""

import os

from pricelens import jobs
from pricelens.operators import extract as X
from pricelens.operators import history as H


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_reports_stay_in_the_jvm(spark, small_dir):
    for job in (jobs.clean_table, jobs.retailer_category_summary, jobs.quality_report, jobs.price_histogram):
        assert "EvalPython" not in _plan(job(spark, small_dir)), job.__name__


def test_extraction_runs_python_only_for_jsonld(spark, small_dir):
    plan = _plan(jobs.extracted(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_each_indicator_response_is_parsed_once(spark, small_dir):
    for job in (jobs.indicator_xml_scan, jobs.indicator_daily_series):
        assert _plan(job(spark, small_dir)).count("from_xml(") == 1, job.__name__


def test_page_bodies_are_not_shuffled(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "collected_pages.parquet"))
    plan = _plan(X.page_candidates(pages))
    # One exchange: removing repeated deliveries on the compact candidate rows.
    assert plan.count("Exchange hashpartitioning(page_id") == 1
    assert plan.count("Exchange") == 1


def test_scan_reads_only_needed_columns(spark, small_dir, tmp_path):
    plan = _plan(jobs.retailer_category_summary(spark, small_dir))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "url_fuente" not in read_schema and "tipo_extraccion" not in read_schema
    history = H.merge_snapshots(spark, jobs.raw_text(spark, small_dir), str(tmp_path / "history"))
    plan = _plan(H.top_cheapest_per_category(history))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "IsNotNull(categoria)" in pushed and "IsNotNull(precio_equivalente_750ml_crc)" in pushed


def test_top_k_limits_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.top_cheapest_per_category(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_command_line_runs_a_job(spark, small_dir, tmp_path):
    from pricelens.__main__ import job_names, main

    assert "full_market_run" in job_names() and "raw_text" in job_names()
    out = str(tmp_path / "summary")
    assert main(["retailer_category_summary", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.clean_table(spark, small_dir))
    assert "partial_min_by" in plan


def test_unclaimed_pages_are_dropped_before_extraction(spark, small_dir):
    plan = _plan(jobs.extracted(spark, small_dir))
    semi = plan.index("LeftSemi")
    # The semi-join appears below (after, in the printed tree) the Python step.
    assert plan.index("ArrowEvalPython") < semi
