"""Checks on physical plans: the shapes the jobs are designed to produce."""

from ledgerlens.plans import application_jobs, profile_jobs, sales_reports


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_report_prices_after_partial_aggregation(spark, sf_dir):
    plan = plan_of(sales_reports.monthly_sales(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert "partial_count" in plan and "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    assert "ReadSchema: struct<product_id:bigint,purchase_date:date,quantity_purchased:int>" in plan


def test_features_run_without_python(spark, sf_dir):
    plan = plan_of(application_jobs.scored_applications(spark, sf_dir))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert marker not in plan


def test_json_is_parsed_once_when_flattening(spark, sf_dir):
    flat = application_jobs.flatten_claims(spark, sf_dir)
    optimized = flat._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1


def test_exact_quartiles_avoid_single_buffer_percentile(spark, sf_dir):
    plan = plan_of(profile_jobs.describe_contract_counts(spark, sf_dir))
    assert "percentile(" not in plan
