"""Physical plans: filters reach the scans, no Python on row paths, partial aggregation."""

from fxledger import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_date_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(queries.run_date_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Date), EqualTo(Date,2024-11-29)]" in plan


def test_day_rate_document_is_selected_in_the_scan(spark, small_dir):
    plan = _plan(queries.rate_day_scan(spark, small_dir))
    assert "EqualTo(path,exchange_rates/2024-11-29.json)" in plan


def test_conversion_reports_aggregate_partially_without_python(spark, small_dir):
    plan = _plan(queries.monthly_withdrawal_total(spark, small_dir))
    assert plan.count("HashAggregate") >= 2
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_accounts_is_a_distributed_top_k(spark, small_dir):
    df = queries.top_accounts(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in final


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(queries.monthly_currency_mix(spark, small_dir))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "Transaction_details" not in schema and "Balance_amt" not in schema
