"""Physical-plan invariants of the core jobs."""

from scour.jobs import permits as jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_plans(spark, sf001):
    for fn in (jobs.parse_dates, jobs.handle_permit_nulls, jobs.value_frequencies, jobs.latest_versions, jobs.dedupe_permits):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_cleaned_table_has_no_python_udfs(spark, sf001):
    result = jobs.cleaned(spark, sf001)
    assert "BatchEvalPython" not in _plan(result.table)


def test_required_column_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.drop_rows_missing_required(spark, sf001))
    assert "PushedFilters: [IsNotNull(record_id)]" in plan


def test_latest_version_jobs_read_only_their_columns(spark, sf001):
    plan = _plan(jobs.status_distribution(spark, sf001))
    scan = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scan and all("description" not in line for line in scan)
