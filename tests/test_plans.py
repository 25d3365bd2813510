"""Physical plans: the shapes that keep jobs fast at scale."""

import pytest

from tablecraft.plans import corpus, passengers, people, retail


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    for df in (retail.invoice_totals(spark, sf001), corpus.top_words(spark, sf001),
               retail.monthly_country_revenue(spark, sf001)):
        p = plan(df)
        assert "partial_" in p


def test_profiles_scan_once(spark, sf001):
    for df in (passengers.null_counts(spark, sf001), passengers.numeric_summary(spark, sf001),
               passengers.distinct_counts(spark, sf001), retail.cancelled_totals(spark, sf001)):
        assert plan(df).count("FileScan") == 1


@pytest.mark.parametrize("job", [ retail.invoice_summary,
                                 retail.customer_invoice_cogroup, corpus.text_stats, corpus.character_counts,
                                 people.people_string_ops, people.mean_income_by_job, passengers.spend_histograms,
                                 passengers.target_rate_by_category, passengers.age_density])
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert op not in p


def test_filters_reach_the_scan(spark, sf001):
    p = plan(retail.missing_customer_lines(spark, sf001))
    assert "PushedFilters: [IsNull(customer_id)]" in p


def test_stock_codes_of_two_years_take_one_scan_and_count_before_the_shuffle(spark, sf001):
    for job in (retail.stock_codes_both_years, retail.stock_codes_dropped, retail.stock_code_bag_union):
        plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan") == 1 and "Join" not in plan and "partial_count" in plan
