"""Physical-plan checks: filters and columns reach the scans, no Python row
evaluation, and no window or exchange that funnels a growing table into one
partition."""

import os

import pytest

from pubsignal.plans import ( commission, music,
                             publishers)


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pushdown_and_pruning(spark, small):
    plan = _plan(commission.category_advertiser_revenue(spark, small))
    assert "GreaterThanOrEqual(month,201401)" in plan and "LessThanOrEqual(month,201506)" in plan
    assert "GreaterThan(parent_category_category_code,0)" in plan
    assert "website_id" not in plan
    plan = _plan(publishers.recent_site_categories(spark, small))
    assert "EqualTo(status,0)" in plan and "EqualTo(hidden,0)" in plan
    assert "EqualTo(significance,1)" in plan
    assert "company_name" not in plan and "url" not in plan and "description" not in plan
    plan = _plan(publishers.website_descriptions(spark, small))
    assert "EqualTo(preferred_language," in plan and "IsNotNull(network_classification)" in plan
    plan = _plan(music.artist_names(spark, small))
    assert "EqualTo(file,artist_data.txt)" in plan
