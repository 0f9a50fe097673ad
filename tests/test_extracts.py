from compare import assert_matches
from pubsignal.plans import commission, publishers


def test_category_advertiser_revenue(spark, sf001, duck):
    df = commission.category_advertiser_revenue(spark, sf001)
    assert_matches(df, duck, commission.CATEGORY_ADVERTISER_REVENUE_SQL)
    keys = [(r.parent_category, r.child_category) for r in df.collect()]
    assert keys == sorted(keys)
    assert dict(df.dtypes)["total"] == "decimal(38,2)"


def test_category_revenue_export_and_logs(spark, sf001, duck):
    assert_matches(commission.category_revenue_export(spark, sf001), duck,
                   commission.CATEGORY_REVENUE_EXPORT_SQL)
    assert_matches(commission.category_log_ratings(spark, sf001), duck,
                   commission.CATEGORY_LOG_RATINGS_SQL)


def test_website_advertiser_ratings(spark, sf001, duck):
    assert_matches(commission.website_advertiser_ratings(spark, sf001), duck,
                   commission.WEBSITE_ADVERTISER_RATINGS_SQL, digits=4)


def test_commission_moments_and_zscore(spark, sf001, duck):
    assert_matches(commission.commission_sample_moments(spark, sf001), duck,
                   commission.COMMISSION_SAMPLE_MOMENTS_SQL, digits=4)
    assert_matches(commission.commission_zscore(spark, sf001), duck,
                   commission.COMMISSION_ZSCORE_SQL, digits=9)


def test_recent_sites_and_sample(spark, sf001, duck):
    df = publishers.recent_site_categories(spark, sf001)
    assert_matches(df, duck, publishers.RECENT_SITE_CATEGORIES_SQL)
    rows = [(r.publisher_id, r.site_id) for r in df.collect()]
    assert rows == sorted(rows)
    sample = publishers.new_site_sample(spark, sf001)
    expected = duck.sql(publishers.NEW_SITE_SAMPLE_SQL).fetchall()
    assert [tuple(r) for r in sample.collect()] == [tuple(r) for r in expected]


def test_descriptions(spark, sf001, duck):
    assert_matches(publishers.website_descriptions(spark, sf001), duck,
                   publishers.WEBSITE_DESCRIPTIONS_SQL)
    assert_matches(publishers.program_descriptions(spark, sf001), duck,
                   publishers.PROGRAM_DESCRIPTIONS_SQL)
    assert_matches(publishers.publisher_documents(spark, sf001), duck,
                   publishers.PUBLISHER_DOCUMENTS_SQL)
    assert_matches(publishers.publisher_keys(spark, sf001), duck, publishers.PUBLISHER_KEYS_SQL)
    assert_matches(publishers.website_description_export(spark, sf001), duck,
                   publishers.WEBSITE_DESCRIPTION_EXPORT_SQL)


def test_language_match_is_exact(spark):
    company = spark.createDataFrame(
        [(1, 0, "en"), (2, 0, "EN"), (3, 0, "en "), (4, 0, None), (5, 1, "en")],
        "id bigint, status int, preferred_language string")
    affiliate = spark.createDataFrame(
        [(1, 0, "content"), (2, 0, "x"), (3, 0, "x"), (4, 0, "x"), (5, 0, "x"), (1, 1, None)],
        "company bigint, hidden int, network_classification string")
    from pubsignal.operators.relational import classified_publishers
    got = {r.publisher_id for r in classified_publishers(company, affiliate).collect()}
    assert got == {1}
