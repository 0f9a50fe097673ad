"""Commission warehouse jobs: category revenue, website ratings, moments."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.operators import profile, relational
from pubsignal.session import load_table, run_dir
from pubsignal.sources import exports

CATEGORY_REVENUE_HEADER = [
    "PARENT_CATEGORY_CATEGORY_CODE",
    "CHILD_CATEGORY_CATEGORY_CODE",
    "ADVERTISER_CID",
    "SUM(SUM_COMM_AMOUNT_USD)",
]


def category_advertiser_revenue(spark: SparkSession, data_dir: str, month_from: int = 201401,
                                month_to: int = 201506, min_total: float = 1000) -> DataFrame:
    """Commission per (parent category, child category, advertiser) over a month
    range, large totals only, ordered by parent then child category."""
    out = relational.category_revenue(
        load_table(spark, data_dir, "comm_aggr_month"),
        load_table(spark, data_dir, "dim_website"),
        month_from, month_to, min_total,
    )
    return out.orderBy("parent_category", "child_category", "advertiser_cid")


CATEGORY_ADVERTISER_REVENUE_SQL = """
SELECT d.parent_category_category_code AS parent_category,
       d.child_category_category_code AS child_category,
       f.advertiser_cid,
       CAST(SUM(f.sum_comm_amount_usd) AS DECIMAL(38, 2)) AS total
FROM comm_aggr_month f
JOIN dim_website d ON f.dim_website = d.dimension_key
WHERE f.month BETWEEN 201401 AND 201506
  AND d.parent_category_category_code > 0
GROUP BY 1, 2, 3
HAVING SUM(f.sum_comm_amount_usd) > 1000
"""


def export_category_revenue(revenue: DataFrame, path: str) -> None:
    """Write the category revenue extract as CSV under the warehouse's quoted header."""
    exports.write_csv_extract(
        revenue.select("parent_category", "child_category", "advertiser_cid", "total"),
        path, CATEGORY_REVENUE_HEADER, ["parent_category", "child_category", "advertiser_cid"],
    )


def read_category_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a category revenue export back as ratings: the child category is the
    user, the advertiser the item, the total the rating; the parent is dropped."""
    raw = exports.read_csv_extract(
        spark, path,
        "parent_category INT, child_category INT, advertiser_cid BIGINT, total DOUBLE",
        "ADVERTISER_CID",
    )
    return raw.select(
        F.col("child_category").alias("user_id"),
        F.col("advertiser_cid").cast("int").alias("item_id"),
        F.col("total").alias("rating"),
    )


def category_revenue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export category revenue with a quoted header and read it back as
    category-by-advertiser ratings (repeated child categories stay separate)."""
    path = os.path.join(run_dir(spark, "category_revenue"), "extract")
    export_category_revenue(category_advertiser_revenue(spark, data_dir), path)
    return read_category_ratings(spark, path)


CATEGORY_REVENUE_EXPORT_SQL = """
SELECT d.child_category_category_code AS user_id,
       CAST(f.advertiser_cid AS INTEGER) AS item_id,
       CAST(SUM(f.sum_comm_amount_usd) AS DOUBLE) AS rating
FROM comm_aggr_month f
JOIN dim_website d ON f.dim_website = d.dimension_key
WHERE f.month BETWEEN 201401 AND 201506
  AND d.parent_category_category_code > 0
GROUP BY d.parent_category_category_code, d.child_category_category_code, f.advertiser_cid
HAVING SUM(f.sum_comm_amount_usd) > 1000
"""


def log_ratings(ratings: DataFrame) -> DataFrame:
    """Replace positive ratings by their base-10 logarithm; drop the others."""
    return ratings.where(F.col("rating") > 0).withColumn("rating", F.log10("rating"))


def category_log_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-by-advertiser ratings on a base-10 log scale."""
    return log_ratings(category_revenue_export(spark, data_dir))


CATEGORY_LOG_RATINGS_SQL = f"""
SELECT user_id, item_id, log10(rating) AS rating
FROM ({CATEGORY_REVENUE_EXPORT_SQL}) r
WHERE rating > 0
"""


def website_advertiser_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total commission per website and advertiser: implicit ratings for
    recommending advertisers to existing websites."""
    return relational.site_advertiser_ratings(
        load_table(spark, data_dir, "comm_aggr_month"),
        load_table(spark, data_dir, "dim_website"),
    )


WEBSITE_ADVERTISER_RATINGS_SQL = """
SELECT d.website_id AS site_id, f.advertiser_cid,
       CAST(SUM(f.sum_comm_amount_usd) AS DOUBLE) AS rating
FROM comm_aggr_month f
JOIN dim_website d ON f.dim_website = d.dimension_key
WHERE d.website_id IS NOT NULL
GROUP BY 1, 2
HAVING SUM(f.sum_comm_amount_usd) IS NOT NULL
"""


def commission_sample_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact sum, mean, sum of squared deviations and sample deviation
    of the monthly commission amounts."""
    return profile.sample_moments(load_table(spark, data_dir, "comm_aggr_month"),
                                  "sum_comm_amount_usd")


COMMISSION_SAMPLE_MOMENTS_SQL = """
SELECT count(sum_comm_amount_usd) AS n,
       CAST(sum(sum_comm_amount_usd) AS DECIMAL(38, 2)) AS total,
       avg(CAST(sum_comm_amount_usd AS DOUBLE)) AS mean,
       var_pop(CAST(sum_comm_amount_usd AS DOUBLE)) * count(sum_comm_amount_usd) AS sum_sq_dev,
       stddev_samp(CAST(sum_comm_amount_usd AS DOUBLE)) AS stddev
FROM comm_aggr_month
"""


def commission_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commission row with its amount standardised against the whole
    table's sample mean and deviation."""
    return profile.zscore(load_table(spark, data_dir, "comm_aggr_month"), "sum_comm_amount_usd")


COMMISSION_ZSCORE_SQL = """
WITH s AS (
  SELECT avg(CAST(sum_comm_amount_usd AS DOUBLE)) AS m,
         stddev_samp(CAST(sum_comm_amount_usd AS DOUBLE)) AS sd
  FROM comm_aggr_month
)
SELECT dim_website, advertiser_cid, month, sum_comm_amount_usd,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL
            ELSE (CAST(sum_comm_amount_usd AS DOUBLE) - s.m) / s.sd END AS z
FROM comm_aggr_month, s
"""
