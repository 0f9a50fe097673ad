"""Relational extracts that prepare model inputs.

Each function takes the raw tables as DataFrames and returns the extract as
a lazy plan; filters sit directly on the scans so Parquet pushdown and
column pruning apply, and large tables are pre-aggregated on their join key
before they meet a dimension.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pre_aggregate_commission(fact: DataFrame, month_from=None, month_to=None) -> DataFrame:
    """Sum commission per website key and advertiser before joining the dimension.

    A key, advertiser and month may repeat; all rows are summed, NULL amounts
    ignored.  Collapsing the months first shrinks the join input by the
    number of months in range.
    """
    if month_from is not None:
        fact = fact.where(F.col("month").between(month_from, month_to))
    return fact.groupBy("dim_website", "advertiser_cid").agg(
        F.sum("sum_comm_amount_usd").alias("amount")
    )


def category_revenue(fact: DataFrame, site_dim: DataFrame, month_from: int = 201401,
                     month_to: int = 201506, min_total: float = 1000) -> DataFrame:
    """Commission per parent category, child category and advertiser.

    Months are inclusive; only categorised sites (parent code > 0) count and
    only groups whose exact decimal total exceeds ``min_total`` are kept.
    """
    dims = site_dim.where(F.col("parent_category_category_code") > 0).select(
        F.col("dimension_key").alias("dim_website"),
        F.col("parent_category_category_code").alias("parent_category"),
        F.col("child_category_category_code").alias("child_category"),
    )
    per_key = _pre_aggregate_commission(fact, month_from, month_to)
    return (
        per_key.join(dims, "dim_website")
        .groupBy("parent_category", "child_category", "advertiser_cid")
        .agg(F.sum("amount").cast("decimal(38,2)").alias("total"))
        .where(F.col("total") > F.lit(min_total))
    )


def earning_publishers(fact: DataFrame, site_dim: DataFrame, website: DataFrame) -> DataFrame:
    """Pairs (publisher_id, advertiser_cid) with a total commission above 0 over all the publisher's websites."""
    dims = site_dim.select(F.col("dimension_key").alias("dim_website"), F.col("website_id").alias("id"))
    owners = website.select("id", F.col("company").alias("publisher_id"))
    return (
        _pre_aggregate_commission(fact).join(dims, "dim_website").join(owners, "id")
        .groupBy("publisher_id", "advertiser_cid").agg(F.sum("amount").alias("total"))
        .where("total > 0").select("publisher_id", "advertiser_cid")
    )


def site_advertiser_ratings(fact: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Total commission per website and advertiser over all months and keys."""
    dims = site_dim.where(F.col("website_id").isNotNull()).select(
        F.col("dimension_key").alias("dim_website"), F.col("website_id").alias("site_id")
    )
    return (
        _pre_aggregate_commission(fact)
        .join(dims, "dim_website")
        .groupBy("site_id", "advertiser_cid")
        .agg(F.sum("amount").alias("total"))
        .where(F.col("total").isNotNull())
        .select("site_id", "advertiser_cid", F.col("total").cast("double").alias("rating"))
    )


def recent_site_categories(company: DataFrame, affiliate: DataFrame, website: DataFrame,
                           links: DataFrame, as_of="2015-08-01 00:00:00",
                           days: int = 10) -> DataFrame:
    """Primary categories of the websites of recently active, visible publishers.

    A publisher qualifies through each pair of an active company row changed
    at or after ``as_of - days`` (no upper bound) and a visible affiliate row.
    Nothing is deduplicated, so repeated links or two qualifying affiliate
    rows repeat output rows, as the extract always did.
    """
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    since = as_of - _dt.timedelta(days=days)
    recent = (
        company.where((F.col("status") == 0)
                      & (F.col("date_") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")))
        .select(F.col("id").alias("publisher_id"))
        .join(
            affiliate.where(F.col("hidden") == 0).select(F.col("company").alias("publisher_id")),
            "publisher_id",
        )
    )
    sites = website.select(F.col("id").alias("site_id"), F.col("company").alias("publisher_id"))
    primary = links.where(F.col("significance") == 1).select(
        F.col("website").alias("site_id"), F.col("category").alias("category_id")
    )
    return (
        sites.join(recent, "publisher_id")
        .join(primary, "site_id")
        .select("publisher_id", "site_id", "category_id")
    )


def classified_publishers(company: DataFrame, affiliate: DataFrame,
                          language: str = "en") -> DataFrame:
    """Ids of active companies preferring ``language`` (exact match) that have an
    affiliate row with a network classification."""
    active = company.where((F.col("status") == 0) & (F.col("preferred_language") == language))
    classified = affiliate.where(F.col("network_classification").isNotNull())
    return (
        active.select(F.col("id").alias("publisher_id"))
        .join(classified.select(F.col("company").alias("publisher_id")), "publisher_id", "left_semi")
    )


def publisher_descriptions(texts: DataFrame, publisher_col: str, publishers: DataFrame) -> DataFrame:
    """Distinct (publisher, description) of ``texts`` whose publisher qualifies.

    A NULL description is one value of its own.
    """
    return (
        texts.select(F.col(publisher_col).alias("publisher_id"), "description")
        .join(publishers, "publisher_id", "left_semi")
        .distinct()
    )


def concat_text_by_key(df: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """One text per key: non-null texts sorted by code point, joined with spaces.

    Keys whose texts are all NULL get the empty string.
    """
    return df.groupBy(*key_cols).agg(
        F.array_join(F.array_sort(F.collect_list(text_col)), " ").alias("text")
    )
