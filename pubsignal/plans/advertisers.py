"""Advertiser recommendation for websites: existing sites from their own
commission history, new sites through the best advertisers of their category."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.operators import evaluate, recommend, relational
from pubsignal.operators.sparse_top_k import sparse_top_k
from pubsignal.plans import commission, publisher_text, publishers
from pubsignal.plans.music import fixed_dot_sql, with_split
from pubsignal.session import checkpointed, load_table, run_dir
from pubsignal.sources import lines

log = logging.getLogger(__name__)

SEED = 42
# Model presets: the serving model fits raw totals with the default grid's
# first setting; the tuned model is the grid's best on log revenue.
SERVING = dict(rank=10, iterations=5, reg=0.01, alpha=1.0)
TUNED = dict(rank=10, iterations=10, reg=0.5, alpha=0.5)
# The tuning grid: (transform, rank, iterations, regularisation, alpha).
SETTINGS = [
    ("raw", 10, 5, 0.01, 1.0),
    ("log10", 10, 5, 0.01, 1.0),
    ("log10", 10, 10, 0.01, 1.0),
    ("log10", 10, 10, 0.5, 1.0),
    ("log10", 10, 10, 0.5, 0.5),
    ("log10", 10, 20, 0.5, 0.5),
]


def advertisers_for_site(spark: SparkSession, data_dir: str, sites: list[int] | None = None,
                         k: int = 10, seed: int = SEED) -> DataFrame:
    """Top-k advertisers for existing websites from an implicit model of their
    commission totals; already-rated advertisers may be recommended."""
    ratings = commission.website_advertiser_ratings(spark, data_dir)
    model = recommend.train_implicit(ratings, seed=seed, user_col="site_id",
                                     item_col="advertiser_cid", **SERVING)
    wanted = None
    if sites is not None:
        wanted = spark.createDataFrame([(int(s),) for s in sites], "site_id bigint")
    recs = recommend.recommend(model, k, wanted, "site_id", "advertiser_cid")
    return recs.select("site_id", F.col("rank").cast("int"), "advertiser_cid", "score")


def _hits(users: DataFrame, items: DataFrame, k: int, pairs: DataFrame) -> int:
    """How many of ``pairs`` stand in their website's list of the k best advertisers."""
    top = recommend.top_k_by_factors(users, items, k).select(F.col("user_id").alias("site_id"), F.col("item_id").alias("advertiser_cid"))
    return top.join(pairs, ["site_id", "advertiser_cid"], "left_semi").count()


def site_recommendation_backtest(spark: SparkSession, data_dir: str, last_month: int = 201506,
                                 k: int = 10, seed: int = SEED) -> DataFrame:
    """Do recommendations made after ``last_month`` come true in the months that follow?

    A new pair is a website and an advertiser with commission only later.  For
    each website with new pairs and some past, two lists of k advertisers that
    it did not work with yet are compared with them: those of a model trained
    on the past, and the advertisers with most websites.  Returns one row:
    n_sites, n_new_pairs, popular_hits, model_hits.
    """
    facts, sites = load_table(spark, data_dir, "comm_aggr_month"), load_table(spark, data_dir, "dim_website")
    path = os.path.join(run_dir(spark, "past_ratings"), "ratings")
    relational.site_advertiser_ratings(facts.where(F.col("month") <= last_month), sites).write.csv(path)
    past = lines.read_site_ratings(spark, path)
    pairs = past.select(F.col("user_id").cast("bigint").alias("site_id"), F.col("item_id").cast("bigint").alias("advertiser_cid"))
    known = checkpointed(pairs.groupBy("site_id").agg(F.collect_set("advertiser_cid").alias("known")))
    later = relational.site_advertiser_ratings(facts.where(F.col("month") > last_month), sites).where("rating > 0")
    new = checkpointed(later.select("site_id", "advertiser_cid").join(known, "site_id", "left_semi")
                       .join(pairs, ["site_id", "advertiser_cid"], "left_anti"))
    served = known.join(new, "site_id", "left_semi").withColumnRenamed("site_id", "id")

    popular = pairs.groupBy(F.col("advertiser_cid").alias("id")).agg(F.array(F.count("*")).alias("features"))
    popular_hits = _hits(served.withColumn("features", F.array(F.lit(1))), popular, k, new)
    model_hits = 0
    if popular_hits or new.take(1):
        model = recommend.train_implicit(past, seed=seed, **SERVING)
        model_hits = _hits(served.join(model.userFactors, "id"), model.itemFactors, k, new)
    return new.agg(F.count_distinct("site_id").alias("n_sites"), F.count("*").alias("n_new_pairs")).select(
        "*", F.lit(popular_hits).cast("bigint").alias("popular_hits"), F.lit(model_hits).cast("bigint").alias("model_hits"))


# Without the model's hits, which depend on its training.
SITE_RECOMMENDATION_BACKTEST_SQL = """
WITH r AS (
  SELECT d.website_id AS site_id, f.advertiser_cid, f.month > 201506 AS later, sum(f.sum_comm_amount_usd) AS total
  FROM comm_aggr_month f JOIN dim_website d ON f.dim_website = d.dimension_key
  WHERE d.website_id IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(f.sum_comm_amount_usd) IS NOT NULL),
past AS (SELECT site_id, advertiser_cid FROM r WHERE NOT later),
fresh AS (
  SELECT site_id, advertiser_cid FROM r WHERE later AND total > 0 AND site_id IN (SELECT site_id FROM past)
    AND (site_id, advertiser_cid) NOT IN (SELECT (site_id, advertiser_cid) FROM past)),
popular AS (SELECT advertiser_cid, count(*) AS n FROM past GROUP BY 1),
lists AS (
  SELECT site_id, advertiser_cid
  FROM (SELECT DISTINCT site_id FROM fresh) s CROSS JOIN popular p
  WHERE (site_id, advertiser_cid) NOT IN (SELECT (site_id, advertiser_cid) FROM past)
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY n DESC, advertiser_cid) <= 10)
SELECT (SELECT count(DISTINCT site_id) FROM fresh) AS n_sites, (SELECT count(*) FROM fresh) AS n_new_pairs,
       (SELECT count(*) FROM lists JOIN fresh USING (site_id, advertiser_cid)) AS popular_hits
"""


def advertisers_by_description(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Advertisers that earn with publishers who describe themselves alike.

    An advertiser's profile is the sum of the description vectors (TF-IDF, scaled
    to length 1) of all publishers that it has a positive total commission with.
    Every publisher with a description, even one without any commission yet,
    gets the k profiles with the highest cosine among advertisers that it
    doesn't earn with.
    """
    weights = checkpointed(publisher_text.publisher_tfidf(spark, data_dir).select(
        F.col("publisher_id").alias("id"), "term", F.col("tfidf").alias("w")))
    earns = checkpointed(relational.earning_publishers(
        *(load_table(spark, data_dir, t) for t in ("comm_aggr_month", "dim_website", "website"))))
    unit = checkpointed(_scaled(weights))
    pairs = earns.select(F.col("publisher_id").alias("id"), F.col("advertiser_cid").alias("item_id"))
    return sparse_top_k(unit, unit, k, pairs, members=pairs).select(
        F.col("user_id").alias("publisher_id"), "rank", F.col("item_id").alias("advertiser_cid"), "score")


def _scaled(weights: DataFrame) -> DataFrame:
    """Vectors (id, term, w) scaled to length 1."""
    norms = weights.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weights.join(norms, "id").select("id", "term", (F.col("w") / F.col("norm")).alias("w"))


ADVERTISERS_BY_DESCRIPTION_SQL = f"""
WITH v AS ({publisher_text.PUBLISHER_TFIDF_SQL}),
unit AS (SELECT publisher_id, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY publisher_id)) AS w FROM v),
earns AS (
  SELECT s.company AS publisher_id, f.advertiser_cid
  FROM comm_aggr_month f JOIN dim_website d ON f.dim_website = d.dimension_key JOIN website s ON s.id = d.website_id
  GROUP BY 1, 2 HAVING sum(f.sum_comm_amount_usd) > 0),
summed AS (SELECT advertiser_cid, term, sum(w) AS w FROM unit JOIN earns USING (publisher_id) GROUP BY 1, 2),
profile AS (SELECT advertiser_cid, term, w / sqrt(sum(w * w) OVER (PARTITION BY advertiser_cid)) AS w FROM summed),
scores AS (
  SELECT publisher_id, advertiser_cid, round(sum(unit.w * profile.w), 6) AS score
  FROM unit JOIN profile USING (term) GROUP BY 1, 2)
SELECT publisher_id, CAST(row_number() OVER best AS INTEGER) AS rank, advertiser_cid, score
FROM scores ANTI JOIN earns USING (publisher_id, advertiser_cid)
WHERE score > 0
WINDOW best AS (PARTITION BY publisher_id ORDER BY score DESC, advertiser_cid)
QUALIFY row_number() OVER best <= 10
"""


def _split_and_negatives(ratings: DataFrame, seed: int):
    # Every setting trains on and scores against this one split.
    split = checkpointed(with_split(ratings, "user_id", "item_id", 0.9, seed))
    positives = split.where(F.col("split") == "validation").select("user_id", "item_id")
    negatives = evaluate.sample_negatives(positives, ratings.select("item_id"), seed)
    return split, positives, negatives


def _held_out_auc(split, positives, negatives, params, seed, transform=None) -> DataFrame:
    train = split.where(F.col("split") == "train")
    if transform is not None:
        train = transform(train)
    model = recommend.train_implicit(train, seed=seed, **params)
    pos = recommend.score_pairs(model, positives)
    neg = recommend.score_pairs(model, negatives)
    return evaluate.mean_auc(evaluate.auc_per_user(pos, neg))


def category_model_auc(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Held-out mean per-user AUC of the tuned category-by-advertiser model on
    log revenue (child category as user, advertiser as item)."""
    return _tuned_auc(commission.category_log_ratings(spark, data_dir), seed)


def _tuned_auc(log_ratings: DataFrame, seed: int) -> DataFrame:
    split, positives, negatives = _split_and_negatives(log_ratings, seed)
    return _held_out_auc(split, positives, negatives, TUNED, seed)


def compare_settings(spark: SparkSession, data_dir: str, seed: int = SEED,
                     settings: list[tuple] | None = None) -> DataFrame:
    """Held-out mean AUC of every (transform, rank, iterations, reg, alpha)
    setting, all on one shared split and one shared set of negatives."""
    raw = commission.category_revenue_export(spark, data_dir)
    split, positives, negatives = _split_and_negatives(raw, seed)
    negatives = checkpointed(negatives)
    rows = []
    for transform, rank, iterations, reg, alpha in settings or SETTINGS:
        fn = commission.log_ratings if transform == "log10" else None
        params = dict(rank=rank, iterations=iterations, reg=reg, alpha=alpha)
        r = _held_out_auc(split, positives, negatives, params, seed, fn).first()
        rows.append((transform, rank, iterations, float(reg), float(alpha), r["mean_auc"]))
    return spark.createDataFrame(
        rows, "transform string, rank int, iterations int, reg_param double, alpha double, "
              "mean_auc double")


def recommend_by_category(model, site_categories: DataFrame, k: int) -> DataFrame:
    """Cold start: each (publisher, site, category) gets its category's top-k
    advertisers.  The model is asked once per distinct category, not per site."""
    cats = site_categories.select(F.col("category_id").alias("user_id")).distinct()
    recs = recommend.recommend(model, k, cats, "category_id", "advertiser_cid")
    return site_categories.distinct().join(recs, "category_id").select(
        "publisher_id", "site_id", "category_id", F.col("rank").cast("int"),
        "advertiser_cid", "score",
    )


def _new_site_recommendations(spark, data_dir, k, seed, as_of, days, report_auc):
    ratings = commission.category_revenue_export(spark, data_dir)
    if report_auc:
        auc = _tuned_auc(commission.log_ratings(ratings), seed).first()
        log.warning("category model held-out mean AUC %.6f over %d categories",
                    auc["mean_auc"] or float("nan"), auc["n_users"])
    model = recommend.train_implicit(ratings, seed=seed, **SERVING)
    sites = publishers.recent_site_categories(spark, data_dir, as_of, days)
    recs = recommend_by_category(model, sites, k)
    path = os.path.join(run_dir(spark, "new_site_recommendations"), "recommendations")
    recs.write.parquet(path)
    return spark.read.parquet(path)


def advertisers_for_new_sites(spark: SparkSession, data_dir: str, k: int = 10, seed: int = SEED,
                              as_of: str = "2015-08-01 00:00:00", days: int = 10,
                              report_auc: bool = True) -> DataFrame:
    """Cold-start recommendations for recently added websites through the
    best advertisers of each site's category; the tuned model's held-out AUC
    is logged and the recommendations are written to the shared folder."""
    return _new_site_recommendations(spark, data_dir, k, seed, as_of, days, report_auc)


def recommendation_lines(recs: DataFrame) -> DataFrame:
    """One text line per (site, category): ``site<TAB>category<TAB>a1,a2,...``
    with the advertisers in rank order."""
    grouped = recs.groupBy("site_id", "category_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "advertiser_cid"))).alias("r")
    )
    return grouped.select(F.concat_ws(
        "\t", F.col("site_id").cast("string"), F.col("category_id").cast("string"),
        F.array_join(F.transform("r", lambda x: x["advertiser_cid"].cast("string")), ","),
    ).alias("value"))


def site_recommendation_lines(spark: SparkSession, data_dir: str, k: int = 10,
                              seed: int = SEED) -> DataFrame:
    """Write each new website's recommended advertisers as text lines and read
    them back."""
    recs = _new_site_recommendations(spark, data_dir, k, seed, "2015-08-01 00:00:00", 10, False)
    path = os.path.join(run_dir(spark, "recommendation_lines"), "lines")
    recommendation_lines(recs).write.text(path)
    return spark.read.text(path)


def category_top_k_fixed(spark: SparkSession, data_dir: str, k: int = 10, seed: int = SEED,
                         as_of: str = "2015-08-01 00:00:00", days: int = 10) -> DataFrame:
    """Cold-start serving under fixed stand-in factors: every new website's
    category gets its k best advertisers, ties to the smaller advertiser id."""
    ratings = commission.category_revenue_export(spark, data_dir)
    sites = publishers.recent_site_categories(spark, data_dir, as_of, days) \
        .select("site_id", "category_id").distinct()
    known = ratings.select(F.col("user_id").alias("category_id")).distinct()
    cats = sites.select("category_id").distinct().join(known, "category_id", "left_semi")
    users = cats.select(F.col("category_id").cast("bigint").alias("id")).withColumn(
        "features", recommend.fixed_factors(F.col("id"), "c", seed))
    items = ratings.select(F.col("item_id").cast("bigint").alias("id")).distinct().withColumn(
        "features", recommend.fixed_factors(F.col("id"), "a", seed))
    top = recommend.top_k_by_factors(users, items, k)
    return sites.join(
        top.select(F.col("user_id").cast("int").alias("category_id"), "rank",
                   F.col("item_id").alias("advertiser_cid"), "score"),
        "category_id",
    ).select("site_id", "category_id", F.col("rank").cast("int"), "advertiser_cid",
             F.col("score").cast("bigint").alias("score"))


def _category_top_k_sql() -> str:
    return f"""
WITH r AS ({commission.CATEGORY_REVENUE_EXPORT_SQL}),
s AS (SELECT DISTINCT site_id, category_id FROM ({publishers.RECENT_SITE_CATEGORIES_SQL}) x),
c AS (SELECT DISTINCT category_id FROM s WHERE category_id IN (SELECT user_id FROM r)),
a AS (SELECT DISTINCT item_id FROM r),
sc AS (SELECT c.category_id, a.item_id AS advertiser_cid,
              CAST({fixed_dot_sql('c', 'a', 'c.category_id', 'a.item_id')} AS BIGINT) AS score
       FROM c CROSS JOIN a),
rk AS (SELECT *, row_number() OVER (PARTITION BY category_id
                                     ORDER BY score DESC, advertiser_cid) AS rank FROM sc)
SELECT s.site_id, s.category_id, CAST(rk.rank AS INTEGER) AS rank, rk.advertiser_cid, rk.score
FROM s JOIN rk USING (category_id) WHERE rk.rank <= 10
"""


CATEGORY_TOP_K_FIXED_SQL = _category_top_k_sql()
