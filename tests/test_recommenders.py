from pyspark.sql import functions as F

from bruteforce import negatives
from compare import assert_matches
from pubsignal.plans import advertisers, music


def test_category_top_k_fixed(spark, sf001, duck):
    df = advertisers.category_top_k_fixed(spark, sf001)
    assert_matches(df, duck, advertisers.CATEGORY_TOP_K_FIXED_SQL)


def _check_top_k(df, key, item, k):
    rows = df.collect()
    by = {}
    for r in rows:
        by.setdefault(r[key], []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= k
        assert len({r[item] for r in rs}) == len(rs)
        scores = [r["score"] for r in rs]
        assert scores == sorted(scores, reverse=True)
    return by


def test_advertisers_for_site(spark, sf001):
    df = advertisers.advertisers_for_site(spark, sf001)
    by = _check_top_k(df, "site_id", "advertiser_cid", 10)
    n_sites = advertisers.commission.website_advertiser_ratings(spark, sf001) \
        .select("site_id").distinct().count()
    assert len(by) == n_sites


def test_named_recommendations(spark, sf001):
    df = music.named_recommendations(spark, sf001)
    kinds = {r.kind for r in df.collect()}
    assert kinds == {"history", "recommended"}
    recs = df.where("kind = 'recommended'")
    assert recs.select("rank").distinct().count() == 5


def test_category_auc_above_chance(spark, sf001):
    r = advertisers.category_model_auc(spark, sf001).first()
    assert r.n_users > 0 and 0.5 < r.mean_auc <= 1.0


def test_new_sites_and_lines(spark, sf001):
    recs = advertisers.advertisers_for_new_sites(spark, sf001, report_auc=False)
    _check_top_k(recs.select(F.concat_ws(":", "publisher_id", "site_id", "category_id").alias("key"),
                             "rank", "advertiser_cid", "score"), "key", "advertiser_cid", 10)
    lines = advertisers.site_recommendation_lines(spark, sf001).collect()
    assert len(lines) == recs.select("site_id", "category_id").distinct().count()
    site, cat, ads = lines[0].value.split("\t")
    assert len(ads.split(",")) <= 10 and int(site) > 0 and int(cat) > 0


def test_compare_settings_shares_one_split(spark, sf001):
    rows = advertisers.compare_settings(spark, sf001).collect()
    assert [tuple(r)[:5] for r in rows] == advertisers.SETTINGS
    assert all(0.5 < r.mean_auc <= 1 for r in rows) and len({r.mean_auc for r in rows}) > 1
    tuned = advertisers.category_model_auc(spark, sf001).first().mean_auc
    assert abs(rows[4].mean_auc - tuned) < 0.1


def test_play_model_beats_chance(spark, sf001):
    assert music.play_model_auc(spark, sf001).first().mean_auc > 0.55


def test_saved_play_model_serves_without_training(spark, sf001, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    factors = {(r.side, r.id): list(r.features) for r in music.train_play_model(spark, sf001, model_path=path).collect()}

    def refuse(*args, **more):
        raise AssertionError("trained again")

    monkeypatch.setattr(music, "fit_play_model", refuse)
    recs = music.named_recommendations(spark, sf001, model_path=path).where("kind = 'recommended'").collect()
    assert len(recs) == 5
    for r in recs:
        want = sum(a * b for a, b in zip(factors["user", r.user_id], factors["item", r.artist_id]))
        assert abs(r.score - want) < 1e-3 * max(1.0, abs(want))


def test_every_new_site_of_a_known_category_is_served(spark, sf001):
    recs = advertisers.advertisers_for_new_sites(spark, sf001, report_auc=False)
    known = {r.user_id for r in advertisers.commission.category_revenue_export(spark, sf001).collect()}
    sites = advertisers.publishers.recent_site_categories(spark, sf001, "2015-08-01 00:00:00", 10).collect()
    want = {(r.site_id, r.category_id) for r in sites if r.category_id in known}
    assert {(r.site_id, r.category_id) for r in recs.collect()} == want and want
