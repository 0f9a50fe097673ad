import pytest

from compare import assert_matches
from pubsignal.operators import profile
from pubsignal.plans import linkage
from pubsignal.sources import lines


def test_records_and_counts(spark, sf001, duck):
    assert_matches(linkage.linkage_records(spark, sf001), duck, linkage.LINKAGE_RECORDS_SQL)
    assert_matches(linkage.linkage_match_counts(spark, sf001), duck,
                   linkage.LINKAGE_MATCH_COUNTS_SQL)


def test_profiles(spark, sf001, duck):
    assert_matches(linkage.linkage_score_stats(spark, sf001), duck,
                   linkage.LINKAGE_SCORE_STATS_SQL, digits=9)
    assert_matches(linkage.linkage_stats_with_missing(spark, sf001), duck,
                   linkage.LINKAGE_STATS_WITH_MISSING_SQL, digits=9)
    assert_matches(linkage.linkage_block_profiles(spark, sf001), duck,
                   linkage.LINKAGE_BLOCK_PROFILES_SQL, digits=6)
    assert_matches(linkage.linkage_merged_profile(spark, sf001), duck,
                   linkage.LINKAGE_MERGED_PROFILE_SQL, digits=6)


JOBS = [linkage.linkage_records, linkage.linkage_match_counts, linkage.linkage_score_stats,
        linkage.linkage_stats_with_missing, linkage.linkage_block_profiles, linkage.linkage_merged_profile,
        linkage.linkage_entities, linkage.linkage_score_quantiles]


@pytest.mark.parametrize("bad", [
    "1,2,0.5,?,1,?,1,0,0,0,1", "1,2,0.5,?,1,?,1,0,0,0,1,TRUE,", "1,x,0.5,?,1,?,1,0,0,0,1,TRUE",
    "1,2,0.5,?,1,?,1,0,0,0,abc,TRUE", "1,2,0.5,?,1,?,1,0,0,0,1,MAYBE",
])
def test_malformed_line_fails_every_job(spark, tmp_path, bad):
    # Made-up lines; only one field of the second is wrong.
    rows = [(1, 1, "1,2,1,?,0,?,1,0,0,0,1,TRUE"), (2, 1, bad)]
    spark.createDataFrame(rows, "line_id bigint, block_id int, line string").write.parquet(
        str(tmp_path / "linkage_line.parquet"))
    for job in JOBS:
        with pytest.raises(Exception, match="linkage"):
            job(spark, str(tmp_path)).collect()


def test_entities_match_sql_and_follow_chains(spark, sf001, duck, tmp_path):
    assert_matches(linkage.linkage_entities(spark, sf001), duck, linkage.LINKAGE_ENTITIES_SQL)
    # Made-up pairs: a chain across blocks, a pair with itself and a record that matches no one.
    pairs = [(9, 8, True), (7, 8, True), (7, 3, True), (3, 9, False), (5, 5, True), (6, 3, False)]
    rows = [(k, k % 2, f"{a},{b},1,?,0,?,1,0,0,0,1,{m}") for k, (a, b, m) in enumerate(pairs)]
    spark.createDataFrame(rows, "line_id bigint, block_id int, line string").write.parquet(
        str(tmp_path / "linkage_line.parquet"))
    got = {tuple(r) for r in linkage.linkage_entities(spark, str(tmp_path)).collect()}
    assert got == {(3, 3, 4), (7, 3, 4), (8, 3, 4), (9, 3, 4), (5, 5, 1), (6, 6, 1)}


def _assert_ranks(rows, values):
    """Every percentile is within one percent of its rank among ``values`` by (pos, is_match)."""
    last = {}
    for r in sorted(rows, key=lambda r: (r.pos, r.is_match, r.percent)):
        own = values[r.pos, r.is_match]
        assert r.n == len(own)
        assert sum(v < r.value for v in own) / r.n <= r.percent / 100 + 0.01
        assert sum(v <= r.value for v in own) / r.n >= r.percent / 100 - 0.01
        assert last.get((r.pos, r.is_match), r.value) <= r.value
        last[r.pos, r.is_match] = r.value
    assert len(rows) == 7 * len(values) and set(last) == set(values)


def test_quantiles_keep_their_ranks(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        values = {}
        for r in linkage.linkage_records(spark, folder).collect():
            for pos, name in enumerate(lines.LINKAGE_SCORES):
                if r[name] is not None:
                    values.setdefault((pos, r.is_match), []).append(r[name])
        _assert_ranks(linkage.linkage_score_quantiles(spark, folder).collect(), values)


def test_quantiles_of_many_uneven_blocks(spark):
    # 200,000 distinct values; one block holds half of them, the others are small and sorted.
    x = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, cast(id / 500 as int)) AS block_id", "true AS is_match", "sqrt(id) AS score")
    summaries = profile.quantile_summaries(x, ["block_id", "is_match"], ["score"])
    rows = profile.merged_quantiles(summaries, ["pos", "feature", "is_match"], [1, 5, 25, 50, 75, 95, 99]).collect()
    _assert_ranks(rows, {(0, True): [k ** 0.5 for k in range(200_000)]})
    empty = profile.quantile_summaries(x.limit(0), ["is_match"], ["score"])
    assert profile.merged_quantiles(empty, ["pos"], [50]).count() == 0


def test_match_model_tells_matches_apart(spark, sf001):
    rows = linkage.linkage_match_model(spark, sf001).collect()
    test_lines = linkage.with_pair_draw(linkage.linkage_records(spark, sf001)).where("draw >= 0.9")
    assert sorted(r.line_id for r in rows) == sorted(r.line_id for r in test_lines.collect())
    assert all(0 <= r.probability <= 1 for r in rows)
    yes = [r.probability for r in rows if r.is_match]
    no = [r.probability for r in rows if not r.is_match]
    assert sum(a > b for a in yes for b in no) >= 0.95 * len(yes) * len(no) > 0


def test_missing_positions_and_merge(spark):
    rows = [(1, 1, "1,2,1,?,0,?,1,0,0,0,1,true"), (2, 1, "1,3,3,?,0,?,1,0,0,0,1,FALSE"),
            (3, 2, '"id_1","id_2"'), (4, 2, "1,4,?,?,0,?,1,0,0,0,1,FALSE")]
    df = lines.parse_linkage(spark.createDataFrame(rows, "line_id bigint, block_id int, line string"))
    s = {r.pos: r for r in profile.stats_with_missing(df, lines.LINKAGE_SCORES).collect()}
    assert (s[0].n, s[0].missing, s[0].mean, s[0].stddev) == (2, 1, 2.0, 1.0)
    assert (s[1].n, s[1].missing, s[1].mean, s[1].stddev) == (0, 3, None, None)
    merged = {r.pos: r for r in profile.merge_profiles(
        profile.grouped_profiles(df, "block_id", lines.LINKAGE_SCORES)).collect()}
    assert merged[0].mean == pytest.approx(2.0) and merged[0].stddev == pytest.approx(1.0)
    assert merged[1].mean is None and merged[1].n == 0


def test_sample_moments_small(spark):
    # Small made-up amounts; the sample deviation is checked against statistics.stdev.
    vals = [5.65, 112.0, 37.5, 10000.0, 1800.0, 29000.0, 71000.0, 8.0, 4.39, 8900.0, 19.0,
            1250.0, 22.0, 1995.0, 32.0, 45.0, 3000.0, 1100.0, 41.0, 350000.0, 1200.0, 2000.0,
            230000.0, 675.01]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = profile.sample_moments(df, "x").first()
    assert r.n == 24
    assert r.mean == pytest.approx(sum(vals) / 24)
    import statistics
    assert r.stddev == pytest.approx(statistics.stdev(vals))
