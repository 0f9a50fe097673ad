from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from compare import assert_matches, assert_same_rows, rows_of_spark
from pubsignal.plans import music
from pubsignal.sources import lines


def test_parsers_match_sql(spark, sf001, duck):
    assert_matches(music.artist_names(spark, sf001), duck, music.ARTIST_NAMES_SQL)
    assert_matches(music.artist_aliases(spark, sf001), duck, music.ARTIST_ALIASES_SQL)


def test_name_and_alias_edge_lines(spark):
    rows = [(1, "artist_data.txt", "1\t A "), (2, "artist_data.txt", "x\tB"),
            (3, "artist_data.txt", "3"), (4, "artist_data.txt", "7\t"),
            (5, "artist_data.txt", " 8\tpadded"), (6, "artist_data.txt", "99999999999\tbig"),
            (7, "artist_data.txt", "+9\tsigned\t"),
            (8, "artist_alias.txt", "1\t2"), (9, "artist_alias.txt", "\t9"),
            (10, "artist_alias.txt", "1\t5")]
    df = spark.createDataFrame(rows, "line_id bigint, file string, line string")
    names = {(r.artist_id, r.name) for r in lines.parse_artist_names(df).collect()}
    assert names == {(1, "A"), (7, ""), (9, "signed")}
    assert {tuple(r) for r in lines.parse_artist_aliases(df).collect()} == {(1, 5)}
    bad = spark.createDataFrame([(1, "artist_alias.txt", "1\tx")], "line_id bigint, file string, line string")
    with pytest.raises(Exception):
        lines.parse_artist_aliases(bad).collect()


def test_canonical_plays_and_catalogue(spark, sf001, duck):
    df = music.canonical_plays(spark, sf001)
    assert_matches(df, duck, music.CANONICAL_PLAYS_SQL)
    assert_matches(music.item_catalogue(spark, sf001), duck, music.ITEM_CATALOGUE_SQL)
    assert_matches(music.user_history_names(spark, sf001), duck, music.USER_HISTORY_NAMES_SQL)


def test_split_and_fixed_scores(spark, sf001, duck):
    assert_matches(music.play_split(spark, sf001), duck, music.PLAY_SPLIT_SQL)
    assert_matches(music.play_pair_scores_fixed(spark, sf001), duck,
                   music.PLAY_PAIR_SCORES_FIXED_SQL)


def test_play_stats(spark, sf001, duck):
    assert_matches(music.play_count_stats(spark, sf001), duck, music.PLAY_COUNT_STATS_SQL)


@pytest.fixture(scope="module")
def split_rows(spark, sf001):
    return rows_of_spark(music.play_split(spark, sf001), ["user_id", "artist_id", "split"])


def test_negative_samples_equal_sequential_loop(spark, sf001, split_rows):
    pos = defaultdict(set)
    for u, a, s in split_rows:
        if s == "validation":
            pos[u].add(a)
    catalogue = sorted({a for _, a, _ in split_rows})
    expected = bf.negatives(pos, catalogue)
    want = [(u, d, a) for u, got in expected.items() for d, a in got]
    got = rows_of_spark(music.negative_samples(spark, sf001), ["user_id", "draw", "artist_id"])
    assert_same_rows(got, want)


def test_auc_fixed_equals_pairwise(spark, sf001, split_rows):
    per_user = {r.user_id: r for r in music.auc_per_user_fixed(spark, sf001).collect()}
    negs = defaultdict(list)
    for r in music.negative_samples(spark, sf001).collect():
        negs[r.user_id].append(r.artist_id)
    pos = defaultdict(list)
    for u, a, s in split_rows:
        if s == "validation":
            pos[u].append(a)
    fa = {}

    def score(u, a):
        if ("u", u) not in fa:
            fa[("u", u)] = bf.factors("u", u)
        if ("i", a) not in fa:
            fa[("i", a)] = bf.factors("i", a)
        return sum(x * y for x, y in zip(fa[("u", u)], fa[("i", a)]))

    checked = 0
    for u in sorted(pos)[:60]:
        if not negs[u]:
            assert u not in per_user
            continue
        want = bf.auc([score(u, a) for a in pos[u]], [score(u, a) for a in negs[u]])
        assert per_user[u].auc == pytest.approx(want, abs=1e-12)
        assert per_user[u].n_pos == len(pos[u])
        checked += 1
    assert checked > 10
    m = music.mean_auc_fixed(spark, sf001).first()
    assert m.n_users == len(per_user)


def test_top_k_fixed_equals_brute_force(spark, sf001, split_rows):
    users = sorted({u for u, _, _ in split_rows})[:40]
    items = sorted({a for _, a, _ in split_rows})
    fi = {a: bf.factors("i", a) for a in items}
    got = music.play_top_k_fixed(spark, sf001, k=5).where(F.col("user_id").isin(users))
    got_rows = rows_of_spark(got, ["user_id", "rank", "artist_id", "score"])
    want = []
    for u in users:
        fu = bf.factors("u", u)
        scored = sorted(((-sum(x * y for x, y in zip(fu, fi[a])), a) for a in items))[:5]
        want += [(u, r + 1, a, -s) for r, (s, a) in enumerate(scored)]
    assert_same_rows(got_rows, want)


def test_top_k_and_chains_match_sql(spark, sf001, duck):
    assert_matches(music.play_top_k_fixed(spark, sf001), duck, music.PLAY_TOP_K_FIXED_SQL)
    assert_matches(music.alias_chain_resolution(spark, sf001), duck,
                   music.ALIAS_CHAIN_RESOLUTION_SQL)


def test_negatives_and_auc_match_sql(spark, sf001, duck):
    assert_matches(music.negative_samples(spark, sf001), duck, music.NEGATIVE_SAMPLES_SQL)
    assert_matches(music.auc_per_user_fixed(spark, sf001), duck, music.AUC_PER_USER_FIXED_SQL,
                   digits=9)
    assert_matches(music.mean_auc_fixed(spark, sf001), duck, music.MEAN_AUC_FIXED_SQL, digits=9)


def test_auc_stores_plays_without_their_count(spark, sf001, monkeypatch):
    stored = []
    keep = music.checkpointed
    monkeypatch.setattr(music, "checkpointed", lambda df: stored.append(df.columns) or keep(df))
    music.auc_per_user_fixed(spark, sf001)
    assert stored == [["user_id", "artist_id", "split"]]
