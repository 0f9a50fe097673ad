"""Serving newcomers, checking recommendations on later months, and recommending by description."""

import numpy as np
import pytest
from compare import assert_matches, assert_same_rows, rows_of_duck, rows_of_spark
from pubsignal.operators.sparse_top_k import _Block, sparse_top_k
from pubsignal.plans import advertisers, music


def test_newcomers_are_served_from_files(spark, tmp_path):
    known, newcomers, model = (str(tmp_path / x) for x in ("known", "newcomers", "model"))
    rng = np.random.default_rng(2)
    # Two groups of listeners and artists that don't mix.
    plays = [(u, 2 * int(a) + u % 2, int(n)) for u in range(60) for a, n in zip(rng.integers(0, 15, 12), rng.integers(1, 90, 12))]
    some, others = [(2, 9), (4, 3), (8, 20), (10, 7)], [(3, 5), (5, 30), (9, 8), (11, 4)]
    later = [(100, *p) for p in some] + [(101, *p) for p in some[::-1]] + [(102, *p) for p in others]
    later += [(103, 999, 7), (104, 999, 1)] + [(104, *p) for p in others]
    for rows, path in ((plays, known), (later, newcomers)):
        spark.createDataFrame([(" ".join(map(str, r)),) for r in rows], "value string").write.text(path)
    music.train_from_files(spark, known, model)
    lists = {}
    for r in music.recommend_to_newcomers(spark, newcomers, model).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append((r.artist_id, r.score))
    assert lists.keys() == {100, 101, 102, 104} and all(len(v) == 5 for v in lists.values())
    assert lists[100] == lists[101] and lists[102] == lists[104]
    assert {a % 2 for a, _ in lists[100]} == {0} and {a % 2 for a, _ in lists[102]} == {1}


def test_backtest(spark, sf001, duck):
    found = advertisers.site_recommendation_backtest(spark, sf001)
    columns = ["n_sites", "n_new_pairs", "popular_hits"]
    assert_same_rows(rows_of_spark(found, columns), rows_of_duck(duck, advertisers.SITE_RECOMMENDATION_BACKTEST_SQL, columns))
    row = found.first()
    n = duck.sql("SELECT count(DISTINCT advertiser_cid) FROM comm_aggr_month WHERE month <= 201506").fetchall()[0][0]
    assert row.model_hits > 1.5 * 10 * row.n_new_pairs / n


def test_advertisers_by_description(spark, sf001, duck):
    assert_matches(advertisers.advertisers_by_description(spark, sf001), duck, advertisers.ADVERTISERS_BY_DESCRIPTION_SQL)


@pytest.mark.parametrize("blocks", [(1000, 1000), (7, 5)])
def test_sparse_top_k_equals_all_products(spark, blocks):
    rng = np.random.default_rng(4)
    users, items = (np.where(rng.random((n, 30)) < 0.2, rng.integers(1, 4, (n, 30)) / 4, 0) for n in (40, 33))
    items[5] = items[9]
    known = {(u, i) for u in range(40) for i in range(33) if (u * i) % 5 == 1}
    rows = [spark.createDataFrame([(i, f"t{t}", float(x)) for i, v in enumerate(m) for t, x in enumerate(v)], "id long, term string, w double")
            for m in (users, items)]
    found = sparse_top_k(*rows, 4, spark.createDataFrame(sorted(known), "id long, item_id long"), *blocks).collect()
    expected = set()
    for u in range(40):
        best = sorted((-round(float(users[u] @ items[i]), 6), i) for i in range(33) if (u, i) not in known)[:4]
        expected |= {(u, rank, i, -s) for rank, (s, i) in enumerate(best, 1) if s}
    assert {tuple(r) for r in found} == expected
    assert sparse_top_k(rows[0], rows[1].where("false"), 4).count() == 0


def test_blocks_without_a_chance_are_skipped():
    users = _Block([1, 2], [2, 1], [10, 20, 10], [0.5, 0.5, 1.0], [None, None], 1)
    users.meet([7, 8], [1, 2], [10, 10, 20], [0.9, 0.8, 0.8])
    before = users.scored
    users.meet([3], [1], [20], [0.3])
    assert users.scored == before
    users.meet([4], [1], [10], [0.9])
    assert users.items.tolist() == [[8], [4]]


@pytest.mark.parametrize("item_block", [1000, 4])
def test_items_can_be_sums_of_members(spark, item_block):
    rng = np.random.default_rng(6)
    users = np.where(rng.random((40, 30)) < 0.2, rng.integers(1, 4, (40, 30)) / 4, 0)
    belongs = rng.random((40, 70)) < 0.15
    belongs[:, 5] = belongs[:, 9]
    weights = spark.createDataFrame([(i, f"t{t}", float(x)) for i, v in enumerate(users) for t, x in enumerate(v) if x], "id long, term string, w double")
    members = spark.createDataFrame([(int(u), int(i)) for u, i in np.argwhere(belongs)], "id long, item_id long")
    found = sparse_top_k(weights, weights, 4, members, item_block=item_block, members=members)
    # Sums are made in the tasks that use them, not as a row per item and term.
    assert "sum(w" not in found._jdf.queryExecution().optimizedPlan().toString()
    sums = belongs.T @ users
    scores = np.where(belongs, 0, users @ (sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]).T).round(6)
    got = {(r.user_id, r["rank"]): (r.item_id, r.score) for r in found.collect()}
    order = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    assert got == {(u, rank + 1): (i, scores[u, i]) for u in range(40) for rank, i in enumerate(order[u]) if scores[u, i] > 0}


def test_known_items_join_users_before_blocks(spark):
    # Made-up rows: a repeated pair, a member without a vector, and missing ids.
    weights = spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.0), (3, "b", 1.0), (None, "a", 1.0)], "id long, term string, w double")
    pairs = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (3, 12), (9, 13), (None, 10)], "id long, item_id long")
    found = sparse_top_k(weights, weights, 2, pairs, item_block=1, members=pairs)
    # Joined by block, every vector would be shuffled once more for each of the blocks.
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert joins and not any("block" in line for line in joins)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 11, 1.0), (2, 1, 10, 1.0), (None, 1, 10, 1.0), (None, 2, 11, 1.0)}
