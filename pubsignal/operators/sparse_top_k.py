"""Exact top-k by the product of sparse vectors, such as TF-IDF weights by term.

Users are dealt into blocks.  A block meets the items in blocks too, one after
the other, those that promise high scores first.  No item of a block can score
more with a user than the product with the block's highest weight of each term,
so users whose k best are already above that skip the whole block.

Items that are sums of many vectors are added up where they are used: a task
gets the vectors of a block's members, and then the users.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubsignal.operators.indexing import indexed_with_count
from pubsignal.session import checkpointed

USER_BLOCK = 1024
ITEM_BLOCK = 512
DIGITS = 6
# Most bytes of the sums of one block of items.
SUM_BYTES = 128 << 20
_ROWS = "ub int, ib int, ids array<bigint>, sizes array<int>, terms array<bigint>, weights array<double>, known array<array<bigint>>"


def _vectors(weights: DataFrame) -> DataFrame:
    """One row per id: its terms, by hash and in order, and their weights; ``peak`` is the highest."""
    return weights.where("w <> 0").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(F.xxhash64("term").alias("term"), F.col("w").cast("double").alias("w")))).alias("v"),
        F.max("w").alias("peak"))


def _blocks(vectors: DataFrame, block: str) -> DataFrame:
    """All vectors of a block in one row, by id."""
    rows = vectors.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("id", "v", "known"))).alias("r"))
    flat = F.flatten(F.transform("r", lambda x: x["v"]))
    return rows.select(block, F.col("r.id").alias("ids"), F.transform("r", lambda x: F.size(x["v"])).alias("sizes"),
                       F.transform(flat, lambda x: x["term"]).alias("terms"), F.transform(flat, lambda x: x["w"]).alias("weights"),
                       F.col("r.known").alias("known"))


class _Block:
    """Users, and the best items that they have met so far."""

    def __init__(self, ids, sizes, terms, weights, known, k: int):
        self.ids, self.k = np.asarray(ids), k
        self.known = [np.empty(0, np.int64) if own is None else np.asarray(own) for own in known]
        self.terms, column = np.unique(np.asarray(terms), return_inverse=True)
        self.weights = np.zeros((len(self.ids), len(self.terms)))
        self.weights[np.repeat(np.arange(len(self.ids)), sizes), column] = weights
        self.items = np.zeros((len(self.ids), 0), np.int64)
        self.scores = np.zeros((len(self.ids), 0))
        self.scored = 0

    def meet(self, ids, sizes, terms, weights) -> None:
        ids, terms, weights = np.asarray(ids), np.asarray(terms), np.asarray(weights)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        shared = self.terms[at] == terms
        highest = np.zeros(len(self.terms))
        np.maximum.at(highest, at[shared], weights[shared])
        least = self.scores[:, -1] if self.scores.shape[1] == self.k else np.zeros(len(self.ids))
        # An equal score can still win by its smaller id.
        open_ = np.flatnonzero(self.weights @ highest + 10.0 ** -DIGITS >= np.maximum(least, 10.0 ** -DIGITS))
        if not len(open_):
            return
        items = np.zeros((len(self.terms), len(ids)))
        items[at[shared], np.repeat(np.arange(len(ids)), sizes)[shared]] = weights[shared]
        scores = (self.weights[open_] @ items).round(DIGITS)
        self.scored += scores.size
        for row, user in enumerate(open_):
            scores[row, np.isin(ids, self.known[user])] = 0
        scores = np.concatenate([self._padded(self.scores)[open_], scores], axis=1)
        items = np.concatenate([self._padded(self.items)[open_], np.broadcast_to(ids, (len(open_), len(ids)))], axis=1)
        order = np.lexsort((items, -scores), axis=1)[:, :self.k]
        self.scores, self.items = self._padded(self.scores), self._padded(self.items)
        self.scores[open_] = np.take_along_axis(scores, order, 1)
        self.items[open_] = np.take_along_axis(items, order, 1)

    def _padded(self, best: np.ndarray) -> np.ndarray:
        return np.pad(best, ((0, 0), (0, self.k - best.shape[1])))

    def rows(self) -> pd.DataFrame:
        user, rank = np.nonzero(self.scores > 0)
        return pd.DataFrame({"user_id": self.ids[user], "rank": rank + 1, "item_id": self.items[user, rank],
                             "score": self.scores[user, rank]})


def sparse_top_k(users: DataFrame, items: DataFrame, k: int, known: DataFrame | None = None,
                 user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK, members: DataFrame | None = None) -> DataFrame:
    """The k items with the highest products for every user: (user_id, rank, item_id, score).

    ``users`` and ``items`` are weights (id, term, w), none below 0.  Scores are
    rounded to six decimals; only those above 0 count, and ties go to the
    smaller item.  Pairs (id, item_id) of ``known`` are left out before ranking.
    With ``members`` (id, item_id), an item is the sum of its members' vectors
    in ``items``, scaled to length 1.
    """
    if members is not None:
        return _top_k_of_sums(users, items, k, known, members, item_block)
    none = F.lit(None).cast("array<bigint>")
    user_vectors = _vectors(users).withColumn("known", none)
    if known is not None:
        owned = known.groupBy("id").agg(F.collect_set(F.col("item_id").cast("bigint")).alias("known"))
        user_vectors = user_vectors.drop("known").join(owned, "id", "left")
    user_vectors, item_vectors = checkpointed(user_vectors), checkpointed(_vectors(items).withColumn("known", none))
    n_users, n_items = (max(1, math.ceil(v.count() / size)) for v, size in ((user_vectors, user_block), (item_vectors, item_block)))
    # Items of few terms have high weights; they come first, by ranges of their highest weight.
    edges = item_vectors.approxQuantile("peak", [i / n_items for i in range(1, n_items)], 0.1 / n_items) if n_items > 1 else []
    place = sum((F.when(F.col("peak") < e, 1).otherwise(0) for e in edges), F.lit(0))
    ub = _blocks(user_vectors.withColumn("ub", F.pmod(F.xxhash64("id"), F.lit(n_users)).cast("int")), "ub").withColumn("ib", F.lit(-1))
    ib = _blocks(item_vectors.withColumn("ib", place.cast("int")), "ib").withColumn(
        "ub", F.explode(F.sequence(F.lit(0), F.lit(n_users - 1))))

    def run(batches):
        block, at = None, None
        for pdf in batches:
            for own, place, *rest in pdf.itertuples(index=False):
                if place < 0:
                    if block is not None:
                        yield block.rows()
                    block, at = _Block(*rest, k), own
                elif block is not None and at == own:
                    block.meet(*rest[:4])
        if block is not None:
            yield block.rows()

    columns = [c.split()[0] for c in _ROWS.split(", ")]
    rows = ub.select(columns).union(ib.select(columns)).repartition(n_users, "ub").sortWithinPartitions("ub", "ib")
    return rows.mapInPandas(run, "user_id bigint, rank int, item_id bigint, score double")


def _best_sums(k: int, terms: int, size: int):
    """Add up a block's items from their members, then rank them for every user."""
    def run(batches):
        block, sums, scaled = None, None, False
        for pdf in batches:
            found = []
            for own, user, id_, places, at, weights in pdf.itertuples(index=False):
                if own != block:
                    block, sums, scaled = own, np.zeros((terms, size)), False
                if not user:
                    sums[np.ix_(at, places)] += weights[:, None]
                    continue
                if not scaled:
                    length = np.sqrt(np.einsum("ij,ij->j", sums, sums))
                    sums /= np.where(length > 0, length, 1)
                    scaled = True
                scores = (weights @ sums[at]).round(DIGITS)
                if places is not None:
                    scores[places] = 0
                least = np.partition(scores, -k)[-k] if k < size else 0
                best = np.flatnonzero((scores >= least) & (scores > 0))
                best = best[np.argsort(-scores[best], kind="stable")[:k]]
                found.append((id_, block, best, scores[best]))
            if found:
                n = [len(f[2]) for f in found]
                yield pd.DataFrame({"user_id": np.repeat([f[0] for f in found], n), "block": np.repeat([f[1] for f in found], n),
                                    "place": np.concatenate([f[2] for f in found]), "score": np.concatenate([f[3] for f in found])})
    return run


def _top_k_of_sums(users: DataFrame, items: DataFrame, k: int, known: DataFrame | None, members: DataFrame,
                   item_block: int) -> DataFrame:
    terms, n_terms = indexed_with_count(items.select("term").distinct(), ["term"], "at")
    numbered, n_items = indexed_with_count(members.select("item_id").distinct(), ["item_id"], "n")
    size = max(1, min(item_block, SUM_BYTES // (8 * max(n_terms, 1))))
    # Small tables still get a task for every core.
    blocks = max(1, math.ceil(n_items / size), min(users.sparkSession.sparkContext.defaultParallelism, math.ceil(n_items / 32)))
    # Within a block, a smaller place means a smaller item.
    numbered = numbered.select("item_id", F.pmod("n", F.lit(blocks)).cast("int").alias("block"), F.floor(F.col("n") / blocks).cast("int").alias("place"))

    def vectors(weights):
        own = F.collect_list(F.struct(F.col("at").cast("int").alias("at"), F.col("w").cast("double").alias("w")))
        return weights.where("w <> 0").join(terms, "term").groupBy("id").agg(F.array_sort(own).alias("v"))

    def places(pairs):
        return pairs.join(numbered, "item_id").groupBy("id", "block").agg(F.array_sort(F.collect_set("place")).alias("places"))

    # Known items join the users before these are copied to every block.
    by_block = F.map_from_entries(F.collect_list(F.struct("block", "places"))).alias("known")
    alone = vectors(users).withColumn("known", F.lit(None).cast("map<int, array<int>>")) if known is None else vectors(users).join(
        places(known).groupBy("id").agg(by_block), "id", "left")
    left_out = alone.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn(
        "places", F.col("known")[F.col("block")])
    rows = [df.select("block", F.lit(user).alias("user"), "id", "places", F.col("v.at").alias("at"), F.col("v.w").alias("weights"))
            for user, df in ((False, places(members).join(vectors(items), "id")), (True, left_out))]
    dealt = rows[0].union(rows[1]).repartitionById(blocks, "block").sortWithinPartitions("block", "user", "id")
    best = dealt.mapInPandas(_best_sums(k, n_terms, math.ceil(n_items / blocks)), "user_id bigint, block int, place int, score double")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "place", "block")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(
        numbered, ["block", "place"]).select("user_id", "rank", F.col("item_id").cast("bigint").alias("item_id"), "score")
