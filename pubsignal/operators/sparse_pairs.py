"""All pairs of sparse vectors with a high product, such as TF-IDF weights by term.

Vectors are dealt into parts, and every two parts meet in one task.  It keeps
one part as lists of vectors by term and looks up the other's vectors one by
one, so only pairs that are alike ever become rows, and what is stored grows
with the vectors times the few parts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsignal.session import checkpointed

# A part has at most about so many vectors and weights.
PART_ROWS = 8192
PART_WEIGHTS = 4 << 20
# Pairs handed on at once.
_PAIRS = 1 << 18


class _Part:
    """Vectors by term."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.ids = ids
        every = np.concatenate(terms)
        order = np.argsort(every, kind="stable")
        self.rows = np.repeat(np.arange(len(ids)), [len(t) for t in terms])[order]
        self.weights = np.concatenate(weights)[order]
        self.terms, self.starts, self.sizes = np.unique(every[order], return_index=True, return_counts=True)

    def products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The product of one vector with each of the part."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        shared = self.terms[at] == terms
        at, weights = at[shared], weights[shared]
        sizes = self.sizes[at]
        places = np.arange(sizes.sum()) + np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.rows[places], self.weights[places] * np.repeat(weights, sizes), len(self.ids))


def _meet(least: float):
    def pairs(part: _Part, vectors: pd.DataFrame):
        found, n = [], 0
        for own, alone, terms, weights in vectors[["id", "alone", "terms", "weights"]].itertuples(index=False):
            products = part.products(terms, weights)
            near = np.flatnonzero(products >= least)
            if alone:
                near = near[part.ids[near] > own]
            if len(near):
                ids = part.ids[near]
                found.append(pd.DataFrame({"a": np.minimum(ids, own), "b": np.maximum(ids, own), "cosine": products[near]}))
                n += len(near)
            if n > _PAIRS:
                yield pd.concat(found)
                found, n = [], 0
        if found:
            yield pd.concat(found)

    def run(batches):
        task, kept, part = None, [], None
        for batch in batches:
            for (number, streamed), rows in batch.groupby(["task", "streamed"]):
                if number != task:
                    task, kept, part = number, [], None
                if not streamed:
                    kept.append(rows)
                elif kept:
                    part = part or _Part(*(np.concatenate([k[c] for k in kept]) for c in ("id", "terms", "weights")))
                    yield from pairs(part, rows)

    return run


def similar_pairs(unit: DataFrame, least: float, part_rows: int = PART_ROWS) -> DataFrame:
    """Pairs (a, b, cosine), a < b, of vectors (id, term, w) of length 1 whose product is ``least`` or more, above 0."""
    own = F.array_sort(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "w")))
    vectors = checkpointed(unit.groupBy("id").agg(own.alias("v")).select(
        "id", F.col("v.term").alias("terms"), F.col("v.w").alias("weights")))
    n, weights = vectors.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    # Small tables still get a task for every core.
    spread = min(math.ceil((2 * unit.sparkSession.sparkContext.defaultParallelism) ** 0.5), math.ceil(n / 256))
    parts = max(1, math.ceil(n / part_rows), math.ceil(weights / PART_WEIGHTS), spread)
    met = vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    low, high, alone = F.least("part", "other"), F.greatest("part", "other"), F.col("part") == F.col("other")
    rows = met.select((F.floor(high * (high + 1) / 2) + low).cast("int").alias("task"), alone.alias("alone"), "id", "terms", "weights",
                      F.explode(F.when(alone, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.col("part") > F.col("other")))).alias("streamed"))
    dealt = rows.repartitionById(parts * (parts + 1) // 2, "task").sortWithinPartitions("task", "streamed")
    kind = unit.schema["id"].dataType.simpleString()
    return dealt.mapInPandas(_meet(least), f"a {kind}, b {kind}, cosine double")
