"""Mix the sources of a text collection to target weights by repeating or leaving out documents.

Each source's words give the rate at which its documents repeat.  A document
is emitted once for every whole part of the rate, and once more if its hash
says so, with the remaining fraction as probability.  Only built-in column
expressions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pubsignal.session import load_table, run_dir

# Weights of the sources in order of their names; they repeat beyond the last.
WEIGHTS = (3, 1, 2)
# Words of the mix as a share of all words, and the most often a source may repeat.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
SEED = 17
# Steps in which the draws of a source are summed up.
_STEPS = 4096


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(seed: int, *keys: str) -> Column:
    """A repeatable uniform number in [0, 1) from a row's values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Target words per source, from (source, source_size), null sources last.

    The sources share ``share`` of all words by weight.  None gets more than
    ``most`` times its own words; what is too much for one goes to the others by
    weight.  With sources in the order in which they reach that limit, the words
    left per unit of weight rise until the first that doesn't reach it, then
    fall, so their maximum is what the others get.
    """
    ordered = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    limited = sizes.withColumn("_weight", weight).withColumn("_limit", most * F.col("source_size"))
    before = W.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    earlier = before.rowsBetween(W.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    still = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0))
    return (limited.withColumn("_level", left / still)
            .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)).cast("double"))
            .select("source", "source_size", "target"))


def repetition_rates(sized: DataFrame, **mix) -> DataFrame:
    """Per source of ``sized`` (source, size, draw): its target, ``whole`` copies and ``below``.

    A document gets one more copy if its draw is under ``below``.  That is the
    remaining fraction, moved so that the words of the documents under it, not
    just their number, make up the fraction: few long documents would otherwise
    take a small source far from its target.
    """
    steps = sized.groupBy("source", F.floor(F.col("draw") * _STEPS).alias("step")).agg(F.sum("size").alias("size"))
    sizes = steps.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, **mix).withColumn("whole", F.floor(rate)).withColumn(
        "wanted", (rate - F.col("whole")) * F.col("source_size"))
    so_far = F.sum("size").over(W.partitionBy("source").orderBy("step"))
    at_step = steps.where("size > 0").withColumn("_end", so_far).withColumnRenamed("source", "_source")
    # The step in which the wanted words are reached, and how far into it.
    inside = F.when(F.col("_end") - F.col("size") < F.col("wanted"),
                    F.col("step") + F.least(F.lit(1.0), (F.col("wanted") - F.col("_end") + F.col("size")) / F.col("size")))
    joined = targets.join(at_step, F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.groupBy("source", "source_size", "target", "whole").agg(
        (F.coalesce(F.max(inside), F.lit(0.0)) / _STEPS).alias("below"))


def _sized(docs: DataFrame, seed: int, *more: str) -> DataFrame:
    """Sizes and draws, stored so that the texts are read once."""
    path = run_dir(docs.sparkSession, "mix")
    docs.select(*more, "source", count_words(F.col("text")).alias("size"),
                draw(seed, "doc_id", "text").alias("draw")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    renamed = rates.withColumnRenamed("source", "_source")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.col("whole") + (F.col("draw") < F.col("below")).cast("long"))


def mix_sources(docs: DataFrame, seed: int = SEED, **mix) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and any others), each as often as the mix takes it.

    A source without words is left out; a null source counts as one.  Equal
    rows share their fate, and a rerun takes the same ones.  ``mix`` goes to
    :func:`source_targets`.
    """
    rates = repetition_rates(_sized(docs, seed), **mix)
    packed = docs.select(F.struct("*").alias("doc"), "source", draw(seed, "doc_id", "text").alias("draw"))
    taken = _with_rates(packed, rates).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return taken.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes, and its source's target."""
    sized = _sized(load_table(spark, data_dir, "documents"), SEED, "doc_id")
    return _with_rates(sized, repetition_rates(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
