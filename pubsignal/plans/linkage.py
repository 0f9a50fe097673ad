"""Record-linkage candidate pairs: parsing and profiling of comparison scores."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.functions.hashing import hash_unit
from pubsignal.operators import profile
from pubsignal.operators.components import connected_components
from pubsignal.session import load_table, run_dir
from pubsignal.sources import lines
from pubsignal.sources.lines import LINKAGE_SCORES


def linkage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed candidate pairs from raw block lines; headers dropped anywhere,
    a malformed data line fails the job."""
    return lines.parse_linkage(load_table(spark, data_dir, "linkage_line"))


def _score_sql(name: str, i: int) -> str:
    f = f"string_split(line, ',')[{i + 3}]"
    return f"CASE WHEN {f} = '?' THEN NULL ELSE CAST({f} AS DOUBLE) END AS {name}"


LINKAGE_RECORDS_SQL = f"""
SELECT line_id, block_id,
       CAST(string_split(line, ',')[1] AS INTEGER) AS id_1,
       CAST(string_split(line, ',')[2] AS INTEGER) AS id_2,
       {", ".join(_score_sql(n, i) for i, n in enumerate(LINKAGE_SCORES))},
       upper(string_split(line, ',')[12]) = 'TRUE' AS is_match
FROM linkage_line
WHERE strpos(line, 'id_1') = 0
"""


def linkage_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of candidate pairs per match flag."""
    return linkage_records(spark, data_dir).groupBy("is_match").agg(
        F.count(F.lit(1)).alias("n")
    )


LINKAGE_MATCH_COUNTS_SQL = f"""
SELECT is_match, count(*) AS n FROM ({LINKAGE_RECORDS_SQL}) r GROUP BY is_match
"""


def linkage_score_stats(spark: SparkSession, data_dir: str, feature: str = "cmp_fname_c1") -> DataFrame:
    """Count, mean, population deviation, min and max of one score's present values."""
    if feature not in LINKAGE_SCORES:
        raise ValueError(f"unknown linkage score {feature!r}")
    return profile.column_stats(linkage_records(spark, data_dir), feature)


LINKAGE_SCORE_STATS_SQL = f"""
SELECT 'cmp_fname_c1' AS feature, count(cmp_fname_c1) AS n, avg(cmp_fname_c1) AS mean,
       stddev_pop(cmp_fname_c1) AS stddev, min(cmp_fname_c1) AS min_value,
       max(cmp_fname_c1) AS max_value
FROM ({LINKAGE_RECORDS_SQL}) r
"""


def linkage_stats_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine scores profiled with missing counts in one aggregation pass."""
    return profile.stats_with_missing(linkage_records(spark, data_dir), LINKAGE_SCORES)


def _stats_sql(group: str | None) -> str:
    parts = []
    g = f"{group}, " if group else ""
    for i, n in enumerate(LINKAGE_SCORES):
        parts.append(f"""
SELECT {g}{i} AS pos, '{n}' AS feature, count({n}) AS n, count(*) - count({n}) AS missing,
       avg({n}) AS mean, var_pop({n}) * count({n}) AS m2, stddev_pop({n}) AS stddev,
       min({n}) AS min_value, max({n}) AS max_value
FROM ({LINKAGE_RECORDS_SQL}) r {"GROUP BY " + group if group else ""}""")
    return " UNION ALL ".join(parts)


LINKAGE_STATS_WITH_MISSING_SQL = f"""
SELECT pos, feature, n, missing, mean, stddev, min_value, max_value FROM ({_stats_sql(None)}) s
"""


def linkage_block_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable score profiles (with m2) for each block file."""
    return profile.grouped_profiles(linkage_records(spark, data_dir), "block_id", LINKAGE_SCORES)


LINKAGE_BLOCK_PROFILES_SQL = f"""
SELECT block_id, pos, feature, n, missing, mean, m2, stddev, min_value, max_value
FROM ({_stats_sql("block_id")}) s
"""


def linkage_merged_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-data profile pooled from the per-block profiles alone.

    The block profiles are stored first (as a batch job would keep them);
    the merge reads only that small table, never the lines.
    """
    path = os.path.join(run_dir(spark, "linkage_profiles"), "blocks")
    linkage_block_profiles(spark, data_dir).write.parquet(path)
    return profile.merge_profiles(spark.read.parquet(path))


LINKAGE_MERGED_PROFILE_SQL = f"""
SELECT pos, feature, n, missing, mean, m2, stddev, min_value, max_value FROM ({_stats_sql(None)}) s
"""


def linkage_score_quantiles(spark: SparkSession, data_dir: str,
                            percents: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99)) -> DataFrame:
    """How each score is distributed among matches and among other pairs, to choose thresholds by.

    Every block's summaries are stored, and the percentiles come from these
    alone; a new block adds its own without any older line being read.
    """
    path = os.path.join(run_dir(spark, "linkage_quantiles"), "blocks")
    profile.quantile_summaries(
        linkage_records(spark, data_dir), ["block_id", "is_match"], LINKAGE_SCORES).write.parquet(path)
    return profile.merged_quantiles(
        spark.read.parquet(path), ["pos", "feature", "is_match"], list(percents))


def linkage_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the entity it belongs to: all records that matched pairs connect.

    An entity goes by its smallest record id.  A record without a match is an
    entity of its own.
    """
    pairs = linkage_records(spark, data_dir).select("id_1", "id_2", "is_match")
    records = pairs.select(F.explode(F.array("id_1", "id_2")).alias("record_id")).distinct()
    entities = connected_components(pairs.where("is_match").select("id_1", "id_2"))
    found = records.join(entities, F.col("record_id") == F.col("id"), "left").select(
        "record_id", F.coalesce("component", "record_id").alias("entity_id"))
    sizes = found.groupBy("entity_id").agg(F.count("*").alias("n_records"))
    return found.join(sizes, "entity_id").select("record_id", "entity_id", "n_records")


LINKAGE_ENTITIES_SQL = f"""
WITH RECURSIVE p AS (SELECT id_1, id_2, is_match FROM ({LINKAGE_RECORDS_SQL}) r),
ids AS (SELECT id_1 AS id FROM p UNION SELECT id_2 FROM p),
e AS (SELECT id_1 AS a, id_2 AS b FROM p WHERE is_match UNION SELECT id_2, id_1 FROM p WHERE is_match),
reach AS (SELECT id, id AS other FROM ids UNION SELECT reach.id, e.b FROM reach JOIN e ON e.a = reach.other),
smallest AS (SELECT id AS record_id, min(other) AS entity_id, count(*) AS n_records FROM reach GROUP BY id)
SELECT * FROM smallest
"""


def with_pair_draw(records: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``draw``, a uniform number that only depends on the two records of a pair."""
    return records.withColumn("draw", hash_unit(seed, F.least("id_1", "id_2"), F.greatest("id_1", "id_2")))


def linkage_match_model(spark: SparkSession, data_dir: str, test_share: float = 0.1) -> DataFrame:
    """How likely each held-out pair is a match, learned from the other pairs' scores.

    Boosted trees take a missing score as a value of its own, below all others,
    so no line is dropped.  If all training pairs have one answer, so do the
    held-out ones.
    """
    rows = with_pair_draw(linkage_records(spark, data_dir)).select(
        "line_id", "is_match", "draw", F.col("is_match").cast("double").alias("label"),
        *[F.coalesce(c, F.lit(-1.0)).alias(c) for c in LINKAGE_SCORES])
    training, test = rows.where(F.col("draw") < 1 - test_share), rows.where(F.col("draw") >= 1 - test_share)
    answers = [r.label for r in training.select("label").distinct().collect()]
    if len(answers) < 2:
        return test.select("line_id", "is_match", F.lit(answers[0] if answers else 0.5).alias("probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=LINKAGE_SCORES, outputCol="features"),
        GBTClassifier(maxIter=20, maxDepth=4, seed=7),
    ]).fit(training)
    return model.transform(test).select(
        "line_id", "is_match", vector_to_array("probability")[1].alias("probability"))
