"""Numeric profiling with missing values.

All statistics are built-in aggregates, so Spark computes them as partial
aggregates per partition merged after one small exchange; profiles of
separate batches merge with pooled moments without rereading any row.
Population deviation is reported by the profiles, sample deviation by the
moments and z-scores.  NaN is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _present(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), None).otherwise(x)


def column_stats(df: DataFrame, col: str, feature: str | None = None) -> DataFrame:
    """Count, mean, population deviation, min and max of the present values."""
    x = _present(col)
    return df.agg(
        F.lit(feature or col).alias("feature"),
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("stddev"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
    )


def _stat_exprs(cols: list[str]) -> list[Column]:
    exprs = []
    for i, c in enumerate(cols):
        x = _present(c)
        exprs += [
            F.count(x).alias(f"n_{i}"),
            F.count_if(x.isNull()).alias(f"missing_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            (F.var_pop(x) * F.count(x)).alias(f"m2_{i}"),
            F.stddev_pop(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    return exprs


def _unstack(wide: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("pos"), F.lit(c).alias("feature"),
            F.col(f"n_{i}").alias("n"), F.col(f"missing_{i}").alias("missing"),
            F.col(f"mean_{i}").alias("mean"), F.col(f"m2_{i}").alias("m2"),
            F.col(f"min_{i}").alias("min_value"), F.col(f"max_{i}").alias("max_value"),
            F.col(f"sd_{i}").alias("stddev"),
        )
        for i, c in enumerate(cols)
    ]))
    return wide.select(*keep, rows.alias("s")).select(*keep, "s.*")


def stats_with_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column position: present count, missing count, mean, population
    deviation, min and max, all in one aggregation pass over the rows."""
    wide = df.agg(*_stat_exprs(cols))
    return _unstack(wide, cols, []).select(
        "pos", "feature", "n", "missing", "mean", "stddev", "min_value", "max_value"
    )


def grouped_profiles(df: DataFrame, group_col: str, cols: list[str]) -> DataFrame:
    """``stats_with_missing`` per group, plus ``m2`` (sum of squared deviations
    from the group mean), a mergeable form."""
    wide = df.groupBy(group_col).agg(*_stat_exprs(cols))
    return _unstack(wide, cols, [group_col]).select(
        group_col, "pos", "feature", "n", "missing", "mean", "m2", "stddev",
        "min_value", "max_value",
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Pool mergeable profiles per position without touching the original rows.

    mean = sum(n_i mean_i) / n and m2 = sum(m2_i + n_i (mean_i - mean)^2).
    """
    totals = profiles.groupBy("pos", "feature").agg(
        F.sum("n").alias("n_all"),
        F.sum("missing").alias("missing_all"),
        F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("mean_all"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    spread = (
        profiles.join(totals.select("pos", "mean_all"), "pos")
        .groupBy("pos")
        .agg(F.sum(
            F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("mean_all"), 2)
        ).alias("m2_all"))
    )
    merged = totals.join(spread, "pos")
    n = F.col("n_all")
    return merged.select(
        "pos", "feature",
        n.alias("n"),
        F.col("missing_all").alias("missing"),
        F.when(n > 0, F.col("mean_all")).alias("mean"),
        F.when(n > 0, F.col("m2_all")).alias("m2"),
        F.when(n > 0, F.sqrt(F.try_divide(F.col("m2_all"), n))).alias("stddev"),
        "min_value", "max_value",
    )


# Items per level of a quantile sketch.  Ranks are then off by far less than 1% of
# the values, also after merging; a full sketch takes some tens of kilobytes.
SKETCH_SIZE = 4096


def quantile_summaries(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One mergeable summary per combination of ``keys`` and column: n and a quantile sketch.

    Missing values are left out; a column without any present value under some
    keys has no summary there.
    """
    values = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"), _present(c).alias("x"))
        for i, c in enumerate(cols)
    ]))
    return (
        df.select(*keys, values.alias("v")).select(*keys, "v.*").where("x is not null")
        .groupBy(*keys, "pos", "feature")
        .agg(F.count("x").alias("n"), F.kll_sketch_agg_double("x", SKETCH_SIZE).alias("sketch"))
    )


def merged_quantiles(summaries: DataFrame, keys: list[str], percents: list[int]) -> DataFrame:
    """Exact counts and approximate percentiles per ``keys``, from stored summaries alone."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    ranks = F.array(*[F.lit(p / 100) for p in percents])
    found = F.arrays_zip(
        F.array(*[F.lit(p) for p in percents]).alias("percent"),
        F.kll_sketch_get_quantile_double("sketch", ranks).alias("value"))
    return merged.select(*keys, "n", F.explode(found).alias("q")).select(*keys, "q.percent", "n", "q.value")


def sample_moments(df: DataFrame, col: str) -> DataFrame:
    """n, exact decimal total, mean, sum of squared deviations, sample deviation."""
    x = F.col(col)
    xd = x.cast("double")
    return df.agg(
        F.count(x).alias("n"),
        F.sum(x).cast("decimal(38,2)").alias("total"),
        F.avg(xd).alias("mean"),
        (F.var_pop(xd) * F.count(x)).alias("sum_sq_dev"),
        F.stddev_samp(xd).alias("stddev"),
    )


def zscore(df: DataFrame, col: str) -> DataFrame:
    """Add ``z = (x - mean) / sample deviation`` for every row.

    The two scalars come from one aggregation job; the rows are then
    standardised in a narrow projection with no window or join, so the
    table is never moved to one partition.
    """
    xd = F.col(col).cast("double")
    stats = df.agg(F.avg(xd).alias("m"), F.stddev_samp(xd).alias("s")).first()
    m, s = stats["m"], stats["s"]
    if s is None or s == 0:
        z = F.lit(None).cast("double")
    else:
        z = (xd - F.lit(m)) / F.lit(s)
    return df.withColumn("z", z)
