"""Small frame operations shared by the jobs: header removal, missing-value
markers, corpus assembly, labels, stacking and holdout complements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_headers(lines: DataFrame, marker: str, exact: bool = False, col: str = "value") -> DataFrame:
    """Drop header lines wherever they occur: lines containing ``marker``, or
    equal to it when ``exact``."""
    cond = (F.col(col) == marker) if exact else F.col(col).contains(marker)
    return lines.where(~cond)


def normalize_missing(df: DataFrame, cols: list[str], sentinel: str = "?",
                      drop: bool = False) -> DataFrame:
    """Cast string columns to double, the ``sentinel`` (and NaN) becoming NULL;
    with ``drop``, rows with any missing value among ``cols`` are removed.
    A value that is neither the sentinel nor a number fails the job."""
    out = df
    for c in cols:
        v = F.col(c)
        parsed = v.try_cast("double")
        out = out.withColumn(
            c,
            F.when(v.isNull() | (v == sentinel), F.lit(None).cast("double"))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"bad number in {c}: "), v))
                  .cast("double"))
            .otherwise(F.when(F.isnan(parsed), None).otherwise(parsed)),
        )
    return out.dropna(subset=cols) if drop else out


def to_corpus(df: DataFrame, id_col: str, text_cols: list[str]) -> DataFrame:
    """One document per row: (doc_id, text), several text columns joined by a space."""
    return df.select(F.col(id_col).alias("doc_id"),
                     F.concat_ws(" ", *[F.col(c) for c in text_cols]).alias("text"))


def attach_label(df: DataFrame, label: str, col: str = "label") -> DataFrame:
    """Add a constant class column."""
    return df.withColumn(col, F.lit(label))


def split_label(df: DataFrame, id_col: str, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Separate (id, label) from the id and every other column."""
    return df.select(id_col, label_col), df.drop(label_col)


def stack_frames(frames: list[DataFrame], fill: int = 0) -> DataFrame:
    """Stack frames whose columns differ; absent numeric cells become ``fill``."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.fillna(fill)


def holdout_rest(df: DataFrame, train: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of ``df`` not drawn into ``train``."""
    return df.join(train.select(*keys), keys, "left_anti")


def count_by_value(df: DataFrame, col: str) -> DataFrame:
    """Row count per value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def lookup_names(names: DataFrame, ids: DataFrame, key: str = "artist_id") -> DataFrame:
    """Name rows of the ids in ``ids``; ids without a name give no row."""
    return names.join(ids.select(key).distinct(), key, "left_semi")
