"""Exports that later jobs read back: CSV extracts and plain text lines.

The extracts are written the way the upstream database exported them: a
quoted header line and unquoted values.  Reading drops header lines wherever
they occur, so concatenated exports with a header per file read correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted_header(names: list[str]) -> str:
    return ",".join(f'"{n}"' for n in names)


def write_csv_extract(df: DataFrame, path: str, header_names: list[str],
                      order_cols: list[str]) -> None:
    """Write ``df`` as comma-separated lines under one quoted header line.

    The rows are range-sorted by ``order_cols``; the header row sorts before
    every data row, so it is the first line of the first file.
    """
    cols = df.columns
    body = df.select(
        *[F.col(c) for c in order_cols],
        F.lit(1).alias("_is_data"),
        F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("value"),
    )
    spark = df.sparkSession
    header = spark.range(1).select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order_cols],
        F.lit(0).alias("_is_data"),
        F.lit(quoted_header(header_names)).alias("value"),
    )
    (
        body.unionByName(header)
        .orderBy(F.col("_is_data"), *[F.col(c).asc_nulls_first() for c in order_cols])
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )


def read_csv_extract(spark: SparkSession, path: str, schema: str, header_marker: str) -> DataFrame:
    """Read comma-separated lines, dropping every line that contains ``header_marker``.

    Values are parsed with ``from_csv`` against ``schema`` in fail-fast mode,
    so a malformed value fails the job instead of turning into NULL.
    """
    lines = spark.read.text(path).where(~F.col("value").contains(header_marker))
    parsed = F.from_csv("value", schema, {"mode": "FAILFAST"})
    return lines.select(parsed.alias("r")).select("r.*")


def write_lines(df: DataFrame, col: str, path: str) -> None:
    """Write one string column as UTF-8 text lines."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
