"""Helpers to compare a Spark result with a DuckDB result as multisets."""

import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows, digits=6):
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    missing = b - a
    extra = a - b
    assert not missing and not extra, (
        f"{len(spark_rows)} vs {len(duck_rows)} rows; "
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    )


def assert_matches(df, con, sql, digits=6):
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), digits)
