"""Parsers for raw line tables: artist files, linkage blocks, action logs.

Each parser takes a DataFrame with one raw line per row (as produced by
``spark.read.text`` or stored as a table) and returns typed columns using
only built-in expressions, so the parsing stays inside whole-stage codegen.
Lines that the format says to drop are filtered; lines that the format says
are fatal raise an error naming the offending line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
# Java's String.trim removes every code point up to U+0020.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"

ARTIST_DATA_FILE = "artist_data.txt"
ARTIST_ALIAS_FILE = "artist_alias.txt"

LINKAGE_SCORES = [
    "cmp_fname_c1",
    "cmp_fname_c2",
    "cmp_lname_c1",
    "cmp_lname_c2",
    "cmp_sex",
    "cmp_bd",
    "cmp_bm",
    "cmp_by",
    "cmp_plz",
]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file, folder or glob."""
    return spark.read.text(path)


def int32_or_null(text: Column) -> Column:
    """An optional-sign ASCII-digit string that fits 32 bits, as bigint; else NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int").cast("bigint"))


def _fail(message: str, line: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message + ": "), line))


def parse_artist_names(lines: DataFrame) -> DataFrame:
    """``id<TAB>name`` lines to ``(line_id, artist_id, name)``.

    A line without a tab or whose id is not a 32-bit integer (optional sign,
    ASCII digits, no blanks) is dropped.  The name is everything after the
    first tab with surrounding blanks and control characters removed; an
    empty name is kept as "".
    """
    tab = F.instr("line", "\t")
    raw_id = F.substring_index("line", "\t", 1)
    name = F.regexp_replace(F.expr("substr(line, instr(line, '\t') + 1)"), _EDGE_BLANKS, "")
    return (
        lines.where(F.col("file") == ARTIST_DATA_FILE)
        .where(tab > 0)
        .select("line_id", int32_or_null(raw_id).alias("artist_id"), name.alias("name"))
        .where(F.col("artist_id").isNotNull())
    )


def parse_artist_aliases(lines: DataFrame) -> DataFrame:
    """``alias<TAB>canonical`` lines to one ``(alias_id, canonical_id)`` per alias.

    Lines with an empty first field are dropped; any other malformed id fails
    the job.  An alias listed several times keeps its largest target.  Links
    are not followed: a target that is itself an alias stays as given.
    """
    fields = F.split("line", "\t")
    first = F.get(fields, 0)
    second = F.coalesce(F.get(fields, 1), F.lit(""))
    parsed = (
        lines.where(F.col("file") == ARTIST_ALIAS_FILE)
        .where(first != "")
        .select(
            F.when(int32_or_null(first).isNull(), _fail("bad alias id", F.col("line")))
            .otherwise(int32_or_null(first)).alias("alias_id"),
            F.when(int32_or_null(second).isNull(), _fail("bad canonical id", F.col("line")))
            .otherwise(int32_or_null(second)).alias("canonical_id"),
        )
    )
    return parsed.groupBy("alias_id").agg(F.max("canonical_id").alias("canonical_id"))


def parse_linkage(lines: DataFrame, header_marker: str = "id_1") -> DataFrame:
    """Record-linkage block lines to typed candidate pairs.

    Any line containing ``header_marker`` is a header and is dropped wherever
    it occurs.  Every other line must hold 12 comma-separated fields: two
    integer ids, nine scores (``?`` is missing) and a TRUE/FALSE flag; a line
    that does not fails the job.
    """
    f = F.split("line", ",")
    ids = [F.get(f, i).try_cast("int") for i in range(2)]
    raw = [F.get(f, 2 + i) for i in range(len(LINKAGE_SCORES))]
    scores = [F.when(v != "?", v.try_cast("double")) for v in raw]
    flag = F.upper(F.get(f, 2 + len(raw)))
    error = F.when(F.size(f) != 3 + len(raw), "linkage line without 12 fields")
    for i, v in enumerate(ids):
        error = error.when(~F.get(f, i).rlike(INT_PATTERN) | v.isNull(), "bad linkage id")
    for text, v in zip(raw, scores):
        error = error.when((text != "?") & v.isNull(), "bad linkage score")
    error = error.when(~flag.isin("TRUE", "FALSE"), "bad linkage flag")
    # One filter checks the whole line, so the check holds whichever columns are used later.
    body = lines.where(~F.col("line").contains(header_marker)).where(
        F.when(error.isNull(), True).otherwise(
            F.raise_error(F.concat(error, F.lit(": "), "line")).cast("boolean")))
    return body.select("line_id", "block_id", ids[0].alias("id_1"), ids[1].alias("id_2"),
                       *[v.alias(name) for v, name in zip(scores, LINKAGE_SCORES)],
                       (flag == "TRUE").alias("is_match"))


# Fields of an action-log line: id, event time, website, advertiser, type, amount, currency.
ACTION_FIELDS = [
    r"^[0-9a-f]{16}$", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", r"^[0-9]+$", r"^[0-9]+$",
    r"^[A-Za-z_]+$", r"^[0-9]*(\.[0-9]+)?$", r"^[A-Z]{3}$",
]


def parse_action_log(log: DataFrame) -> DataFrame:
    """Action-log lines to typed records.

    A record holds the action id (16 hex digits), the event time, website id,
    advertiser id, action type, amount (may be empty) and currency, separated
    by tabs or, in lines without a tab, by commas.  Comments, empty and
    truncated lines, and lines with an impossible date or an id beyond 64 bits,
    are no records and are dropped.  The action type is lower-cased;
    ``late_days`` is how many days the event precedes the log day.
    """
    separator = F.when(F.col("line").contains("\t"), "\t").otherwise(",")
    fields = log.select("log_date", F.split("line", separator).alias("f")).where(F.size("f") == len(ACTION_FIELDS))
    f = F.col("f")
    for i, pattern in enumerate(ACTION_FIELDS):
        fields = fields.where(f[i].rlike(pattern))
    return (
        fields.select(
            "log_date",
            f[0].alias("action_id"),
            F.expr("try_to_timestamp(f[1], \"yyyy-MM-dd'T'HH:mm:ss\")").cast("timestamp_ntz").alias("event_time"),
            f[2].try_cast("bigint").alias("website_id"),
            f[3].try_cast("bigint").alias("advertiser_id"),
            F.lower(f[4]).alias("action_type"),
            f[5].try_cast("decimal(18,2)").alias("amount"),
            f[6].alias("currency"),
        )
        .dropna(subset=["event_time", "website_id", "advertiser_id"])
        .withColumn("late_days", F.date_diff("log_date", F.to_date("event_time")))
    )


def parse_keyed_text(lines: DataFrame, col: str = "value") -> DataFrame:
    """``id,text`` lines split at the first comma; later commas and quotes stay."""
    return lines.select(
        F.substring_index(col, ",", 1).cast("bigint").alias("publisher_id"),
        F.expr(f"substr({col}, instr({col}, ',') + 1)").alias("text"),
    )


def read_linkage(spark: SparkSession, path: str, header_marker: str = "id_1") -> DataFrame:
    """Record-linkage CSV files (a file, folder or glob) to typed pairs.

    Each file is a block: ``block_id`` is a hash of its path and ``line_id``
    the row's position key within the scan.  Headers are dropped anywhere.
    """
    raw = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.hash(F.col("_metadata.file_path")).alias("block_id"),
        F.col("value").alias("line"),
    )
    return parse_linkage(raw, header_marker)


def read_interactions(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Headerless ``user item count`` triples; a malformed line fails the job."""
    df = spark.read.csv(path, schema="user_id INT, item_id INT, count BIGINT", sep=sep,
                        mode="FAILFAST")
    return df.select("user_id", "item_id", F.col("count").cast("double").alias("rating"))


def read_site_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``website,advertiser,revenue`` CSV as implicit ratings."""
    df = spark.read.csv(path, schema="user_id INT, item_id INT, rating DOUBLE", mode="FAILFAST")
    return df


def _file_lines(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(file_name).alias("file"),
        F.col("value").alias("line"),
    )


def read_item_names(spark: SparkSession, path: str) -> DataFrame:
    """An ``id<TAB>name`` file read with the artist-name rules."""
    return parse_artist_names(_file_lines(spark, path, ARTIST_DATA_FILE))


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """An ``alias<TAB>canonical`` file read with the alias rules."""
    return parse_artist_aliases(_file_lines(spark, path, ARTIST_ALIAS_FILE))
