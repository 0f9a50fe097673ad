"""Write web pages to WARC files and read them back, whatever their pages contain.

A WARC file is a sequence of records, and each record says how long it is.  The
line that begins a record can also stand inside a page, so a task that starts
in the middle of a file can't tell which of these lines are real.  Reading goes
in three steps:

* Spark splits the files at every such line, in parallel;
* each piece that looks like a record names the place where the next one must
  begin; following these links from the start of the file, with jumps that
  double in length, reaches the real records and no others;
* pieces that lie inside a record are put back into it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pubsignal.session import checkpointed, load_table, run_dir

BEGIN = "WARC/1.1\r\n"
LINE = "\r\n"
_BLANK = LINE * 2
# Pages are named by tag URIs (RFC 4151).
_PAGE = "tag:pubsignal.example,2026:page/"
_DATE = "1970-01-01T00:00:00Z"
_SEGMENT = ["file", "block", "row"]


def payload_digest(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    hexadecimal = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _text(headers: list[tuple[str, Column]]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)), F.lit("")) for name, value in headers])


def write_archives(pages: DataFrame, folder: str, date: str = _DATE) -> None:
    """Write ``pages`` (page_id, url, html) to ``folder``, one WARC record each.

    Of pages with equal html, the one with the largest page_id is stored; the
    others become ``revisit`` records that refer to it.  Pages that share this
    page_id are all stored, and one without a page_id only if no equal page has
    one.  A null html is empty.  White space in a URL is written as ``%20``.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    # Only what occurs more than once is joined, so that pages seldom have to move.
    path = run_dir(pages.sparkSession, "repeated-pages")
    rows.groupBy("sha1").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(path)
    rows = rows.join(pages.sparkSession.read.parquet(path), "sha1", "left")
    revisit = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    body = F.when(revisit, "").otherwise(F.col("html"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}"), _text([
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("html"))]), F.lit(LINE))
    headers = _text([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("html")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_PAGE}"), F.col("stored_id"), F.lit(">")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(http) + F.octet_length(body))])
    record = F.concat(F.lit(BEGIN), headers, F.lit(LINE), http, body)
    rows.select(record.alias("value")).write.option("lineSep", _BLANK).text(folder)


def _header(name: str, text: Column) -> Column:
    """The value of a header line, or null."""
    found = F.regexp_extract(text, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def reachable(links: DataFrame) -> DataFrame:
    """(file, at) of all places among ``links`` (file, at, next) that lead on from the start of their file.

    Every round doubles the length of the jumps, so a chain of n links takes
    about log2(n) rounds.
    """
    jumps, places = links.select("file", "at", "next").where("next is not null"), links.select("file", "at")
    found = places.where("at = 0")
    while jumps.take(1):
        # The end of a file is reached too, but no record begins there.
        reached = found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        found = checkpointed(found.union(reached.join(places, ["file", "at"], "left_semi")))
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = checkpointed(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("after").alias("next")))
    return found


def _real_records(pieces: DataFrame) -> DataFrame:
    """Mark the pieces of archives that begin a record: adds ``at``, ``next`` and ``real``.

    A piece as long as its record leads to the piece behind it, so a run of
    these is followed in one step.  Blocks have a bounded size, and only their
    totals are added up for a whole file.
    """
    blocks = pieces.groupBy("file", "block").agg(F.sum(F.col("size") + len(BEGIN)).alias("bytes"))
    past = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    before = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(past), F.lit(0)).alias("before"))
    within = W.partitionBy("file", "block").orderBy("row").rowsBetween(W.unboundedPreceding, -1)
    # The text before the first record has no first line of its own.
    at = F.col("before") - len(BEGIN) + F.coalesce(F.sum(F.col("size") + len(BEGIN)).over(within), F.lit(0))
    whole = F.coalesce(F.col("length") == F.col("size"), F.lit(False))
    placed = checkpointed(pieces.withColumn("whole", whole).join(before, ["file", "block"]).select(
        *_SEGMENT, "whole", at.alias("at"), (at + len(BEGIN) + F.col("length")).alias("next"),
        F.coalesce(F.count_if(~F.col("whole")).over(within), F.lit(0)).alias("run")))

    run = ["file", "block", "run"]
    runs = checkpointed(placed.groupBy(run).agg(F.max_by("next", "row").alias("next")))
    starts = runs.select("file", F.col("next").alias("at")).union(placed.where("at = 0").select("file", "at")).distinct()
    links = checkpointed(starts.join(placed.select(*run, "at"), ["file", "at"]).join(runs, run))
    entered = reachable(links).join(links, ["file", "at"]).select(*run, F.col("at").alias("entry"))
    real = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)) & F.col("next").isNotNull()
    return placed.join(entered, run, "left").withColumn("real", real)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(headers, block) of every record in the WARC files of ``folder``: its header lines, and the bytes after them.

    Files are version 1.1, plain or compressed as a whole.  Records after a
    broken one can't be reached and are left out.
    """
    found = spark.read.option("lineSep", BEGIN).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.octet_length("value").alias("size"), "value")
    # A piece of a file is known by its row, which must not change between two looks at it.
    path = run_dir(spark, "archive-pieces")
    headers = F.substring_index("value", _BLANK, 1)
    length = F.when(F.contains("value", F.lit(_BLANK)), F.octet_length(headers) + 2 * len(_BLANK)
                    + _header("Content-Length", headers).try_cast("long"))
    found.withColumn("length", length).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    # Most pieces are one whole record.  The others are put together with what they belong to.
    marked = checkpointed(_real_records(pieces.drop("value")))
    stretch = W.partitionBy("file", "block").orderBy("row")
    last = F.last(F.when(F.col("real"), F.struct("at", "next")), ignorenulls=True)
    path = run_dir(spark, "archive-parts")
    carried = marked.where("real").groupBy("file", "block").agg(F.max(F.struct("at", "next")).alias("own"))
    past = marked.select("file", "block").distinct().join(carried, ["file", "block"], "left").select(
        "file", "block", F.last("own", ignorenulls=True).over(
            W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)).alias("earlier"))
    owner = F.coalesce(last.over(stretch), F.col("earlier"))
    some = marked.join(past, ["file", "block"]).withColumn("owner", owner).where("not (real and whole)")
    some.select(*_SEGMENT, "at", F.when(F.col("at") < F.col("owner.next"), F.col("owner.at")).alias("owner")).write.parquet(path)
    parts = spark.read.parquet(path)

    joined = pieces.join(parts.where("owner is not null"), _SEGMENT).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    values = pieces.join(parts, _SEGMENT, "left_anti").select("value").union(
        joined.select(F.array_join("parts.value", BEGIN)))
    size = F.octet_length("headers")
    return values.select(F.substring_index("value", _BLANK, 1).alias("headers"), F.col("value").cast("binary").alias("value")).select(
        "headers", F.substring("value", size + len(_BLANK) + 1, F.octet_length("value") - size - 2 * len(_BLANK)).alias("block"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of archives that :func:`write_archives` made, one row per record.

    Has page_id, url, record_type, refers_to, payload (null for revisits), and
    payload_bytes and payload_digest, which are measured on stored payloads and
    taken from the headers of revisits.
    """
    http = F.substring_index(F.col("block").cast("string"), _BLANK, 1)
    rows = read_archives(spark, folder).withColumn("http", http)
    start = F.octet_length("http") + len(_BLANK)
    stored = _header("WARC-Type", F.col("headers")) == "response"
    payload = F.when(stored, F.substring("block", start + 1, F.octet_length("block") - start))

    def page(name: str) -> Column:
        return F.regexp_extract(_header(name, F.col("headers")), rf"^<{_PAGE}(.*)>$", 1).try_cast("long")

    return rows.select(
        page("WARC-Record-ID").alias("page_id"), _header("WARC-Target-URI", F.col("headers")).alias("url"),
        _header("WARC-Type", F.col("headers")).alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        payload.alias("payload"), "http", "headers").select(
        "page_id", "url", "record_type", "refers_to", "payload",
        F.coalesce(F.octet_length("payload").cast("long"), _header("Content-Length", F.col("http")).cast("long")).alias("payload_bytes"),
        F.coalesce(payload_digest(F.col("payload")), F.regexp_extract(
            _header("WARC-Payload-Digest", F.col("headers")), "^sha1:(.*)$", 1)).alias("payload_digest"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the table ``pages`` and describe every record as read back."""
    folder = os.path.join(run_dir(spark, "archives"), "warc")
    write_archives(load_table(spark, data_dir, "pages"), folder)
    return read_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
