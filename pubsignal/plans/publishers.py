"""Publisher extracts: recent sites and their categories, description corpora."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.operators import relational
from pubsignal.session import load_table, run_dir
from pubsignal.sources import exports, lines

RECENT_SITES_HEADER = ["COMPANY", "ID", "CATEGORY"]


def recent_site_categories(spark: SparkSession, data_dir: str,
                           as_of: str = "2015-08-01 00:00:00", days: int = 10) -> DataFrame:
    """Primary categories of websites whose publisher is active, visible and
    changed in the ``days`` before ``as_of``; ordered by publisher, then site."""
    tables = [load_table(spark, data_dir, n)
              for n in ("company", "affiliate", "website", "web_cat_link")]
    out = relational.recent_site_categories(*tables, as_of, days)
    return out.orderBy("publisher_id", "site_id", "category_id")


RECENT_SITE_CATEGORIES_SQL = """
WITH recent AS (
  SELECT c.id
  FROM company c JOIN affiliate a ON a.company = c.id
  WHERE c.status = 0 AND a.hidden = 0
    AND c.date_ >= TIMESTAMP '2015-08-01 00:00:00' - INTERVAL 10 DAY
)
SELECT w.company AS publisher_id, w.id AS site_id, l.category AS category_id
FROM website w
JOIN web_cat_link l ON l.website = w.id
JOIN recent r ON r.id = w.company
WHERE l.significance = 1
"""


def export_recent_sites(sites: DataFrame, path: str) -> None:
    exports.write_csv_extract(
        sites.select("publisher_id", "site_id", "category_id"), path,
        RECENT_SITES_HEADER, ["publisher_id", "site_id", "category_id"],
    )


def read_recent_sites(spark: SparkSession, path: str) -> DataFrame:
    return exports.read_csv_extract(
        spark, path, "publisher_id BIGINT, site_id BIGINT, category_id INT", '"CATEGORY"'
    )


def new_site_sample(spark: SparkSession, data_dir: str, n: int = 4,
                    as_of: str = "2015-08-01 00:00:00", days: int = 10) -> DataFrame:
    """Export the recent-site extract, read it back and take its first ``n``
    websites in (publisher, site, category) order."""
    path = os.path.join(run_dir(spark, "recent_sites"), "extract")
    export_recent_sites(recent_site_categories(spark, data_dir, as_of, days), path)
    return read_recent_sites(spark, path).orderBy(
        "publisher_id", "site_id", "category_id"
    ).limit(n)


NEW_SITE_SAMPLE_SQL = f"""
SELECT * FROM ({RECENT_SITE_CATEGORIES_SQL}) r
ORDER BY publisher_id, site_id, category_id
LIMIT 4
"""


def website_descriptions(spark: SparkSession, data_dir: str, language: str = "en") -> DataFrame:
    """Distinct website descriptions of active, classified publishers that
    prefer ``language``."""
    pubs = relational.classified_publishers(
        load_table(spark, data_dir, "company"), load_table(spark, data_dir, "affiliate"), language
    )
    return relational.publisher_descriptions(load_table(spark, data_dir, "website"), "company", pubs)


_CLASSIFIED_SQL = """
  SELECT c.id FROM company c
  WHERE c.status = 0 AND c.preferred_language = 'en'
    AND EXISTS (SELECT 1 FROM affiliate a
                WHERE a.company = c.id AND a.network_classification IS NOT NULL)
"""

WEBSITE_DESCRIPTIONS_SQL = f"""
SELECT DISTINCT w.company AS publisher_id, w.description
FROM website w
WHERE w.company IN ({_CLASSIFIED_SQL})
"""


def program_descriptions(spark: SparkSession, data_dir: str, language: str = "en") -> DataFrame:
    """Distinct program descriptions of active, classified publishers that
    prefer ``language``."""
    pubs = relational.classified_publishers(
        load_table(spark, data_dir, "company"), load_table(spark, data_dir, "affiliate"), language
    )
    return relational.publisher_descriptions(
        load_table(spark, data_dir, "special_program"), "publisher_id", pubs
    )


PROGRAM_DESCRIPTIONS_SQL = f"""
SELECT DISTINCT p.publisher_id, p.description
FROM special_program p
WHERE p.publisher_id IN ({_CLASSIFIED_SQL})
"""


def _description_sources(spark: SparkSession, data_dir: str, language: str) -> DataFrame:
    web = website_descriptions(spark, data_dir, language).withColumn("source", F.lit("website"))
    prog = program_descriptions(spark, data_dir, language).withColumn("source", F.lit("program"))
    return web.unionByName(prog)


def publisher_documents(spark: SparkSession, data_dir: str, language: str = "en") -> DataFrame:
    """One text per (source, publisher): the publisher's descriptions from that
    source sorted by code point and joined by spaces."""
    return relational.concat_text_by_key(
        _description_sources(spark, data_dir, language), ["source", "publisher_id"], "description"
    )


PUBLISHER_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT 'website' AS source, * FROM ({WEBSITE_DESCRIPTIONS_SQL}) w
  UNION ALL
  SELECT 'program' AS source, * FROM ({PROGRAM_DESCRIPTIONS_SQL}) p
)
SELECT source, publisher_id,
       coalesce(string_agg(description, ' ' ORDER BY description COLLATE "C"), '') AS text
FROM d GROUP BY source, publisher_id
"""


def publisher_keys(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Publisher ids of both text sources; a publisher in both appears twice
    unless ``distinct``."""
    keys = publisher_documents(spark, data_dir).select("publisher_id")
    return keys.distinct() if distinct else keys


PUBLISHER_KEYS_SQL = f"SELECT publisher_id FROM ({PUBLISHER_DOCUMENTS_SQL}) d"


def website_description_export(spark: SparkSession, data_dir: str,
                               language: str = "en") -> DataFrame:
    """Write website descriptions as ``id,text`` lines (line breaks blanked) and
    read them back split at the first comma."""
    path = os.path.join(run_dir(spark, "website_descriptions"), "lines")
    rows = website_descriptions(spark, data_dir, language)
    text = F.regexp_replace(F.coalesce("description", F.lit("")), "[\r\n]", " ")
    exports.write_lines(
        rows.select(F.concat_ws(",", F.col("publisher_id").cast("string"), text).alias("line")),
        "line", path,
    )
    return lines.parse_keyed_text(spark.read.text(path))


WEBSITE_DESCRIPTION_EXPORT_SQL = f"""
SELECT publisher_id,
       regexp_replace(coalesce(description, ''), '[\\r\\n]', ' ', 'g') AS text
FROM ({WEBSITE_DESCRIPTIONS_SQL}) w
"""
