"""TF-IDF over publisher descriptions and similar-publisher search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.functions.text import word_tokens
from pubsignal.operators import text as text_ops
from pubsignal.operators.indexing import with_global_index
from pubsignal.plans import publishers
from pubsignal.plans.publishers import PUBLISHER_DOCUMENTS_SQL
from pubsignal.session import checkpointed

DOC_KEYS = ["source", "publisher_id"]


def publisher_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-only word tokens of each publisher document, in order, case kept."""
    docs = publishers.publisher_documents(spark, data_dir)
    return docs.select(*DOC_KEYS, word_tokens(F.col("text")).alias("tokens"))


# The tokens as SQL: cut at characters other than letters, digits and '_',
# keep the letter-only pieces.
_TOKENS_SQL = f"""
SELECT source, publisher_id,
       list_filter(regexp_extract_all(text, '[\\p{{L}}\\p{{Nd}}_]+'),
                   lambda t: regexp_full_match(t, '\\p{{L}}+')) AS tokens
FROM ({PUBLISHER_DOCUMENTS_SQL}) d
"""

PUBLISHER_TOKENS_SQL = _TOKENS_SQL


def publisher_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased terms longer than one character, numbered from 0
    in code-point order."""
    toks = publisher_tokens(spark, data_dir)
    terms = (toks.select(F.explode(F.transform("tokens", lambda t: F.lower(t))).alias("term"))
             .where(F.length("term") > 1).distinct())
    return with_global_index(terms, ["term"], "term_index").select(
        "term", F.col("term_index").cast("int").alias("term_index")
    )


PUBLISHER_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_index
FROM (SELECT DISTINCT lower(t) AS term FROM ({_TOKENS_SQL}) d, unnest(tokens) AS u(t)
      WHERE length(lower(t)) > 1) v
"""


def term_occurrences(spark: SparkSession, data_dir: str, term: str = "free") -> DataFrame:
    """Occurrences of ``term`` (case ignored) in every publisher document."""
    target = F.lower(F.lit(term))
    return publisher_tokens(spark, data_dir).select(
        *DOC_KEYS, F.size(F.filter("tokens", lambda t: F.lower(t) == target)).cast("bigint").alias("n")
    )


TERM_OCCURRENCES_SQL = f"""
SELECT source, publisher_id, CAST(len(list_filter(tokens, lambda t: lower(t) = 'free')) AS BIGINT) AS n
FROM ({_TOKENS_SQL}) d
"""


def _term_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Occurrences of each lower-cased token per publisher document, and the number of documents.

    Tokens are counted per description and summed.  That equals counting them
    in the publisher's joined text, without a huge row for a publisher with
    many sites.
    """
    web = publishers.website_descriptions(spark, data_dir).withColumn("source", F.lit("website"))
    prog = publishers.program_descriptions(spark, data_dir).withColumn("source", F.lit("program"))
    both = web.unionByName(prog)
    tokens = F.transform(word_tokens(F.col("description")), lambda t: F.lower(t))
    counts = both.select(*DOC_KEYS, F.explode(tokens).alias("term")).groupBy(*DOC_KEYS, "term").agg(
        F.count("*").alias("n"))
    return checkpointed(counts), both.select(*DOC_KEYS).distinct().count()


def _relative(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts as shares of all tokens of their document."""
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    return counts.join(totals, keys).select(*keys, "term", "n", (F.col("n") / F.col("total")).alias("tf"))


def document_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency of every lower-cased token in every publisher document."""
    return _relative(_term_counts(spark, data_dir)[0], DOC_KEYS)


_TF_SQL = f"""
SELECT source, publisher_id, lower(t) AS term, count(*) AS n,
       count(*) / max(len(tokens)) AS tf
FROM ({_TOKENS_SQL}) d, unnest(tokens) AS u(t)
GROUP BY source, publisher_id, lower(t)
"""

DOCUMENT_TERM_FREQUENCY_SQL = _TF_SQL


def document_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed IDF of every lower-cased term over the publisher documents."""
    return text_ops.idf_from_counts(*_term_counts(spark, data_dir))


_IDF_SQL = f"""
SELECT term, count(*) AS df,
       ln((SELECT count(*) FROM ({PUBLISHER_DOCUMENTS_SQL}) x) / count(*)) AS idf
FROM (SELECT DISTINCT source, publisher_id, lower(t) AS term
      FROM ({_TOKENS_SQL}) d, unnest(tokens) AS u(t)) s
GROUP BY term
"""

DOCUMENT_IDF_SQL = _IDF_SQL


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of each vocabulary term in each publisher document (sparse)."""
    counts, n_docs = _term_counts(spark, data_dir)
    return text_ops.tfidf(_relative(counts, DOC_KEYS), text_ops.idf_from_counts(counts, n_docs), DOC_KEYS)


DOCUMENT_TFIDF_SQL = f"""
SELECT tf.source, tf.publisher_id, tf.term, tf.tf * idf.idf AS tfidf
FROM ({_TF_SQL}) tf JOIN ({_IDF_SQL}) idf USING (term)
WHERE length(tf.term) > 1
"""


def publisher_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """One TF-IDF vector per publisher over its website and program texts.

    tf pools the publisher's tokens from both sources; idf counts each
    (source, publisher) document separately.  Zero weights are left out.
    """
    counts, n_docs = _term_counts(spark, data_dir)
    pooled = counts.groupBy("publisher_id", "term").agg(F.sum("n").alias("n"))
    out = text_ops.tfidf(_relative(pooled, ["publisher_id"]), text_ops.idf_from_counts(counts, n_docs),
                         ["publisher_id"])
    return out.where(F.col("tfidf") != 0)


PUBLISHER_TFIDF_SQL = f"""
WITH tok AS (SELECT publisher_id, lower(t) AS term, len(tokens) AS total, source
             FROM ({_TOKENS_SQL}) d, unnest(tokens) AS u(t)),
tot AS (SELECT publisher_id, sum(len(tokens)) AS total FROM ({_TOKENS_SQL}) d GROUP BY 1),
tf AS (SELECT publisher_id, term, count(*) * 1.0 / max(tot.total) AS tf
       FROM tok JOIN tot USING (publisher_id) GROUP BY 1, 2)
SELECT tf.publisher_id, tf.term, tf.tf * idf.idf AS tfidf
FROM tf JOIN ({_IDF_SQL}) idf USING (term)
WHERE length(tf.term) > 1 AND tf.tf * idf.idf <> 0
"""


def publisher_similarity(spark: SparkSession, data_dir: str, min_cosine: float = 0.5) -> DataFrame:
    """Publishers whose descriptions have a TF-IDF cosine of at least ``min_cosine``.

    Returns (publisher_a, publisher_b, cosine, kind); publishers with equal
    descriptions are a group, see ``similar_vectors``.
    """
    weights = publisher_tfidf(spark, data_dir).select(
        F.col("publisher_id").alias("id"), "term", F.col("tfidf").alias("w"))
    return text_ops.similar_vectors(checkpointed(weights), min_cosine).select(
        F.col("a").alias("publisher_a"), F.col("b").alias("publisher_b"), "cosine", "kind")
