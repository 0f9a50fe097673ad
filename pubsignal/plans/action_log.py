"""The daily successful-action log: one day's raw lines and typed records."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.session import load_table
from pubsignal.sources import lines


def read_log_folder_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Raw lines of one ``<root>/yyyyMMdd`` folder of the log, unparsed, with
    the day as ``log_date``."""
    d = _dt.date.fromisoformat(day)
    path = os.path.join(root, d.strftime("%Y%m%d"))
    return spark.read.text(path).select(
        F.lit(d).alias("log_date"), F.col("value").alias("line")
    )


def read_log_day(spark: SparkSession, data_dir: str, day: str = "2015-08-01") -> DataFrame:
    """Every raw log line of one log day, unchanged; the date filter reaches
    the Parquet scan."""
    log = load_table(spark, data_dir, "action_log_line")
    return log.where(F.col("log_date") == F.lit(day).cast("date")).select("log_date", "line")


READ_LOG_DAY_SQL = """
SELECT log_date, line FROM action_log_line WHERE log_date = DATE '2015-08-01'
"""


def action_log_records(spark: SparkSession, data_dir: str, deduplicate: bool = True) -> DataFrame:
    """Typed action records from the raw log lines.

    Malformed lines (comments, empty, truncated) are not records.  A line delivered twice describes one action: with
    ``deduplicate`` each action id is kept once, from its earliest log day.
    """
    records = lines.parse_action_log(load_table(spark, data_dir, "action_log_line"))
    if not deduplicate:
        return records
    first = records.groupBy("action_id").agg(F.min(F.struct(*records.columns)).alias("r"))
    return first.select("r.*")


_P = "\t".join(f"({p[1:-1]})".replace("(\\.[0-9]+)", "(?:\\.[0-9]+)") for p in lines.ACTION_FIELDS)
ACTION_LOG_RECORDS_SQL = f"""
WITH l AS (
  SELECT log_date, CASE WHEN contains(line, chr(9)) THEN line ELSE replace(line, ',', chr(9)) END AS line
  FROM action_log_line
), r AS (
  SELECT log_date,
         regexp_extract(line, '{_P}', 1) AS action_id,
         try_strptime(regexp_extract(line, '{_P}', 2), '%Y-%m-%dT%H:%M:%S') AS event_time,
         TRY_CAST(regexp_extract(line, '{_P}', 3) AS BIGINT) AS website_id,
         TRY_CAST(regexp_extract(line, '{_P}', 4) AS BIGINT) AS advertiser_id,
         lower(regexp_extract(line, '{_P}', 5)) AS action_type,
         CAST(nullif(regexp_extract(line, '{_P}', 6), '') AS DECIMAL(18, 2)) AS amount,
         regexp_extract(line, '{_P}', 7) AS currency
  FROM l WHERE regexp_full_match(line, '{_P}')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY action_id
            ORDER BY log_date, event_time, website_id, advertiser_id, action_type,
                     amount NULLS FIRST, currency) AS k
  FROM r WHERE event_time IS NOT NULL AND website_id IS NOT NULL AND advertiser_id IS NOT NULL
)
SELECT log_date, action_id, event_time, website_id, advertiser_id, action_type, amount, currency,
       CAST(date_diff('day', CAST(event_time AS DATE), log_date) AS INTEGER) AS late_days
FROM ranked WHERE k = 1
"""


def action_log_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report of the action log: per log day, action type and currency,
    the number of distinct actions (repeated deliveries counted once, at their
    first log day), how many of them arrived late, and their summed amount."""
    records = action_log_records(spark, data_dir)
    return records.groupBy("log_date", "action_type", "currency").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.count_if(F.col("late_days") > 0).alias("n_late"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
    )


ACTION_LOG_DAILY_TOTALS_SQL = f"""
SELECT log_date, action_type, currency, count(*) AS n_actions,
       count(*) FILTER (WHERE late_days > 0) AS n_late,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_amount
FROM ({ACTION_LOG_RECORDS_SQL}) r
GROUP BY log_date, action_type, currency
"""
