import os

from compare import assert_matches
from pubsignal.plans import action_log
from pubsignal.sources import lines


def test_read_log_day(spark, sf001, duck):
    assert_matches(action_log.read_log_day(spark, sf001), duck, action_log.READ_LOG_DAY_SQL)
    plan = action_log.read_log_day(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(log_date), EqualTo(log_date" in plan


def test_records_match_sql(spark, sf001, duck):
    assert_matches(action_log.action_log_records(spark, sf001), duck,
                   action_log.ACTION_LOG_RECORDS_SQL)


def test_daily_totals_match_sql(spark, sf001, duck):
    assert_matches(action_log.action_log_daily_totals(spark, sf001), duck,
                   action_log.ACTION_LOG_DAILY_TOTALS_SQL)


def test_records(spark, sf001):
    all_rows = action_log.action_log_records(spark, sf001, deduplicate=False)
    once = action_log.action_log_records(spark, sf001)
    assert once.count() == once.select("action_id").distinct().count()
    assert all_rows.count() >= once.count() > 0
    assert once.where("action_type = 'SALE'").count() == 0


def _stage(root, day, rows):
    d = os.path.join(root, day)
    tmp = os.path.join(os.path.dirname(root), "staging-" + day)
    os.makedirs(tmp)
    with open(os.path.join(tmp, "part-0.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("".join(x + "\n" for x in rows))
    os.rename(tmp, d)


def test_both_separators_and_impossible_values(spark):
    # Made-up log lines.
    good = "0123456789abcdef,2015-07-03T10:00:00,12,34,SALE,1.50,EUR"
    rows = [good, good.replace(",", "\t"), good.replace("07-03", "02-30"), good.replace("12,", "9" * 30 + ","),
            good.replace("1.50", ""), good + ",", "# comment", "", good.replace(",", "\t", 1)]
    log = spark.createDataFrame([(x,) for x in rows], "line string").selectExpr("date'2015-07-04' AS log_date", "line")
    got = [(r.website_id, r.action_type, r.amount and float(r.amount), r.late_days)
           for r in lines.parse_action_log(log).collect()]
    assert got == [(12, "sale", 1.5, 1), (12, "sale", 1.5, 1), (12, "sale", None, 1)]
