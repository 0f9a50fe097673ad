import os

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F
from pubsignal.functions.text import ENGLISH_STOP_WORDS, clean_text


def test_stop_list_is_spark_list_without_seven(spark):
    spark_list = set(StopWordsRemover.loadDefaultStopWords("english"))
    assert set(ENGLISH_STOP_WORDS) == spark_list - {"can", "will", "just", "now", "don", "s", "t"}


def test_clean_small(spark):
    df = spark.createDataFrame([("The one-stop shop: don't pay 20 to go!",), (None,)], "t string")
    got = [r.c for r in df.select(clean_text(F.col("t")).alias("c")).collect()]
    assert got == ["onestop shop dont pay go", ""]
