"""Attribute encodings are exact and fail on values outside their lists."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from demandkit.functions import encoding as enc


def test_codes(spark):
    df = spark.createDataFrame([("M", "0-17", "4+"), ("F", "55+", "2"), ("M", "26-35", "0")],
                               "g string, a string, s string")
    got = [tuple(r) for r in df.select(enc.encode_gender("g"), enc.encode_age("a"),
                                       enc.encode_stay("s")).collect()]
    assert got == [(1, 15, 4), (0, 60, 2), (1, 30, 0)]


def test_unlisted_value_fails_the_job(spark):
    df = spark.createDataFrame([("60-65",)], "a string")
    with pytest.raises(PySparkException):
        df.select(enc.encode_age("a")).collect()
    assert df.select(enc.encode_age("a", strict=False)).first()[0] is None


def test_indicator_is_zero_for_null(spark):
    df = spark.createDataFrame([("A",), (None,), ("a",)], "c string")
    assert [r[0] for r in df.select(enc.indicator("c", "A")).collect()] == [1, 0, 0]
