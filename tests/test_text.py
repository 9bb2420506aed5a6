import datetime as dt

import pytest
from pyspark.sql import functions as F

from dunning.functions.text import (
    cutoff_day, descending_text_key, member_id, parse_day,
)


def _eval(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_day_day_first_forms(spark):
    values = ["5/7/2025", "05/07/2025 10:30", "05-07-2025", " 5/7/2025", "31/02/2025",
              "2025-07-05", "45853", "", None, "5/7-2025", "15/07"]
    d = dt.date(2025, 7, 5)
    assert _eval(spark, parse_day, values) == [d, d, d, d, None, None, None, None, None, None, None]


def test_member_id_normalises_written_forms(spark):
    values = ["0079512346", " 79512346 ", "79512346.0", "0", "CC79512346", "N/A", "SIN DATO",
              "", None, "7.5", "1e3", "-12", "99999999999999999999", "\t42\n"]
    assert _eval(spark, member_id, values) == [
        79512346, 79512346, 79512346, 0, None, None, None, None, None, None, 1000, -12, None, 42]


def test_cutoff_day_takes_last_two_digit_phrase(spark):
    values = ["Al 05 del Mes", " Al 10 del Mes ", "Al 05 del Mes y Al 20 del Mes", "15",
              "Al 5 del Mes", "AL 10 DEL MES", "Sin corte", None, "Al 123 del Mes"]
    assert _eval(spark, cutoff_day, values) == [5, 10, 20, 15, None, None, None, None, None]


@pytest.mark.parametrize("texts", [
    ["a", "ab", "abc", "b", "", "Z", "ñ", "n", "15/07/2025", "5/7/2025", "A_b", "A.b"],
])
def test_descending_text_key_reverses_code_point_order(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.orderBy(descending_text_key(F.col("v"))).collect()]
    assert got == sorted(texts, key=lambda s: s.encode("utf-8"), reverse=True)
