"""Edge cases of the parsing, key and naming rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import normalize_text, parse_date, parse_int, parse_money, parse_number, trim_text
from starloom.operators.columns import snake_case_columns, to_snake_case


def one(spark, value, fn, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text", ["2024-03-09", "3/9/2024", "03/09/2024"])
def test_dates_accepted(spark, text):
    assert one(spark, text, parse_date) == dt.date(2024, 3, 9)


@pytest.mark.parametrize("text", ["2024-3-9", "3/9/24", "13/1/2024", "2024-02-30", "2/29/2023",
                                  "2024-03-09 10:00:00", " 2024-03-09", "2024-03-09\n", "",
                                  "06.05.2024", "31/31/2024", None])
def test_dates_rejected(spark, text):
    assert one(spark, text, parse_date) is None


def test_leap_day(spark):
    assert one(spark, "2/29/2024", parse_date) == dt.date(2024, 2, 29)


@pytest.mark.parametrize("text,value", [("₹1,234.50", 1234.5), ("₹ 12", 12.0), ("1e3", 1000.0),
                                        ("₹7,607.99", 7607.99), ("1.234,50", 1.2345)])
def test_money(spark, text, value):
    assert one(spark, text, parse_money) == pytest.approx(value)


@pytest.mark.parametrize("text", ["$5", "₹", "N/A", "Rs. 450", "TBD", "12d", "1_000", "NaN", None])
def test_money_rejected(spark, text):
    assert one(spark, text, parse_money) is None


@pytest.mark.parametrize("text,value", [("12", 12), ("-1", -1), ("0", 0)])
def test_int(spark, text, value):
    assert one(spark, text, parse_int) == value


@pytest.mark.parametrize("text", ["3.0", "two", " 3", "3 ", "+4", "99999999999", None])
def test_int_rejected(spark, text):
    assert one(spark, text, parse_int) is None


@pytest.mark.parametrize("text,value", [(" 12.5 ", 12.5), ("-3.25", -3.25), ("12", 12.0), (".5", 0.5)])
def test_number(spark, text, value):
    assert one(spark, text, parse_number) == value


def test_trim_keeps_tabs_and_nbsp(spark):
    assert one(spark, "\tA  ", trim_text) == "\tA "
    assert one(spark, "  DeLiVeReD ", normalize_text) == "delivered"


@pytest.mark.parametrize("name,snake", [("CustomerID", "customer_id"), ("HTTPStatus2Code", "http_status2_code"), ("ABC", "abc"), ("aB1C", "a_b1_c"), ("", ""), ("LastLoginDate", "last_login_date"),
                                        ("HTTPStatus", "http_status"), ("order_id", "order_id")])
def test_snake_case(name, snake):
    assert to_snake_case(name) == snake


def test_snake_case_collision(spark):
    df = spark.createDataFrame([(1, 2)], "OrderID int, order_id int")
    with pytest.raises(ValueError):
        snake_case_columns(df)


def test_balanced_draws_are_balanced_and_stable(spark):
    from starloom.functions.synth import spread
    a = spark.range(0, 9000, 1, 1).select(spread(42, "status", F.col("id"), 9, 6).alias("v"))
    b = spark.range(0, 9000, 1, 7).select(spread(42, "status", F.col("id"), 9, 6).alias("v"))
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    counts = [r["count"] for r in a.groupBy("v").count().collect()]
    assert len(counts) == 9 and max(counts) - min(counts) <= 20
