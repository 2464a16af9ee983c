"""Reports and audits against results worked out by hand; all rows are made up for the tests."""

from datetime import date

import pytest

from starloom.plans import audits, reports

FEB, MAR, APR = "2024-02-01_06-00", "2024-03-01_06-00", "2024-04-01_06-00"
JANUARY, FEBRUARY = date(2024, 1, 1), date(2024, 2, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _same(df, *expected):
    assert _rows(df) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame([
        ("o1", "c1", "p1", date(2024, 1, 5), 2, 20.0, "delivered", "UPI", "Pune"),
        ("o2", "c1", "p2", date(2024, 1, 5), 1, None, "pending", None, None),
        ("o3", "c2", "p1", date(2024, 2, 10), 3, 30.0, "delivered", "UPI", "Pune"),
        ("o4", "c2", None, None, 4, 40.0, "cancelled", "COD", "pune"),
        ("o5", "c1", "p2", date(2024, 2, 11), 6, 10.0, None, "UPI", None),
    ], "order_id string, customer_id string, product_id string, order_date date, quantity int, "
       "total_amount double, status string, payment_method string, shipping_city string")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("p1", " Kite ", "Toys")], "product_id string, product_name string, category string")


def test_daily_revenue(history):
    _same(reports.daily_revenue(history), (date(2024, 1, 5), 2, 20.0), (date(2024, 2, 10), 1, 30.0),
          (date(2024, 2, 11), 1, 10.0))


def test_monthly_revenue_by_category(history, products):
    _same(reports.monthly_revenue_by_category(history, products),
          (JANUARY, "Toys", 1, 2, 20.0), (JANUARY, None, 1, 1, None),
          (FEBRUARY, "Toys", 1, 3, 30.0), (FEBRUARY, None, 1, 6, 10.0))


def test_revenue_by_payment_method_and_city(history):
    _same(reports.revenue_by_payment_method(history),
          ("UPI", 3, 60.0, 60.0), ("COD", 1, 40.0, 40.0), (None, 1, None, None))
    _same(reports.revenue_by_shipping_city(history), ("Pune", 2, 50.0), ("pune", 1, 40.0), (None, 2, 10.0))


def test_status_mix_by_month(history):
    _same(reports.status_mix_by_month(history),
          (JANUARY, "delivered", 1, 20.0), (JANUARY, "pending", 1, None),
          (FEBRUARY, "delivered", 1, 30.0), (FEBRUARY, None, 1, 10.0))


def test_customer_summaries(history):
    _same(reports.customer_order_summary(history),
          ("c1", 3, 30.0, date(2024, 1, 5), date(2024, 2, 11)), ("c2", 2, 70.0, date(2024, 2, 10), date(2024, 2, 10)))
    _same(reports.top_customers_by_revenue(history), (1, "c2", 2, 70.0), (2, "c1", 3, 30.0))
    _same(reports.customer_cohorts(history), (JANUARY, JANUARY, 0, 1, 2, 20.0),
          (JANUARY, FEBRUARY, 1, 1, 1, 10.0), (FEBRUARY, FEBRUARY, 0, 1, 1, 30.0))


def test_top_products_by_quantity(history, products):
    _same(reports.top_products_by_quantity(history, products), (1, "p2", None, 2, 7), (2, "p1", "Kite", 2, 5))
    _same(reports.top_products_by_quantity(history, products, k=1), (1, "p2", None, 2, 7))


def test_late_orders(spark):
    orders = spark.createDataFrame([
        (FEB, "in the first batch", date(2023, 1, 1)),
        (MAR, "late", date(2024, 1, 31)), (MAR, "late", date(2024, 1, 31)),
        (MAR, "on the day", date(2024, 2, 1)),
        (FEB, "again", date(2024, 1, 15)), (APR, "again", date(2024, 1, 15)),
        (APR, "no date", None),
        (APR, "two dates", date(2024, 2, 28)), (APR, "two dates", date(2024, 2, 29)),
    ], "batch_id string, order_id string, order_date date")
    _same(audits.late_orders(orders), (MAR, "late", date(2024, 1, 31), FEB, 1),
          (APR, "two dates", date(2024, 2, 28), MAR, 2), (APR, "two dates", date(2024, 2, 29), MAR, 1))


def test_order_status_transitions(spark):
    orders = spark.createDataFrame([
        ("a", FEB, "pending"), ("a", MAR, "delivered"), ("a", MAR, "shipped"), ("a", MAR, None), ("a", APR, None),
        ("same", FEB, "pending"), ("same", APR, "pending"), ("once", FEB, "pending"),
    ], "order_id string, batch_id string, status string")
    _same(audits.order_status_transitions(orders), ("a", FEB, MAR, "pending", "shipped"), ("a", MAR, APR, "shipped", None))


def test_orphan_orders(spark):
    customers = spark.createDataFrame([(FEB, "c1"), (FEB, "c1"), (MAR, "c2")], "batch_id string, customer_id string")
    products = spark.createDataFrame([(FEB, "p1")], "batch_id string, product_id string")
    orders = spark.createDataFrame([
        (FEB, "whole", "c1", "p1"), (FEB, "no product id", "c1", None),
        (FEB, "o1", "c2", "p1"), (FEB, "o2", "c1", "p9"), (MAR, "o3", "c1", "p1"),
        (FEB, "o4", "c1 ", None), (FEB, "o4", "c1 ", None),
    ], "batch_id string, order_id string, customer_id string, product_id string")
    _same(audits.orphan_orders(orders, customers, products),
          (FEB, "o1", "c2", "p1", "customer"), (FEB, "o2", "c1", "p9", "product"), (MAR, "o3", "c1", "p1", "both"),
          (FEB, "o4", "c1 ", None, "customer"), (FEB, "o4", "c1 ", None, "customer"))


def test_customer_attribute_changes(spark):
    customers = spark.createDataFrame([
        ("c1", FEB, " A@x.IN ", "Pune"), ("c1", MAR, "a@x.in", "PUNE "), ("c1", APR, None, "Delhi"),
        ("c2", FEB, "a", None), ("c2", FEB, "b", None), ("c2", APR, "b", None),
        (None, FEB, "a", None), (None, MAR, "b", None),
    ], "customer_id string, batch_id string, email string, city string")
    _same(audits.customer_attribute_changes(customers),
          ("c1", APR, "email", "a@x.in", None), ("c1", APR, "city", "pune", "delhi"))


def test_product_price_changes(spark):
    products = spark.createDataFrame([
        ("p1", FEB, 100.0), ("p1", MAR, None), ("p1", APR, 120.0), ("p1", APR, 150.0),
        ("p2", FEB, 10.0), ("p2", MAR, 10.0), (None, FEB, 1.0), (None, MAR, 2.0),
    ], "product_id string, batch_id string, price double")
    _same(audits.product_price_changes(products), ("p1", APR, 100.0, 150.0, 50.0))


def test_total_mismatches(spark):
    orders = spark.createDataFrame([
        (FEB, "right", 2, 10.5, 21.0), (FEB, "unit price", 2, 10.5, 10.5), (FEB, "none", 1, 99.5, None),
        (FEB, "no quantity", None, 10.5, 1.0),
    ], "batch_id string, order_id string, quantity int, unit_price double, total_amount double")
    found = {r["order_id"]: float(r["expected_total"]) for r in audits.total_mismatches(orders).collect()}
    assert found == {"unit price": 21.0, "none": 99.5}


def test_customer_audits(spark):
    customers = spark.createDataFrame([
        ("c2", "A@x.in ", date(2024, 1, 9), date(2024, 1, 7)), ("c1", "a@x.in", date(2024, 1, 9), date(2024, 1, 9)),
        ("c3", "b@x.in", date(2024, 1, 9), None), ("c4", None, None, date(2024, 1, 7)), ("c5", None, None, None),
    ], "customer_id string, email string, signup_date date, last_login_date date")
    _same(audits.shared_emails(customers), ("a@x.in", 2, ["c1", "c2"]))
    _same(audits.login_before_signup(customers), ("c2", date(2024, 1, 9), date(2024, 1, 7), 2))
    _same(reports.new_customers_by_month(customers), (JANUARY, 3))


def test_unreadable_texts(spark):
    orders = spark.createDataFrame(
        [("2024-03-09",), ("3/9/2024",), ("31/31/2024",), ("31/31/2024",), (" 2024-03-09",), (None,)], "OrderDate string")
    _same(audits.unparsed_order_dates(orders), ("31/31/2024", 2), (" 2024-03-09", 1))
    prices = spark.createDataFrame([("₹7,607.99",), ("12",), ("₹",), ("N/A",), ("N/A",), (None,)], "Price string")
    _same(audits.unparsed_prices(prices), ("₹", 1), ("N/A", 2))
    statuses = spark.createDataFrame([("Delivered ",), ("delivered",), ("delivered",), (None,)], "Status string")
    _same(audits.status_spellings(statuses), ("Delivered ", "delivered", 1), ("delivered", "delivered", 2), (None, None, 1))


def test_duplicate_keys(spark):
    orders = spark.createDataFrame([(FEB, "o1"), (FEB, "o1"), (MAR, "o1"), (FEB, None), (FEB, None)],
                                   "batch_id string, order_id string")
    _same(audits.duplicate_keys({"orders": orders}), ("orders", FEB, "o1", 2))
