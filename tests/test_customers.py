"""Linked accounts, restated months and products bought together, on rows made up for the tests."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starloom.operators.ranks import rows_below
from starloom.plans import customers, history, versions
from starloom.schemas import SILVER_SCHEMAS
from starloom.sources.tables import job_root


@pytest.fixture(autouse=True)
def shared_folder(spark):
    job_root(spark, "customers-tests")


def test_long_chains_and_shared_phones_are_one_group_each(spark):
    chain = spark.range(300).select(
        F.format_string("A%04d", "id").alias("customer_id"), F.format_string(" M%d@x.in", F.expr("id div 2")).alias("email"),
        F.format_string("+91 98%08d", F.expr("(id + 1) div 2")).alias("phone_number"))
    office = spark.range(10_000).select(F.format_string("B%05d", "id").alias("customer_id"),
                                        F.format_string("b%d@x.in", "id").alias("email"), F.lit("080-1234 5678").alias("phone_number"))
    alone = spark.createDataFrame([("C1", "", "12345"), ("C2", None, None), ("C3", " ", "12345"), ("C4", "c4@x.in", None)],
                                  "customer_id string, email string, phone_number string")
    rows = customers.linked_customers(chain.union(office).union(alone)).collect()
    assert Counter((r["group_id"], r["n_customers"]) for r in rows) == {("A0000", 300): 300, ("B00000", 10_000): 10_000}
    assert len({r["customer_id"] for r in rows}) == 10_300


def test_products_of_one_customer_are_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(customers, "PAIRED_PRODUCTS", 3)
    bought = [("hot", f"P{i:02d}") for i in range(20)] + [("b", "P03"), ("b", "P07"), ("b", "P07"), ("c", "P03"), ("c", "P07"), ("c", None)]
    bought += [(" cust_0001", "P03"), (" cust_0001", "Q1"), ("d", "Q2")]
    orders = spark.createDataFrame(bought, "customer_id string, product_id string")
    together = Counter()
    for who in ("hot", "b", "c"):
        together.update(permutations(sorted({p for c, p in bought if c == who and p}), 2))
    want = []
    for product in {a for a, _ in together}:
        best = sorted((-n, b) for (a, b), n in together.items() if a == product)[:5]
        want += [(product, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    assert sorted(map(tuple, customers.cross_sell_products(orders).collect())) == sorted(want)


def test_more_pairs_of_products_are_counted_by_more_tasks(spark, monkeypatch):
    """30 products of one customer make 900 pairs, however few bytes the orders have."""
    monkeypatch.setattr(customers, "TASK_PAIRS", 100, raising=False)
    orders = spark.createDataFrame([("a", f"P{i:02d}") for i in range(30)], "customer_id string, product_id string")
    found = customers.cross_sell_products(orders)
    assert found.rdd.getNumPartitions() == 10 and found.count() == 150


def test_rows_below_counts_ties_once_and_nulls_first(spark):
    values = [None, None, 5, 5, 5, 7, 1, *range(10, 200)]
    rows = rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        ((v, sum(w is None or w < v for w in values) if v is not None else 0) for v in values), key=repr)


def _orders(spark, rows):
    """Silver orders from (order, customer, date, amount, batch)."""
    frame = spark.createDataFrame(rows, "order_id string, customer_id string, day string, total_amount double, batch_id string")
    frame = frame.withColumn("order_date", F.to_date("day"))
    return frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in SILVER_SCHEMAS["orders"]])


def test_a_redelivered_order_moves_to_its_new_month(spark):
    orders = _orders(spark, [("1", "A", "2024-01-31", 10.0, "b1"), ("2", "A", "2024-01-05", None, "b1"),
                             ("1", "A", "2024-02-01", 12.0, "b2"), ("3", "B", None, 99.0, "b2"), ("2", "A", None, 5.0, "b4")])
    rows = history.monthly_revenue_restated(orders, ["b1", "b2", "b3", "b4"]).collect()
    assert sorted((r[0], r[1].month, *r[2:]) for r in rows) == [
        ("b1", 1, 2, 2, 10.0), ("b2", 1, 1, 0, None), ("b2", 2, 1, 1, 12.0),
        ("b3", 1, 1, 0, None), ("b3", 2, 1, 0, 12.0), ("b4", 2, 1, 0, 12.0)]


def _people(spark, rows):
    """Silver customers from (id, city, last login, batch)."""
    frame = spark.createDataFrame(rows, "customer_id string, city string, login string, batch_id string")
    frame = frame.withColumn("last_login_date", F.to_date("login"))
    return frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in SILVER_SCHEMAS["customers"]])


PEOPLE = [("G", "Pune", "2024-01-01", "b1"), ("G", " PUNE", "2024-01-02", "b2"), ("G", "Delhi", None, "b3"), ("G", None, None, "b5"),
          ("H", "Agra", None, "b2"), ("H", "agra ", None, "b4"), (None, "Agra", None, "b1")]


def test_only_real_changes_start_a_version(spark):
    rows = versions.dim_customers_history(_people(spark, PEOPLE)).select("customer_id", "version", "city", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, rows)) == [("G", 1, "Pune", "b1", "b3"), ("G", 2, "Delhi", "b3", "b5"), ("G", 3, None, "b5", None),
                                        ("H", 1, "Agra", "b2", None)]


def test_later_batches_leave_the_versions_of_old_orders(spark):
    """A guest account holds a third of the orders; each order keeps the version of its first batch."""
    people = versions.dim_customers_history(_people(spark, PEOPLE))
    products = versions.dim_products_history(spark.createDataFrame([], SILVER_SCHEMAS["products"]))
    given = [(f"O{i}", "G" if i % 3 == 0 else f"X{i}", "2024-01-01", 1.0, f"b{1 + i % 5}") for i in range(3000)]
    early = {r["order_id"]: r for r in versions.fact_orders_point_in_time(
        _orders(spark, given), people.where("valid_from <= 'b5'"), products).collect()}
    assert len(early) == 3000
    version = {"b1": 1, "b2": 1, "b3": 2, "b4": 2, "b5": 3}
    assert all(r["customer_version"] == (version[r["first_batch_id"]] if int(r["order_id"][1:]) % 3 == 0 else None) for r in early.values())
    later = given + [("O0", "G", "2024-01-01", 2.0, "b6"), ("O3", "H", "2024-01-01", 2.0, "b6")]
    after = {r["order_id"]: r for r in versions.fact_orders_point_in_time(_orders(spark, later), people, products).collect()}
    changed = {i for i in early if (early[i]["customer_key"], early[i]["customer_version"]) != (after[i]["customer_key"], after[i]["customer_version"])}
    assert changed == {"O3"} and after["O0"]["batch_id"] == "b6" and after["O0"]["first_batch_id"] == "b1"
