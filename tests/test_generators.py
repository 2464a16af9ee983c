"""Generated deliveries: layout, value domains, rates, independence of partitioning."""

from datetime import date

from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions import parse_date, parse_money
from starloom.plans.silver import clean
from starloom.sources import synth


def _rate(df, cond):
    return df.where(cond).count() / df.count()


def test_customers(spark):
    a = synth.generate_customers(spark, 3000, 42, date(2025, 1, 2), num_partitions=1)
    b = synth.generate_customers(spark, 3000, 42, date(2025, 1, 2), num_partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()), key=None)
    assert a.select("CustomerID").distinct().count() == 3000
    assert a.agg(F.min("CustomerID"), F.max("CustomerID")).first()[:] == ("CUST_0001", "CUST_3000")
    assert abs(_rate(a, F.col("LastLoginDate").isNull()) - 0.5) < 0.03
    logins = a.where(F.col("LastLoginDate").isNotNull())
    assert abs(_rate(logins, F.col("LastLoginDate").contains("/")) - 0.5) < 0.03
    parsed = a.select(parse_date("SignupDate").alias("s"), parse_date("LastLoginDate").alias("l"))
    lo = parsed.agg(F.min("s"), F.max("s"), F.min("l"), F.max("l")).first()
    assert lo[0] >= date(2022, 1, 2) and lo[1] <= date(2025, 1, 2)
    assert lo[2] >= date(2024, 1, 2) and lo[3] <= date(2025, 1, 2)
    cities = a.groupBy("City").count().collect()
    assert len(cities) == 8 and all(0.08 <= r["count"] / 3000 <= 0.17 for r in cities)
    for c in ("FirstName", "LastName", "Email", "PhoneNumber"):
        assert a.where(F.col(c).isNull() | (F.col(c) == "")).count() == 0


def test_products(spark):
    p = synth.generate_products(spark, 2000, 42)
    assert abs(_rate(p, F.col("Price").startswith("₹")) - 0.5) < 0.03
    prices = p.select(parse_money("Price").alias("v")).agg(F.min("v"), F.max("v")).first()
    assert prices[0] >= 99 and prices[1] <= 9999
    assert p.where(F.col("Supplier").contains(",")).count() > 0
    stock = p.select(F.col("StockQuantity").cast("int").alias("s")).agg(F.min("s"), F.max("s")).first()
    assert stock[0] >= 0 and stock[1] <= 500
    assert p.select("Category").distinct().count() == 8


def test_orders_clean_back_and_point_at_generated_ids(spark):
    o = synth.generate_orders(spark, 5000, 300, 80, seed=42)
    s = clean(o.withColumn("batch_id", F.lit("b")), "orders", None, "2024-06-02 09:30:00")
    assert s.count() == 5000
    assert s.where(F.col("order_date").isNull() | F.col("quantity").isNull()
                   | F.col("unit_price").isNull() | F.col("total_amount").isNull()).count() == 0
    bad_total = s.where(F.abs(F.col("total_amount") - F.round(F.col("quantity") * F.col("unit_price"), 2)) > 0.005)
    assert bad_total.count() == 0
    assert abs(_rate(o, F.col("PaymentMethod").isNull()) - 1 / 6) < 0.03
    assert abs(_rate(o, F.col("ShippingCity").isNull()) - 1 / 3) < 0.03
    assert o.where(~F.col("CustomerID").between("CUST_0001", "CUST_0300")).count() == 0
    assert o.select("Status").distinct().count() == 9


def test_render_laws(spark, odd, tmp_path):
    d = jobs.render_messy_dates(spark, odd)
    assert d.where(F.col("order_date").isNull() != F.col("OrderDate").isNull()).count() == 0
    assert d.where(F.col("order_date").isNull()).count() > 0
    back = d.select("order_date", parse_date("OrderDate").alias("b"))
    assert back.where(~F.col("order_date").eqNullSafe(F.col("b"))).count() == 0
    nonnull = d.where(F.col("OrderDate").isNotNull())
    assert abs(_rate(nonnull, F.col("OrderDate").contains("/")) - 0.5) < 0.05
    p = jobs.render_price_texts(spark, odd)
    p.write.parquet(str(tmp_path / "prices"))
    assert p.where(F.col("price").isNull() != F.col("price_text").isNull()).count() == 0
    back = p.select("price", parse_money("price_text").alias("b"))
    assert back.where(~F.col("price").eqNullSafe(F.col("b"))).count() == 0
