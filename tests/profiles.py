"""Test deliveries derived from the TPC-H customer, part and orders tables.

Two profiles: ``clean`` (messy formats, sound keys) and ``faulty`` (the same
with planted NULL keys, unreadable values and repeated rows).  The published
counts for these profiles were computed independently of this code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

BATCH = "2024-06-01_09-00"
STATUSES = ["delivered", "DELIVERED", "Delivered", "shipped", "SHIPPED", "cancelled", "Cancelled",
            "pending", "PENDING"]
METHODS = ["UPI", "Credit Card", "Debit Card", "Net Banking", "COD"]


def _pick(idx, values):
    return F.try_element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))


def _iso(d):
    return d.cast("string")


def _us(d):
    return F.format_string("%d/%d/%d", F.month(d), F.dayofmonth(d), F.year(d))


def _repeat(df: DataFrame, cond) -> DataFrame:
    return df.unionByName(df.where(cond))


def customers(spark: SparkSession, tables_dir: str, faulty: bool) -> DataFrame:
    c = read_table(spark, tables_dir, "customer")
    k = F.col("c_custkey")
    d = F.date_add(F.lit("2024-01-01").cast("date"), (k % 366).cast("int"))
    df = c.select(
        k.alias("k"),
        F.format_string("CUST_%04d", k).alias("CustomerID"),
        F.concat(F.when(k % 5 == 0, "  ").otherwise(""), F.format_string("First%d", k % 50)).alias("FirstName"),
        F.concat(F.col("c_name"), F.when(k % 7 == 0, " ").otherwise("")).alias("LastName"),
        F.when(k % 3 == 0, F.format_string(" User%d@Example.COM ", k))
        .otherwise(F.format_string("user%d@example.com", k)).alias("Email"),
        F.format_string("0%010d", k).alias("PhoneNumber"),
        F.format_string("CITY_%d", F.col("c_nationkey") % 8).alias("City"),
        _iso(F.date_add(F.lit("2022-01-01").cast("date"), (k % 1000).cast("int"))).alias("SignupDate"),
        F.when(k % 4 == 0, _iso(d)).when(k % 4 == 1, _us(d)).alias("LastLoginDate"),
    )
    k = F.col("k")
    if faulty:
        df = df.withColumn("CustomerID", F.when(k % 50 != 49, F.col("CustomerID")))
        df = df.withColumn("Email", F.when(k % 40 != 7, F.col("Email")))
        df = _repeat(df, k % 100 == 3)
    return df.drop("k").withColumn("batch_id", F.lit(BATCH))


def products(spark: SparkSession, tables_dir: str, faulty: bool) -> DataFrame:
    p = read_table(spark, tables_dir, "part")
    k = F.col("p_partkey")
    amount = F.col("p_retailprice").cast("decimal(12,2)").cast("string")
    df = p.select(
        k.alias("k"),
        F.format_string("PROD_%04d", k).alias("ProductID"),
        F.concat(F.when(k % 4 == 0, " ").otherwise(""), F.col("p_name")).alias("ProductName"),
        F.col("p_type").alias("Category"),
        F.concat(_pick(k % 3, ["", "₹", "₹1,"]), amount).alias("Price"),
        (F.col("p_size") * 10).cast("string").alias("StockQuantity"),
        F.concat(F.col("p_brand"), F.lit(", Sons and Co ")).alias("Supplier"),
    )
    k = F.col("k")
    if faulty:
        df = df.withColumn("ProductID", F.when(k % 50 != 49, F.col("ProductID")))
        df = df.withColumn("Price", F.when(k % 40 == 7, F.lit("N/A")).otherwise(F.col("Price")))
        df = _repeat(df, k % 100 == 3)
    return df.drop("k").withColumn("batch_id", F.lit(BATCH))


def orders(spark: SparkSession, tables_dir: str, faulty: bool) -> DataFrame:
    o = read_table(spark, tables_dir, "orders")
    n_parts = read_table(spark, tables_dir, "part").count()
    k, ck = F.col("o_orderkey"), F.col("o_custkey")
    d = F.col("o_orderdate").cast("date")
    cents = F.lit(9900) + (k * 7919) % 990001
    qty = k % 5 + 1
    df = o.select(
        k.alias("k"),
        F.format_string("ORD_%06d", k).alias("OrderID"),
        F.format_string("CUST_%04d", ck).alias("CustomerID"),
        F.format_string("PROD_%04d", (k * 7 + ck) % n_parts).alias("ProductID"),
        F.when(k % 2 == 0, _iso(d)).otherwise(_us(d)).alias("OrderDate"),
        qty.cast("int").cast("string").alias("Quantity"),
        (cents.cast("double") / 100).cast("string").alias("UnitPrice"),
        ((cents * qty).cast("double") / 100).cast("string").alias("TotalAmount"),
        _pick(k % 9, STATUSES).alias("Status"),
        _pick(ck % 6, METHODS).alias("PaymentMethod"),
        F.when((k + ck) % 3 != 0, F.format_string("CITY_%d", k % 20)).alias("ShippingCity"),
    )
    if faulty:
        r = F.col("k") % 100
        df = (df.withColumn("OrderID", F.when(r != 99, F.col("OrderID")))
              .withColumn("CustomerID", F.when(r != 98, F.col("CustomerID")))
              .withColumn("ProductID", F.when(r != 97, F.col("ProductID")))
              .withColumn("TotalAmount", F.when(r != 96, F.col("TotalAmount")))
              .withColumn("OrderDate", F.when(r == 95, F.lit("31/31/2024")).otherwise(F.col("OrderDate"))))
    return df.drop("k").withColumn("batch_id", F.lit(BATCH))


def bronze(spark: SparkSession, tables_dir: str, faulty: bool) -> dict[str, DataFrame]:
    return {"customers": customers(spark, tables_dir, faulty),
            "products": products(spark, tables_dir, faulty),
            "orders": orders(spark, tables_dir, faulty)}
