"""Reports on customers: linked accounts, scores for marketing, products bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.parsing import normalize_text
from starloom.operators.components import connected_groups
from starloom.operators.ranks import rows_below

PHONE_DIGITS = 10
# The account of guest checkouts stands for many people.
GUEST_ACCOUNT = "CUST_0001"
# Products of one customer that a task pairs with all others of that customer.
PAIRED_PRODUCTS = 500
# Pairs of products that a task counts.
TASK_PAIRS = 2_000_000


def linked_customers(current: DataFrame) -> DataFrame:
    """Accounts that share an email address or phone number, directly or through other accounts.

    Every account is linked to its address and number, never to other accounts, so what very many
    accounts share costs one link each.  Phone numbers are compared by their last ten digits.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    account = F.concat(F.lit("a"), "customer_id")  # smaller than any address or number
    email, phone = normalize_text("email"), F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    links = (current.select(account.alias("account"), F.explode(F.array(
        F.when(email != "", F.concat(F.lit("e"), email)), F.concat(F.lit("p"), phone))).alias("shared"))
        .where("shared is not null"))
    accounts = connected_groups(links)
    root = accounts.select("root").distinct().select(F.col("root").alias("node"), "root")
    members = accounts.union(root).where(F.col("node").startswith("a"))
    sizes = members.groupBy("root").agg(F.count("*").alias("n_customers")).where("n_customers > 1")
    return members.join(sizes, "root").select(
        F.expr("substring(node, 2)").alias("customer_id"), F.expr("substring(root, 2)").alias("group_id"), "n_customers")


def customer_rfm_scores(history: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recent, how many and how valuable a customer's orders are.

    A score is the share of all customers who are strictly worse, in fifths.  Equal values score equally.
    """
    scored = {"recency": "last_order_date", "frequency": "n_orders", "value": "total_amount"}
    customers = history.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("*").alias("n_orders"),
        F.coalesce(F.round(F.sum("total_amount"), 2), F.lit(0.0)).alias("total_amount")).checkpoint()
    n = customers.count()
    ranked = customers
    for column in scored.values():
        ranked = rows_below(ranked, column)
    return ranked.select(*customers.columns, *[
        F.expr(f"cast(1 + 5 * {column}_below div {max(1, n)} as int)").alias(f"{name}_score") for name, column in scored.items()])


def cross_sell_products(history: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most of its customers also ordered.

    Repeat purchases count once.  The products of a customer with very many of them are paired in
    several tasks, each with a part of the products on one side.  Pairs are many times more than orders,
    so the number of tasks follows the number of pairs.
    """
    guest = F.upper(F.trim("customer_id")) == GUEST_ACCOUNT
    bought = history.where(F.col("product_id").isNotNull() & ~guest).select("customer_id", "product_id").distinct()
    parts = bought.groupBy("customer_id").agg(F.count("*").alias("n"), F.ceil(F.count("*") / PAIRED_PRODUCTS).alias("parts"))
    bought = bought.join(parts, "customer_id").checkpoint()
    tasks = 1 + (bought.agg(F.sum("n")).first()[0] or 0) // TASK_PAIRS
    one = bought.select("customer_id", "product_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    other = bought.select("customer_id", F.col("product_id").alias("other_product_id"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    one, other = (side.repartition(tasks, "customer_id", "part") for side in (one, other))
    pairs = (one.join(other, ["customer_id", "part"]).where("product_id <> other_product_id")
             .select("product_id", "other_product_id").repartition(tasks, "product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("n_customers")))
    best = Window.partitionBy("product_id").orderBy(F.desc("n_customers"), "other_product_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "other_product_id", "n_customers"))
