"""Generated deliveries of any size.

Rows come from ``spark.range`` and every value from a hash draw of
(seed, field, row id), so the output is the same for any number of tasks and
no id list is ever collected: foreign keys are drawn as row numbers of the
other generated files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.synth import draw, messy_date, sometimes_null, spread

# Fixed value domains of generated files.
CITIES = ["Bangalore", "Mumbai", "Delhi", "Chennai", "Hyderabad", "Pune", "Kolkata", "Ahmedabad"]
CATEGORIES = ["Electronics", "Clothing", "Books", "Home & Kitchen", "Sports", "Beauty", "Toys",
              "Grocery"]
STATUSES = ["delivered", "DELIVERED", "Delivered", "shipped", "SHIPPED", "cancelled", "Cancelled",
            "pending", "PENDING"]
PAYMENT_METHODS = ["UPI", "Credit Card", "Debit Card", "Net Banking", "COD"]
# Made-up name parts for generated people, products and companies.
FIRST_NAMES = ["Aarav", "Diya", "Ishaan", "Kavya", "Rohan", "Meera", "Arjun", "Anaya", "Vihaan",
               "Saanvi", "Kabir", "Tara", "Dev", "Nisha", "Reyansh", "Pooja"]
LAST_NAMES = ["Sharma", "Iyer", "Patel", "Reddy", "Nair", "Gupta", "Menon", "Das", "Rao", "Shah",
              "Kapoor", "Joshi", "Bose", "Pillai", "Verma", "Mehta"]
PRODUCT_WORDS = ["Smart", "Classic", "Deluxe", "Ultra", "Eco", "Prime", "Compact", "Premium"]
PRODUCT_NOUNS = ["Kettle", "Headphones", "Backpack", "Yoga Mat", "Novel", "Lamp", "Puzzle", "Shirt",
                 "Blender", "Sneakers", "Serum", "Board Game"]
COMPANY_WORDS = ["Agarwal", "Sundaram", "Kumar", "Bhatt", "Chandra", "Lal", "Saxena", "Dutta"]
PLACE_SUFFIXES = ["pur", "abad", "nagar", " Hills", " Bay"]


# Fields whose shares must hold closely get balanced draws, each with its own slot.
BALANCED = {"city": 0, "login_null": 1, "login_fmt": 2, "category": 3, "rupee": 4, "date_fmt": 5,
            "status": 6, "payment": 7, "ship_null": 8}


def _drawer(seed: int, key):
    def d(field: str, modulus: int):
        if field in BALANCED:
            return spread(seed, field, key, modulus, BALANCED[field])
        return draw(seed, field, key, modulus)
    return d


def _pick(values: list[str], idx):
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))


def _id(prefix: str, width: int, n):
    return F.format_string(f"{prefix}%0{width}d", n)


def _rows(spark: SparkSession, n: int, num_partitions: int | None) -> DataFrame:
    return spark.range(0, n, 1, num_partitions)


def generate_customers(spark: SparkSession, n: int, seed: int = 42,
                       as_of: date = date(2025, 1, 2),
                       num_partitions: int | None = None) -> DataFrame:
    """n customers with the delivered layout; about half have no last login."""
    i = F.col("id") + 1
    d = _drawer(seed, i)
    asof = F.lit(as_of)
    login = F.date_sub(asof, d("login_age", 366).cast("int"))
    return _rows(spark, n, num_partitions).select(
        _id("CUST_", 4, i).alias("CustomerID"),
        _pick(FIRST_NAMES, d("first", len(FIRST_NAMES))).alias("FirstName"),
        _pick(LAST_NAMES, d("last", len(LAST_NAMES))).alias("LastName"),
        F.format_string("%s.%s%d@example.com",
                        F.lower(_pick(FIRST_NAMES, d("first", len(FIRST_NAMES)))),
                        F.lower(_pick(LAST_NAMES, d("last", len(LAST_NAMES)))), i).alias("Email"),
        F.format_string("+91 9%09d", d("phone", 10**9)).alias("PhoneNumber"),
        _pick(CITIES, d("city", len(CITIES))).alias("City"),
        F.date_format(F.date_sub(asof, d("signup_age", 3 * 365 + 1).cast("int")), "yyyy-MM-dd")
        .alias("SignupDate"),
        sometimes_null(messy_date(login, d("login_fmt", 2)), d("login_null", 2)).alias("LastLoginDate"),
    )


def _cents_text(cents):
    return F.format_string("%d.%02d", (cents / 100).cast("long"), F.pmod(cents, F.lit(100)))


def generate_products(spark: SparkSession, n: int, seed: int = 42,
                      num_partitions: int | None = None) -> DataFrame:
    """n products with the delivered layout; half the prices carry a rupee sign."""
    i = F.col("id") + 1
    d = _drawer(seed, i)
    cents = F.lit(9900) + d("price", 999900 - 9900 + 1)
    price = _cents_text(cents)
    supplier = F.when(d("sup_kind", 3) == 0, F.format_string(
        "%s, %s and Sons", _pick(COMPANY_WORDS, d("sup_a", 8)), _pick(COMPANY_WORDS, d("sup_b", 8)))
    ).otherwise(F.format_string("%s Traders", _pick(COMPANY_WORDS, d("sup_a", 8))))
    return _rows(spark, n, num_partitions).select(
        _id("PROD_", 4, i).alias("ProductID"),
        F.format_string("%s %s %s%d", _pick(PRODUCT_WORDS, d("adj", 8)),
                        _pick(PRODUCT_NOUNS, d("noun", len(PRODUCT_NOUNS))),
                        F.upper(F.substring(F.md5(i.cast("string")), 1, 1)),
                        d("model", 900) + 100).alias("ProductName"),
        _pick(CATEGORIES, d("category", len(CATEGORIES))).alias("Category"),
        F.when(d("rupee", 2) == 0, F.concat(F.lit("₹"), price)).otherwise(price).alias("Price"),
        d("stock", 501).cast("string").alias("StockQuantity"),
        supplier.alias("Supplier"),
    )


def generate_orders(spark: SparkSession, n: int, n_customers: int, n_products: int,
                    start: date = date(2024, 1, 1), end: date = date(2024, 12, 31),
                    seed: int = 42, num_partitions: int | None = None) -> DataFrame:
    """n orders whose customer and product ids point into the generated files."""
    i = F.col("id") + 1
    d = _drawer(seed, i)
    span = (end - start).days + 1
    odate = F.date_add(F.lit(start), d("date", span).cast("int"))
    qty = d("qty", 5) + 1
    cents = F.lit(9900) + d("unit", 999900 - 9900 + 1)
    city = F.format_string("%s%s", _pick(COMPANY_WORDS, d("city_a", 8)),
                           _pick(PLACE_SUFFIXES, d("city_b", len(PLACE_SUFFIXES))))
    return _rows(spark, n, num_partitions).select(
        _id("ORD_", 6, i).alias("OrderID"),
        _id("CUST_", 4, d("customer", n_customers) + 1).alias("CustomerID"),
        _id("PROD_", 4, d("product", n_products) + 1).alias("ProductID"),
        messy_date(odate, d("date_fmt", 2)).alias("OrderDate"),
        qty.cast("string").alias("Quantity"),
        _cents_text(cents).alias("UnitPrice"),
        _cents_text(cents * qty).alias("TotalAmount"),
        _pick(STATUSES, d("status", len(STATUSES))).alias("Status"),
        _pick(PAYMENT_METHODS + [None], d("payment", 6)).alias("PaymentMethod"),
        sometimes_null(city, d("ship_null", 3)).alias("ShippingCity"),
    )
