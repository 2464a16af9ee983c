"""Runnable jobs: each takes a session and the folder of delivered tables.

The folder holds ``bronze_customers``, ``bronze_products``, ``bronze_orders``
(every field as delivered text, plus the delivering ``batch_id``) and
``landed_files`` (the listing of the Bronze object store), one Parquet table
each.  Jobs that write return what they wrote, read back.  They keep it under
``root``, where later runs find and update it; without one, each run has a fresh folder
under the session's shared checkpoint folder (see ``job_root``).  All other jobs are lazy DataFrames over the tables.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.synth import draw, messy_date, messy_price
from starloom.operators.quality import quality_report as checks_report
from starloom.operators.quality import checked_columns, quality_report_by, row_count_report
from starloom.operators.rows import complete_orders as ops_complete_orders
from starloom.plans import audits, customers, history, ingest, marts, reports, staging, versions
from starloom.plans.pipeline import (
    Layout,
    backfill_silver,
    batch_ids,
    clean_batch,
    in_parallel,
    load_raw,
    pinned_now,
    publish_star_schema,
    quarantine_and_clean,
    read_raw,
    read_silver,
    run_all_batches,
    run_pipeline,
)
from starloom.plans.silver import clean
from starloom.schemas import ENTITIES, NATURAL_KEY, SILVER_SCHEMAS
from starloom.sources import listing as lst
from starloom.sources import synth
from starloom.sources.catalog import materialize_table, materialize_view
from starloom.sources.csv import batch_scan, header_matches, land_batches
from starloom.sources.current_store import read_current, upsert_into
from starloom.sources.tables import job_root, read_all_bronze, read_bronze, read_listing

SEED = 42
REPLAY_BATCH = "2024-06-15_06-30"


# ---------------------------------------------------------------- shared inputs

def latest_order_batch(spark: SparkSession, tables_dir: str) -> str:
    """The greatest batch id among delivered orders, in text order."""
    return read_bronze(spark, tables_dir, "orders").agg(F.max("batch_id")).first()[0]


def silver_all(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Every batch cleaned, each row keeping the id of its delivering batch."""
    return clean(read_bronze(spark, tables_dir, entity), entity, None, pinned_now())


def order_history(spark: SparkSession, tables_dir: str, last: str | None = None) -> DataFrame:
    """The latest delivered version of every order, computed in the plan.

    With ``last``, only the columns up to that one are merged: later columns only decide
    between versions that are equal in all of these.
    """
    orders = silver_all(spark, tables_dir, "orders")
    if last is not None:
        orders = orders.select(*orders.columns[:orders.columns.index(last) + 1], "batch_id")
    return history.merge_order_history(orders)


def customer_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered row of every customer, computed in the plan."""
    return history.merge_customer_current(silver_all(spark, tables_dir, "customers"))


def product_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered row of every product, computed in the plan."""
    return history.merge_product_current(silver_all(spark, tables_dir, "products"))


def staged_batch(spark: SparkSession, tables_dir: str, batch_id: str, now) -> dict[str, DataFrame]:
    """Staging rows of one batch, cleaned and bound to the Raw layout in memory."""
    out = {}
    for e in ENTITIES:
        raw = staging.to_raw(clean(read_bronze(spark, tables_dir, e), e, batch_id, now), e)
        out[e] = staging.STAGING_MODELS[e](raw)
    return out


def star_schema_latest(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Dimensions and fact of the latest batch, built in memory from its staging rows."""
    now = pinned_now()
    return marts.star_schema(staged_batch(spark, tables_dir, latest_order_batch(spark, tables_dir), now), now)


def _layout(spark: SparkSession, name: str, root: str | None = None) -> Layout:
    return Layout(root.rstrip("/") if root else job_root(spark, name))


# ---------------------------------------------------------------- reports

def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and order value per order date, over the merged order history."""
    return reports.daily_revenue(order_history(spark, tables_dir, "total_amount"))


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and value per month and product category as delivered."""
    return reports.monthly_revenue_by_category(order_history(spark, tables_dir, "total_amount"),
                                               product_current(spark, tables_dir))


def revenue_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, value and share of value per payment method text."""
    return reports.revenue_by_payment_method(order_history(spark, tables_dir, "payment_method"))


def revenue_by_shipping_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and value per shipping city text as delivered."""
    return reports.revenue_by_shipping_city(order_history(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the greatest order value, ties by id."""
    return reports.top_customers_by_revenue(order_history(spark, tables_dir, "total_amount"))


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most units ordered, with their current name."""
    return reports.top_products_by_quantity(order_history(spark, tables_dir, "quantity"),
                                            product_current(spark, tables_dir))


def status_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and value per month and normalised status."""
    return reports.status_mix_by_month(order_history(spark, tables_dir, "status"))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, value, first and last order dates."""
    return reports.customer_order_summary(order_history(spark, tables_dir, "total_amount"))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first-order month, with their activity in each later month."""
    return reports.customer_cohorts(order_history(spark, tables_dir, "total_amount"))


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers counted by signup month."""
    return reports.new_customers_by_month(customer_current(spark, tables_dir))


def monthly_revenue_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's orders and value as known after every batch, to explain changed figures."""
    orders = silver_all(spark, tables_dir, "orders")
    return history.monthly_revenue_restated(orders, batch_ids(orders))


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of current accounts that share an email address or phone number."""
    job_root(spark, "linked-customers")
    return customers.linked_customers(customer_current(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, frequency and value of their orders."""
    job_root(spark, "rfm-scores")
    return customers.customer_rfm_scores(order_history(spark, tables_dir, "total_amount"))


def cross_sell_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the five others that most of its customers also ordered."""
    job_root(spark, "cross-sell")
    return customers.cross_sell_products(order_history(spark, tables_dir, "product_id"))


# ---------------------------------------------------------------- audits

def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed, kept by cleaning and dropped, per entity and batch."""
    return audits.batch_reconciliation(read_all_bronze(spark, tables_dir))


def null_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL required keys per entity, batch and column, before cleaning drops them."""
    return audits.null_key_report(read_all_bronze(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per entity and delivered batch."""
    return audits.duplicate_rows(read_all_bronze(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys repeated within one batch of cleaned data, per entity."""
    return audits.duplicate_keys({e: silver_all(spark, tables_dir, e) for e in ENTITIES})


def status_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order status texts with the normalised status and row counts."""
    return audits.status_spellings(read_bronze(spark, tables_dir, "orders"))


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product category texts with the category they would merge into."""
    return audits.category_spellings(read_bronze(spark, tables_dir, "products"))


def payment_method_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payment method texts with the method they would merge into and their rows."""
    return audits.payment_method_spellings(read_bronze(spark, tables_dir, "orders"))


def unparsed_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-date texts that neither accepted format reads, with counts."""
    return audits.unparsed_order_dates(read_bronze(spark, tables_dir, "orders"))


def unparsed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price texts unreadable after removing rupee signs and commas, with counts."""
    return audits.unparsed_prices(read_bronze(spark, tables_dir, "products"))


def strict_scan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per orders batch: rows a typed strict scan would reject, and a verdict."""
    return audits.strict_scan_report(read_bronze(spark, tables_dir, "orders"))


def total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders whose total is missing or differs from quantity x unit price."""
    return audits.total_mismatches(silver_all(spark, tables_dir, "orders"))


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders whose customer or product is absent from the same batch."""
    return audits.orphan_orders(*(silver_all(spark, tables_dir, e)
                                  for e in ("orders", "customers", "products")))


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders first delivered in a batch after the one covering their order date."""
    return audits.late_orders(silver_all(spark, tables_dir, "orders"))


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes of each order between the batches that delivered it."""
    return audits.order_status_transitions(silver_all(spark, tables_dir, "orders"))


def customer_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email and city changes of each customer between consecutive snapshots."""
    return audits.customer_attribute_changes(silver_all(spark, tables_dir, "customers"))


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes of each product between the batches that priced it."""
    return audits.product_price_changes(silver_all(spark, tables_dir, "products"))


def conflicting_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers delivered more than once in a batch with differing values."""
    return audits.conflicting_customer_rows(silver_all(spark, tables_dir, "customers"))


def shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised emails held by more than one current customer, with their ids."""
    return audits.shared_emails(customer_current(spark, tables_dir))


def login_before_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers whose last login precedes their signup."""
    return audits.login_before_signup(customer_current(spark, tables_dir))


def _quarantine(spark: SparkSession, tables_dir: str, entity: str, root: str | None = None) -> DataFrame:
    layout = _layout(spark, f"quarantine-{entity}", root)
    return quarantine_and_clean(spark, read_bronze(spark, tables_dir, entity), entity, layout)


def quarantine_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Writes and returns every orders row cleaning drops or cannot parse, with reasons."""
    return _quarantine(spark, tables_dir, "orders", root)


def quarantine_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Writes and returns customers rows without an id or with unreadable dates."""
    return _quarantine(spark, tables_dir, "customers", root)


def quarantine_products(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Writes and returns products rows without an id or with unreadable price or stock."""
    return _quarantine(spark, tables_dir, "products", root)


# ---------------------------------------------------------------- listing

def batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed object with its entity, batch id and whether it is batch data."""
    return lst.batch_files(read_listing(spark, tables_dir))


def batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per batch and entity, and whether all three entities arrived."""
    return lst.batch_manifest(read_listing(spark, tables_dir))


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and entity: data files and upload times against the batch time."""
    return lst.landing_delays(read_listing(spark, tables_dir))


def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch to process: the greatest batch id among order folders."""
    return lst.latest_batch(read_listing(spark, tables_dir))


def land_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every delivered batch as header CSV and reports rows per entity and batch."""
    root = job_root(spark, "landing")
    parts = []
    for e in ENTITIES:
        back = land_batches(spark, read_bronze(spark, tables_dir, e), root, e)
        parts.append(back.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(e).alias("entity"), "batch_id", "n_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- Silver

def _silver_latest(spark: SparkSession, tables_dir: str, entity: str, root: str | None = None) -> DataFrame:
    layout = _layout(spark, f"silver-{entity}", root)
    bid = latest_order_batch(spark, tables_dir)
    clean_batch(spark, read_bronze(spark, tables_dir, entity), entity, layout, bid)
    return read_silver(spark, layout, entity, bid)


def silver_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cleans the latest orders batch into its Silver partition and returns it."""
    return _silver_latest(spark, tables_dir, "orders", root)


def silver_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cleans the latest batch's customers into their Silver partition and returns them."""
    return _silver_latest(spark, tables_dir, "customers", root)


def silver_products(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cleans the latest batch's products into their Silver partition and returns them."""
    return _silver_latest(spark, tables_dir, "products", root)


def replay_silver_orders(spark: SparkSession, tables_dir: str, batch_id: str = REPLAY_BATCH,
                         root: str | None = None) -> DataFrame:
    """Re-cleans one named orders batch, replacing only its Silver partition."""
    layout = _layout(spark, "replay-silver-orders", root)
    clean_batch(spark, read_bronze(spark, tables_dir, "orders"), "orders", layout, batch_id)
    return read_silver(spark, layout, "orders", batch_id)


def _backfill(spark: SparkSession, tables_dir: str, entity: str, root: str | None = None) -> DataFrame:
    layout = _layout(spark, f"backfill-{entity}", root)
    return backfill_silver(spark, read_bronze(spark, tables_dir, entity), entity, layout)


def backfill_silver_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cleans every orders batch into Silver, resuming where a stopped run left off."""
    return _backfill(spark, tables_dir, "orders", root)


def backfill_silver_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cleans every customers batch into Silver, resuming where a stopped run left off."""
    return _backfill(spark, tables_dir, "customers", root)


def backfill_silver_products(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cleans every products batch into Silver, resuming where a stopped run left off."""
    return _backfill(spark, tables_dir, "products", root)


def strict_ingest(spark: SparkSession, tables_dir: str, root: str | None = None, landed: bool = False) -> DataFrame:
    """Cleans every delivery without a corrupt record into Silver and refuses the others whole.

    With ``landed``, the folder holds landed CSV files, whose headers must be as declared too.
    """
    layout = _layout(spark, "strict-ingest", root)

    def one(entity: str) -> DataFrame:
        if not landed:
            return ingest.ingest(spark, read_bronze(spark, tables_dir, entity), entity, layout)
        bronze = batch_scan(spark, tables_dir, entity)
        wrong = [b for b in batch_ids(bronze) if not header_matches(spark, tables_dir, entity, b)]
        return ingest.ingest(spark, bronze, entity, layout, wrong)

    return reduce(DataFrame.unionByName, in_parallel(*[lambda e=e: one(e) for e in ENTITIES]))


# ---------------------------------------------------------------- Raw and staging

def _raw_loaded(spark: SparkSession, tables_dir: str, entities: list[str], name: str,
                root: str | None = None) -> Layout:
    layout = _layout(spark, name, root)
    if root is None:  # a table of this run alone
        layout = replace(layout, raw_ns=f"raw_{name.replace('-', '_')}")

    def one(e):
        backfill_silver(spark, read_bronze(spark, tables_dir, e), e, layout)
        load_raw(spark, layout, e)

    in_parallel(*[lambda e=e: one(e) for e in entities])
    return layout


def load_raw_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Backfills and loads every orders batch into the Raw table by column name."""
    layout = _raw_loaded(spark, tables_dir, ["orders"], "load-orders", root)
    return read_raw(spark, layout, "orders")


def load_raw_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Backfills and loads every customers batch into the Raw table by column name."""
    layout = _raw_loaded(spark, tables_dir, ["customers"], "load-customers", root)
    return read_raw(spark, layout, "customers")


def load_raw_products(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Backfills and loads every products batch into the Raw table by column name."""
    layout = _raw_loaded(spark, tables_dir, ["products"], "load-products", root)
    return read_raw(spark, layout, "products")


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row count per Raw table after loading every batch."""
    layout = _raw_loaded(spark, tables_dir, list(ENTITIES), "raw-counts")
    return row_count_report({e: read_raw(spark, layout, e) for e in ENTITIES})


def _stg(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    layout = _raw_loaded(spark, tables_dir, [entity], f"stg-{entity}")
    return materialize_view(staging.STAGING_MODELS[entity](read_raw(spark, layout, entity)),
                            f"stg_{entity}_all")


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised Raw customers of every batch, published as a view."""
    return _stg(spark, tables_dir, "customers")


def stg_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised Raw products of every batch, published as a view."""
    return _stg(spark, tables_dir, "products")


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised Raw orders of every batch, published as a view."""
    return _stg(spark, tables_dir, "orders")


# ---------------------------------------------------------------- Gold

def _gold(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    layout = _layout(spark, f"gold-{name}")
    return materialize_table(df, f"{layout.marts_ns}.{name}", layout.gold_location(name))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the customer dimension of the latest batch."""
    return _gold(spark, "dim_customers", star_schema_latest(spark, tables_dir)["dim_customers"])


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the product dimension of the latest batch."""
    return _gold(spark, "dim_products", star_schema_latest(spark, tables_dir)["dim_products"])


def _published_latest(spark: SparkSession, tables_dir: str, name: str) -> dict[str, DataFrame]:
    now = pinned_now()
    stg = staged_batch(spark, tables_dir, latest_order_batch(spark, tables_dir), now)
    return publish_star_schema(stg, _layout(spark, name), now)


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact of the latest batch; its dimensions are derived in the same plan."""
    return _gold(spark, "fact_orders", star_schema_latest(spark, tables_dir)["fact_orders"])


def complete_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest order fact limited to rows with a shipping city and a payment method."""
    return ops_complete_orders(star_schema_latest(spark, tables_dir)["fact_orders"])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 checks on the star schema of the latest batch, run on the stored tables."""
    return checks_report(_published_latest(spark, tables_dir, "gold-checks"))


def batch_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 checks for every complete batch, evaluated together in one pass."""
    now = pinned_now()
    stg = {e: staging.STAGING_MODELS[e](staging.to_raw(silver_all(spark, tables_dir, e), e))
           for e in ENTITIES}
    complete = (lst.batch_manifest(read_listing(spark, tables_dir)).where(F.col("complete"))
                .select("batch_id").distinct())
    # What the checks read is staged once as Parquet, so that none of them parses the deliveries again.
    root = job_root(spark, "quality-trend")
    star = {}
    for name, df in marts.star_schema_by_batch(stg, now).items():
        df = df.select("batch_id", *checked_columns(name))
        df.write.parquet(f"{root}/{name}", mode="overwrite", compression="zstd")
        star[name] = spark.read.schema(df.schema).parquet(f"{root}/{name}")
    return quality_report_by(star, "batch_id", complete)


def _upsert_current(spark: SparkSession, tables_dir: str, entity: str, root: str | None = None) -> DataFrame:
    path = f"{_layout(spark, f'current-{entity}', root).root}/current/{entity}"
    upsert_into(spark, silver_all(spark, tables_dir, entity), path, NATURAL_KEY[entity])
    return read_current(spark, path, SILVER_SCHEMAS[entity])


def merge_order_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upserts every orders batch into the stored order history and returns it."""
    return _upsert_current(spark, tables_dir, "orders", root)


def merge_customer_current(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upserts every customers snapshot into the stored current table and returns it."""
    return _upsert_current(spark, tables_dir, "customers", root)


def merge_product_current(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upserts every products snapshot into the stored current table and returns it."""
    return _upsert_current(spark, tables_dir, "products", root)


def fact_orders_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns an order fact over the history and current dimensions."""
    f = marts.fact_orders_history(order_history(spark, tables_dir),
                                  customer_current(spark, tables_dir),
                                  product_current(spark, tables_dir), silver_all(spark, tables_dir, "orders"))
    return _gold(spark, "fact_orders_history", f)


def dim_customers_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns every version of each customer with the batches between which it held."""
    return _gold(spark, "dim_customers_history", versions.dim_customers_history(silver_all(spark, tables_dir, "customers")))


def dim_products_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns every version of each product with the batches between which it held."""
    return _gold(spark, "dim_products_history", versions.dim_products_history(silver_all(spark, tables_dir, "products")))


def fact_orders_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns an order fact linked to the versions valid at each order's first delivery."""
    dims = in_parallel(lambda: dim_customers_history(spark, tables_dir), lambda: dim_products_history(spark, tables_dir))
    return _gold(spark, "fact_orders_point_in_time",
                 versions.fact_orders_point_in_time(silver_all(spark, tables_dir, "orders"), *dims))


def run_batch(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
              root: str | None = None, landed: bool = False, strict: bool = False) -> DataFrame:
    """Takes one batch (default: the latest) from Bronze to Gold and returns its checks.

    With ``landed``, the folder holds landed CSV files instead of tables.  With ``strict``,
    a batch that holds malformed numbers, or files with another header than declared, is
    refused before anything is written.
    """
    if landed:
        bronze, listing = {e: batch_scan(spark, tables_dir, e) for e in ENTITIES}, lst.list_files(spark, tables_dir)
        if strict:
            batch_id = batch_id or lst.latest_batch_id(listing)
            lst.require_complete(lst.batch_manifest(listing), batch_id)
            wrong = [e for e in ENTITIES if not header_matches(spark, tables_dir, e, batch_id)]
            if wrong:
                raise audits.MalformedBatchError(f"batch {batch_id}: unexpected header in {wrong}")
    else:
        bronze, listing = read_all_bronze(spark, tables_dir), read_listing(spark, tables_dir)
    return run_pipeline(spark, bronze, listing, _layout(spark, "run-batch", root), batch_id, strict=strict)


def replay_batch(spark: SparkSession, tables_dir: str, batch_id: str = REPLAY_BATCH,
                 root: str | None = None, landed: bool = False, strict: bool = False) -> DataFrame:
    """Reprocesses one named batch end to end and returns its quality report."""
    return run_batch(spark, tables_dir, batch_id, root, landed, strict)


def run_landed_batches(spark: SparkSession, tables_dir: str, root: str | None = None,
                       replay: str = REPLAY_BATCH) -> DataFrame:
    """Lands every batch as CSV, runs each complete one from there and reports what each layer holds.

    All runs share one store, in batch order; then the batch ``replay`` is run again.  Batches that
    have landed already stay as they are, so a second run on the same ``root`` continues the first.
    """
    layout = _layout(spark, "landed-batches", root)
    if root is None:  # tables of this run alone
        layout = replace(layout, raw_ns="raw_landed", marts_ns="marts_landed")
    landing = f"{layout.root}/landing"
    in_parallel(*[lambda e=e: land_batches(spark, read_bronze(spark, tables_dir, e), landing, e, skip_landed=True)
                  for e in ENTITIES])
    bronze = {e: batch_scan(spark, landing, e, multi_line=True) for e in ENTITIES}
    return run_all_batches(spark, bronze, lst.list_files(spark, landing), layout, replay)


# ---------------------------------------------------------------- generated data

def _distinct_ids(spark: SparkSession, tables_dir: str, entity: str, col: str) -> int:
    return read_bronze(spark, tables_dir, entity).agg(F.count_distinct(col)).first()[0]


def generate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generates as many customers as the deliveries hold, with messy login dates."""
    n = _distinct_ids(spark, tables_dir, "customers", "CustomerID")
    return synth.generate_customers(spark, n, SEED, date(2025, 1, 2))


def generate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generates as many products as the deliveries hold, with rupee-marked prices."""
    n = _distinct_ids(spark, tables_dir, "products", "ProductID")
    return synth.generate_products(spark, n, SEED)


def generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generates as many orders as the deliveries hold, keyed to generated ids."""
    n = _distinct_ids(spark, tables_dir, "orders", "OrderID")
    nc = _distinct_ids(spark, tables_dir, "customers", "CustomerID")
    np_ = _distinct_ids(spark, tables_dir, "products", "ProductID")
    return synth.generate_orders(spark, n, nc, np_, date(2024, 1, 1), date(2024, 12, 31), SEED)


def render_messy_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each history order date as mixed delivered date text."""
    h = order_history(spark, tables_dir)
    return h.select("order_id", "order_date",
                    messy_date("order_date", draw(SEED, "order_date_format", F.col("order_id"), 2))
                    .alias("OrderDate"))


def render_price_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each current product price as rupee-marked delivered text."""
    p = product_current(spark, tables_dir)
    return p.select("product_id", "price",
                    messy_price("price", draw(SEED, "price_rupee", F.col("product_id"), 2))
                    .alias("price_text"))
