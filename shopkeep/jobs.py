"""One function per job, each taking ``(spark, root)``.

``root`` is a folder holding the store tables and feeds as ``<name>.parquet``. Each job
reads what it needs with the declared schemas, runs its plan and returns the result as a
DataFrame. Jobs that also write tables (a cleaned store, placed orders, ...) write them
under a fresh run folder inside the session's shared checkpoint folder and return their
report.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.exprs import request_lines
from shopkeep.operators import (
    customer_merge, daily, ingest, ledger, maintenance, partner_import, placement, quality, sketches, validation)
from shopkeep.plans import affinity, close, forecast, refresh, reports, summaries
from shopkeep.session import checkpoint_root, new_run_dir
from shopkeep.sources.durable import read_marker, write_marker, written
from shopkeep.sources.schema import SCHEMAS, STORE_TABLES
from shopkeep.sources.store import high_water_marks, table_paths, write_store, write_version
from shopkeep.sources.tables import customer_names, read_distinct, read_stream, read_table
from shopkeep.streaming import feeds


def _lines(spark, root, *cols):
    return read_distinct(spark, root, "shop_order_details", *cols)


def _orders(spark, root, *cols):
    return read_distinct(spark, root, "shop_orders", *cols)


def _products(spark, root):
    return read_table(spark, root, "shop_products")


# Reports --------------------------------------------------------------------------------

def order_lines_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per order line with its order, customer and product: the base fact table."""
    return reports.order_lines_wide(_lines(spark, root), _orders(spark, root),
                                    customer_names(spark, root), _products(spark, root))


def customer_order_history(spark: SparkSession, root: str, customer_id: int = 1) -> DataFrame:
    """Every product line that a customer bought, with names, order date and quantity."""
    return reports.customer_order_history(read_table(spark, root, "shop_orders"), customer_names(spark, root),
                                          read_table(spark, root, "shop_order_details"), _products(spark, root),
                                          customer_id=customer_id)


def best_selling_products(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` products with the most units sold (grouped by product id)."""
    return reports.best_selling_products(_lines(spark, root), _products(spark, root), k=k)


def top_customers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` customers with the largest summed order totals."""
    return reports.top_customers(_orders(spark, root), customer_names(spark, root), k=k)


def monthly_sales_pivot(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 6, 15)) -> DataFrame:
    """Per product name, order totals by month number relative to the month of ``as_of`` (month numbers only)."""
    return reports.monthly_sales_pivot(_lines(spark, root), _orders(spark, root), _products(spark, root),
                                       as_of=as_of)


def trailing_revenue_pivot(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 2, 15)) -> DataFrame:
    """Per product name, line revenue in the six calendar months ending with that of ``as_of``."""
    return reports.trailing_revenue_pivot(read_table(spark, root, "shop_order_details"),
                                          read_table(spark, root, "shop_orders"),
                                          _products(spark, root),
                                          as_of=as_of)


def nth_priciest_per_category(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Products holding the ``n``-th price rank in their category (ranks leave gaps)."""
    return reports.nth_priciest_per_category(_products(spark, root), n=n)


def customer_purchase_report(spark: SparkSession, root: str) -> DataFrame:
    """Units, line revenue and summed order totals per customer name and product name."""
    return reports.customer_purchase_report(_lines(spark, root), _orders(spark, root),
                                            customer_names(spark, root), _products(spark, root))


def customer_purchase_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The purchase report with customer subtotals and an overall total."""
    return reports.customer_purchase_rollup(_lines(spark, root), _orders(spark, root),
                                            customer_names(spark, root), _products(spark, root))


def order_amount_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each order beside the customer's previous order amount (next repeats previous)."""
    return reports.order_amount_comparison(_orders(spark, root), customer_names(spark, root))


def order_amount_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each order beside the customer's previous and next order amounts."""
    return reports.order_amount_comparison(_orders(spark, root), customer_names(spark, root), true_next=True)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's lifetime spend rounded to a whole number."""
    return reports.customer_spend(_orders(spark, root, "customer_id", "order_id", "order_date", "total_amount"),
                                  read_table(spark, root, "shop_customers"))


# Summaries ------------------------------------------------------------------------------

def store_revenue_total(spark: SparkSession, root: str) -> DataFrame:
    """One row of store totals: orders, lines and their summed amounts."""
    return summaries.store_revenue_total(_orders(spark, root), _lines(spark, root))


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, order revenue and line revenue per calendar month."""
    return summaries.sales_by_month(_orders(spark, root), _lines(spark, root))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, first and last order, spend, distinct products."""
    return summaries.customer_lifetime_summary(read_table(spark, root, "shop_customers"),
                                               _orders(spark, root), _lines(spark, root))


def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product, unsold ones included: units, revenue, orders, first and last sale."""
    return summaries.product_sales_summary(_products(spark, root), _lines(spark, root), _orders(spark, root))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue and units per category and calendar month."""
    return summaries.category_monthly_revenue(_products(spark, root), _lines(spark, root), _orders(spark, root))


def low_stock_alert(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock cannot cover the units pending requests ask for."""
    return summaries.low_stock_alert(_products(spark, root), read_table(spark, root, "order_requests"))


def order_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Time between consecutive orders of each customer."""
    return summaries.order_gap_days(_orders(spark, root))


def customer_spend_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every customer ranked by summed order totals, ties sharing a rank."""
    return summaries.customer_spend_rank(_orders(spark, root))


def product_price_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Gapped and dense price ranks of every product within its category."""
    return summaries.product_price_ranks(_products(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer as of July 2025."""
    return summaries.rfm_scores(read_table(spark, root, "shop_orders"), as_of=dt.datetime(2025, 7, 1))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per registration-month cohort, customers ordering in each later month."""
    return summaries.signup_cohort_retention(read_table(spark, root, "shop_customers"), _orders(spark, root))


# Data quality --------------------------------------------------------------------------

def _store_tables(spark, root, distinct: bool = False) -> dict[str, DataFrame]:
    reader = read_distinct if distinct else read_table
    return {t: reader(spark, root, t) for t in STORE_TABLES}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Every NULL in a required column of the four store tables."""
    return quality.check_not_null(_store_tables(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Key values that are NULL or held by several rows."""
    return quality.check_primary_key(_store_tables(spark, root))


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose exact email another customer id also holds."""
    return quality.check_unique_email(read_table(spark, root, "shop_customers"))


def check_phone_format(spark: SparkSession, root: str) -> DataFrame:
    """Phones that are not 10 to 15 ASCII digits."""
    return quality.check_phone_format(read_table(spark, root, "shop_customers"))


def check_email_format(spark: SparkSession, root: str) -> DataFrame:
    """Emails that do not match the store pattern over the whole string."""
    return quality.check_email_format(read_table(spark, root, "shop_customers"))


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Products with negative stock or price."""
    return quality.check_non_negative(_products(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose reference names no parent."""
    return quality.check_foreign_key(_store_tables(spark, root))


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared limits."""
    return quality.check_type_bounds(_store_tables(spark, root))


def check_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Negative order totals, line quantities and line subtotals."""
    return quality.check_order_amounts(read_table(spark, root, "shop_orders"),
                                       read_table(spark, root, "shop_order_details"))


def reconcile_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose subtotal differs from price x quantity, orders whose total differs from their lines."""
    return quality.reconcile_amounts(_products(spark, root), _orders(spark, root), _lines(spark, root))


def load_validated_store(spark: SparkSession, root: str) -> DataFrame:
    """Write a clean store (kept rows) plus quarantined rows with their failed rules to a
    new run folder; return the per-table counts."""
    checkpoint_root(spark)
    raw = _store_tables(spark, root)
    flagged = validation.flag_store(raw)
    out = new_run_dir(spark, "load_validated_store")
    kept = {t: flagged[t].where(F.size("rules") == 0).drop("rules") for t in STORE_TABLES}
    quarantined = {f"_quarantine/{t}": flagged[t].where(F.size("rules") > 0) for t in STORE_TABLES}
    write_store(spark, kept, out, extra=quarantined, high_water=high_water_marks(spark, root, raw))
    return validation.load_counts(raw, flagged)


# Ingestion and maintenance --------------------------------------------------------------

def assign_serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """New customer ids for the signups, in signup order after the highest id."""
    signups = read_table(spark, root, "customer_signups").select("signup_seq")
    return ingest.assign_serial_ids(signups, after=_last_id(spark, root, "shop_customers"))


def _last_id(spark: SparkSession, root: str, table: str) -> int:
    """The highest id ever issued for a store table, deleted rows included."""
    return high_water_marks(spark, root, {table: read_table(spark, root, table)})[table]


SIGNUP_TIME = dt.datetime(2025, 8, 1)


def ingest_customer_signups(spark: SparkSession, root: str, now: dt.datetime = SIGNUP_TIME,
                            feeds_root: str | None = None, out: str | None = None) -> DataFrame:
    """Insert valid signups, registered at ``now``: append them to the customers table of a new store
    version and return one outcome per signup. The signups come from ``feeds_root`` (by default beside
    the store) and the version goes to the new folder ``out``."""
    checkpoint_root(spark)
    tables = _store_tables(spark, root)
    outcomes, new_customers = ingest.ingest_signups(read_table(spark, feeds_root or root, "customer_signups"),
                                                    tables["shop_customers"], now,
                                                    after=_last_id(spark, root, "shop_customers"))
    out = out or new_run_dir(spark, "ingest_customer_signups")
    write_version(spark, out, base=root, appended={"shop_customers": new_customers})
    return outcomes


def dedupe_replayed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write orders and order lines without exact repeats; return the order lines."""
    out = new_run_dir(spark, "dedupe_replayed_rows")
    # Rows equal in every column collapse; rows sharing a key but differing elsewhere stay.
    write_version(spark, out, base=root, replaced={
        "shop_orders": read_table(spark, root, "shop_orders").distinct(),
        "shop_order_details": read_table(spark, root, "shop_order_details").distinct(),
    })
    return read_table(spark, out, "shop_order_details")


def deduct_sold_stock(spark: SparkSession, root: str) -> DataFrame:
    """Write products with stock reduced by units sold where no rule breaks; return the
    per-product report, violations included."""
    checkpoint_root(spark)
    products = _products(spark, root)
    report = maintenance.deduct_sold_stock(products, _lines(spark, root)).checkpoint()
    out = new_run_dir(spark, "deduct_sold_stock")
    updated = maintenance.apply_stock_report(products, report, F.col("violation").isNull())
    write_version(spark, out, base=root, replaced={"shop_products": updated})
    return report


def guarded_stock_decrement(spark: SparkSession, root: str) -> DataFrame:
    """Stock minus requested units per product, applied only where stock suffices."""
    return maintenance.guarded_stock_decrement(_products(spark, root), read_table(spark, root, "order_requests"))


def price_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines repriced at current price x quantity."""
    return maintenance.price_order_lines(_lines(spark, root), _products(spark, root))


def recompute_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders with totals recomputed from their lines."""
    return maintenance.recompute_order_totals(_orders(spark, root), _lines(spark, root))


def _removal_job(spark: SparkSession, root: str, job: str, entities: tuple[str, ...]) -> DataFrame:
    """Remove what the removal requests name (cascading), write the surviving store with
    its high-water marks, and return the removed (table_name, row_key) pairs."""
    checkpoint_root(spark)
    tables = _store_tables(spark, root)
    removed = maintenance.cascade_removals(tables, read_table(spark, root, "removal_requests"), entities).checkpoint()
    marks = high_water_marks(spark, root, tables)
    out = new_run_dir(spark, job)
    kept = maintenance.without_removed(tables, removed)
    touched = {"customer": ("shop_customers", "shop_orders", "shop_order_details"),
               "order": ("shop_orders", "shop_order_details"),
               "product": ("shop_products", "shop_order_details")}
    names = {t for e in entities for t in touched[e]}
    write_version(spark, out, base=root, replaced={t: kept[t] for t in names}, high_water=marks)
    return removed


def delete_customers_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Remove the requested customers with their orders and lines; return what was removed."""
    return _removal_job(spark, root, "delete_customers_cascade", ("customer",))


def delete_orders_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Remove the requested orders with their lines; return what was removed."""
    return _removal_job(spark, root, "delete_orders_cascade", ("order",))


def delete_products_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Remove the requested products with the lines naming them; return what was removed."""
    return _removal_job(spark, root, "delete_products_cascade", ("product",))


def apply_removal_requests(spark: SparkSession, root: str) -> DataFrame:
    """Carry out all removal requests with their cascades; return what was removed."""
    return _removal_job(spark, root, "apply_removal_requests", ("customer", "order", "product"))


def possible_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids sharing an email up to case and surrounding whitespace."""
    return summaries.possible_duplicate_customers(read_table(spark, root, "shop_customers"))


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merge the ids of one person (linked by their emails) into the smallest and move their
    orders to it in a new store version; return what became of every id."""
    out = new_run_dir(spark, "merge_duplicate_customers")
    customers, orders = read_table(spark, root, "shop_customers"), _orders(spark, root)
    merged = written(customer_merge.merged_ids(customers, f"{out}/work"), f"{out}/work", "merged")
    gone = merged.where(F.col("merged_id") != F.col("customer_id"))
    write_version(spark, f"{out}/store", base=root, replaced={
        "shop_customers": customers.join(gone, "customer_id", "left_anti"),
        "shop_orders": customer_merge.move_orders(orders, merged)})
    return customer_merge.merge_report(merged, orders)


def import_partner_sales(spark: SparkSession, root: str, partner: str | None = None,
                         refuse_all: bool = False) -> DataFrame:
    """Insert the products, orders and lines of another shop, read from the folder ``partner``
    (by default beside the store's tables), into a new store version, with refused rows beside
    it; return one row per partner order. With ``refuse_all``, one bad row leaves the store
    unchanged: only the refused rows are written."""
    out = new_run_dir(spark, "import_partner_sales")
    parts, orders, lines = (spark.read.parquet(f"{partner or root}/{t}.parquet") for t in ("part", "orders", "lineitem"))
    last_ids = high_water_marks(spark, root, _store_tables(spark, root))
    result = partner_import.import_partner_sales(
        parts, orders, lines, read_table(spark, root, "shop_customers"), last_ids, f"{out}/work", refuse_all)
    for table, rows in result.refused.items():
        rows.write.parquet(f"{out}/refused/{table}")
    if result.tables:
        write_version(spark, f"{out}/store", base=root, appended=result.tables)
    return result.report


def request_line_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per requested line: product and quantity paired by position."""
    return request_lines(read_table(spark, root, "order_requests"), "customer_id").select(
        "request_id", "line_no", "customer_id", "product_id", "quantity")


# Order placement ------------------------------------------------------------------------

PLACEMENT_TIME = dt.datetime(2025, 8, 1)


def _placement(spark: SparkSession, root: str, mode: str, state_dir: str | None = None,
               job: str = "placement", now: dt.datetime = PLACEMENT_TIME,
               feeds_root: str | None = None) -> tuple[placement.Placement, dict[str, DataFrame], str]:
    checkpoint_root(spark)
    tables = _store_tables(spark, root)
    run = state_dir or new_run_dir(spark, job)
    result = placement.place(
        read_table(spark, feeds_root or root, "order_requests"), tables["shop_customers"], tables["shop_products"],
        mode=mode, max_order_id=_last_id(spark, root, "shop_orders"),
        max_line_id=_last_id(spark, root, "shop_order_details"),
        now=now, state_dir=f"{run}/allocation")
    return result, tables, run


def _write_placed_store(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                        result: placement.Placement, out: str, mode: str) -> None:
    """A new store version: headers and priced lines appended to the base version's
    orders and lines, products rewritten with reduced stock. Partial placement also
    writes its notices beside it (all-or-nothing placement explains its rejections in
    the ``order_rejections`` job)."""
    side = {"_placement/notices": placement.partial_line_notices(result)} if mode == "partial" else {}
    write_version(
        spark, out, base=root,
        replaced={"shop_products": placement.stock_after(tables["shop_products"], result.used)},
        appended={"shop_orders": result.headers,
                  "shop_order_details": result.lines.select(*tables["shop_order_details"].columns)},
        extra=side,
    )


def _place_and_write(spark: SparkSession, root: str, mode: str, job: str, now: dt.datetime,
                     feeds_root: str | None, out: str | None) -> placement.Placement:
    result, tables, run = _placement(spark, root, mode, job=job, now=now, feeds_root=feeds_root)
    _write_placed_store(spark, root, tables, result, out or f"{run}/store", mode)
    return result


def place_orders_complete(spark: SparkSession, root: str, now: dt.datetime = PLACEMENT_TIME,
                          feeds_root: str | None = None, out: str | None = None) -> DataFrame:
    """Place every request whole or not at all, in request_id order; write the new store.

    The orders are dated ``now``. The requests come from ``feeds_root`` (by default beside the
    store) and the new store version goes to the new folder ``out`` (by default below the
    checkpoint folder), which is the ``root`` of the next day's run."""
    result = _place_and_write(spark, root, "complete", "place_orders_complete", now, feeds_root, out)
    return result.outcomes.select("request_id", "status", "order_id", "total_amount")


def place_orders_basic(spark: SparkSession, root: str, now: dt.datetime = PLACEMENT_TIME,
                       feeds_root: str | None = None, out: str | None = None) -> DataFrame:
    """As ``place_orders_complete``, reporting a shortage as a bare 'Insufficient Stock'."""
    result = _place_and_write(spark, root, "basic", "place_orders_basic", now, feeds_root, out)
    return result.outcomes.select(
        "request_id", "status", "order_id", "total_amount",
        F.when((F.col("status") == "rejected") & F.col("reason").isNull(), F.lit(placement.INSUFFICIENT)).alias("message"))


def place_orders_partial(spark: SparkSession, root: str, now: dt.datetime = PLACEMENT_TIME,
                         feeds_root: str | None = None, out: str | None = None) -> DataFrame:
    """Place requests line by line, skipping lines that do not fit; write the new store."""
    result = _place_and_write(spark, root, "partial", "place_orders_partial", now, feeds_root, out)
    return result.outcomes.select("request_id", "status", "order_id", "total_amount", "lines_filled", "lines_skipped")


def place_orders_day_by_day(spark: SparkSession, root: str, until: dt.date | None = None,
                            feeds_root: str | None = None, out: str | None = None) -> DataFrame:
    """Place the waiting requests day by day, with the removals carried out after each day, write the
    store after the last day and return one row per day.

    With ``until``, later days wait. The written store (in the new folder ``out``, by default below the
    checkpoint folder) remembers its last day: as the ``root`` of the next run, with the same feeds, it
    goes on with the day after, and the two runs' rows are those of a single run."""
    checkpoint_root(spark)
    folder = new_run_dir(spark, "place_orders_day_by_day")
    store, feeds_root = out or f"{folder}/store", feeds_root or root
    done = read_marker(spark, f"{root}/_last_day")
    after = dt.date.fromisoformat(done["day"]) if done else None
    requests = read_table(spark, feeds_root, "order_requests")
    days = daily.business_days(requests, after, until)
    dated = written(daily.dated_removals(read_table(spark, feeds_root, "removal_requests"), days, after), folder, "removals")
    gone_customers = written(daily.first_removal(dated, "customer", "customer_id"), folder, "customers")
    gone_products = written(daily.first_removal(dated, "product", "product_id"), folder, "products")

    tables = _store_tables(spark, root)
    marks = high_water_marks(spark, root, tables)
    waiting = requests.where(F.to_date("submitted_at").isin(days))
    queue = written(daily.in_day_order(waiting, gone_customers, gone_products), folder, "queue")
    result = placement.place(
        queue.drop("request_id").withColumnRenamed("place", "request_id"), tables["shop_customers"], tables["shop_products"],
        mode="complete", max_order_id=marks["shop_orders"], max_line_id=marks["shop_order_details"],
        now=dt.datetime(1, 1, 1), state_dir=f"{folder}/allocation")
    outcomes = written(result.outcomes.select(F.col("request_id").alias("place"), "order_id", "total_amount").join(
        queue.select("place", "day", "customer_id"), "place"), folder, "outcomes")

    placed = outcomes.where("order_id is not null")
    new_orders = placed.select("order_id", "customer_id", F.date_add("day", 1).cast("timestamp_ntz").alias("order_date"),
                               "total_amount", F.col("day").alias("since"))
    new_lines = result.lines.join(placed.select("order_id", F.col("day").alias("since")), "order_id").select(
        *tables["shop_order_details"].columns, "since")
    always = F.lit(daily.ALWAYS).alias("since")
    after_days = tables | {
        "shop_products": placement.stock_after(tables["shop_products"], result.used),
        "shop_orders": tables["shop_orders"].select("*", always).unionByName(new_orders),
        "shop_order_details": tables["shop_order_details"].select("*", always).unionByName(
            written(new_lines, folder, "lines"))}
    removed = written(daily.removed_rows(after_days, dated, gone_customers, gone_products, folder), folder, "removed")

    issued = high_water_marks(spark, None, {"shop_orders": new_orders, "shop_order_details": result.lines})
    last_day = days[-1] if days else after
    if last_day:
        write_marker(spark, f"{store}/_last_day", {"day": last_day.isoformat()})
    write_store(spark, {t: df.drop("since") for t, df in maintenance.without_removed(after_days, removed).items()}, store,
                high_water={name: max(mark, issued.get(name, 0)) for name, mark in marks.items()})
    return daily.daily_report(outcomes, removed, marks["shop_orders"])


def order_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Why each all-or-nothing rejected request was rejected, naming the first short line."""
    result, tables, _ = _placement(spark, root, "complete", job="order_rejections")
    return placement.order_rejections(result, tables["shop_products"])


def partial_line_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notices of partial placement: skipped lines and rejected requests."""
    result, _, _ = _placement(spark, root, "partial", job="partial_line_notices")
    return placement.partial_line_notices(result)


def stock_after_placement(spark: SparkSession, root: str) -> DataFrame:
    """Each product's stock before and after both placement routines."""
    complete, tables, _ = _placement(spark, root, "complete", job="stock_after_placement")
    partial, _, _ = _placement(spark, root, "partial", job="stock_after_placement")
    products = tables["shop_products"].select("product_id", "stock")
    after_c = placement.stock_after(products, complete.used).withColumnRenamed("stock", "stock_after_complete")
    after_p = placement.stock_after(products, partial.used).withColumnRenamed("stock", "stock_after_partial")
    return (
        products.withColumnRenamed("stock", "stock_before")
        .join(after_c, "product_id").join(after_p, "product_id")
        .select("product_id", "stock_before", "stock_after_complete", "stock_after_partial")
    )


def placed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The new order lines written by partial placement."""
    result, _, _ = _placement(spark, root, "partial", job="placed_order_lines")
    return result.lines.select("order_detail_id", "order_id", "product_id", "quantity", "subtotal")


def stockout_products(spark: SparkSession, root: str) -> DataFrame:
    """Per product, requests rejected and lines skipped for its shortage."""
    complete, tables, _ = _placement(spark, root, "complete", job="stockout_products")
    partial, _, _ = _placement(spark, root, "partial", job="stockout_products")
    rejected = placement.order_rejections(complete, tables["shop_products"]).where(F.col("reason") == "out_of_stock") \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("rejected_requests"))
    skipped = placement.partial_line_notices(partial).where(F.col("reason") == "out_of_stock") \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("skipped_lines"))
    return rejected.join(skipped, "product_id", "full").select(
        "product_id", F.coalesce("rejected_requests", F.lit(0)).alias("rejected_requests"),
        F.coalesce("skipped_lines", F.lit(0)).alias("skipped_lines"))


def stock_movement_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every change to each product's stock from placing the requests, deducting sold units and
    removing products, in order with the running balance."""
    result, tables, _ = _placement(spark, root, "complete", job="stock_movement_ledger")
    return ledger.stock_movements(tables["shop_products"], result, _lines(spark, root),
                                  read_table(spark, root, "removal_requests"))


def _input_state(spark: SparkSession, root: str, feeds_root: str) -> str:
    """A digest of the files that placement reads: their names, sizes and times."""
    states = []
    for table in ("order_requests", *STORE_TABLES):
        file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").cast("string")
        folder = feeds_root if table == "order_requests" else root
        files = spark.read.parquet(*table_paths(spark, folder, table)).select(file.alias("file")).distinct()
        states.append(str(files.agg(F.count("*"), F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()))
    return "|".join([root, feeds_root, *states])


def place_orders_resume(spark: SparkSession, root: str, run_id: str | None = None,
                        now: dt.datetime = PLACEMENT_TIME, feeds_root: str | None = None) -> DataFrame:
    """All-or-nothing placement that survives being stopped. Orders are dated ``now``, and the requests
    come from ``feeds_root`` (by default beside the store).

    The run folder is named by ``run_id`` (by default, derived from the input files' names,
    sizes and times, so changed input is a new run). A
    restarted run finds the rounds already decided, the outcome table and the store
    version, and redoes only what has no completion marker. A finished run returns its
    recorded outcomes without placing anything again.
    """
    checkpoint_root(spark)
    key = run_id or hashlib.sha1(f"{_input_state(spark, root, feeds_root or root)}|{now.isoformat()}".encode()).hexdigest()[:16]
    run = f"{checkpoint_root(spark)}/shopkeep/place_orders_resume/{key}"
    finished = read_marker(spark, f"{run}/_finished")
    if finished is None:
        result, tables, _ = _placement(spark, root, "complete", state_dir=run, now=now, feeds_root=feeds_root)
        if read_marker(spark, f"{run}/outcomes_done") is None:
            result.outcomes.select("request_id", "status", "order_id", "total_amount") \
                .write.mode("overwrite").parquet(f"{run}/outcomes")
            write_marker(spark, f"{run}/outcomes_done", {})
        if read_marker(spark, f"{run}/store/_manifest") is None:
            write_version(
                spark, f"{run}/store", base=root, overwrite=True,
                replaced={"shop_products": placement.stock_after(tables["shop_products"], result.used)},
                appended={"shop_orders": result.headers,
                          "shop_order_details": result.lines.select(*tables["shop_order_details"].columns)})
        write_marker(spark, f"{run}/_finished", {"run_id": key})
    return spark.read.parquet(f"{run}/outcomes")


# Streams --------------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, job: str, run_id: str | None) -> str:
    """The folder of a stream's progress and results. A stream started again with the same
    ``run_id`` goes on where it stopped; without one it starts afresh."""
    return f"{checkpoint_root(spark)}/shopkeep/{job}/{run_id}" if run_id else new_run_dir(spark, job)


def daily_revenue_stream(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Running daily order counts and revenue over the order feed as a stream."""
    out = _stream_dir(spark, "daily_revenue_stream", run_id)
    feeds.run_running_aggregate(feeds.daily_revenue(read_stream(spark, root, "shop_orders")), out)
    return spark.read.parquet(f"{out}/result")


def units_by_product_stream(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Running line counts and units per product over the line feed as a stream."""
    out = _stream_dir(spark, "units_by_product_stream", run_id)
    feeds.run_changed_groups(feeds.units_by_product(read_stream(spark, root, "shop_order_details")), out)
    return feeds.latest_groups(spark, out, "product_id")


def order_dedupe_stream(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The order feed passed through as a stream without repeated deliveries."""
    out = _stream_dir(spark, "order_dedupe_stream", run_id)
    feeds.run_order_dedupe(read_stream(spark, root, "shop_orders"), out)
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{out}/result")


def late_order_window_stream(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Hourly order revenue on a stream, dropping orders more than a day late. Orders dated
    after the job's time are set aside and do not make others late."""
    out = _stream_dir(spark, "late_order_window_stream", run_id)
    feeds.run_hourly_revenue(read_stream(spark, root, "shop_orders"), out, PLACEMENT_TIME)
    return spark.read.parquet(f"{out}/result")


def signup_ingest_stream(spark: SparkSession, root: str, run_id: str | None = None, now: dt.datetime = SIGNUP_TIME,
                         feeds_root: str | None = None) -> DataFrame:
    """Signups inserted as they arrive in ``feeds_root`` (by default beside the store), registered at
    ``now``, with the batch job's rules and ids."""
    checkpoint_root(spark)
    out = _stream_dir(spark, "signup_ingest_stream", run_id)
    feeds.run_signup_ingest(read_stream(spark, feeds_root or root, "customer_signups"), read_table(spark, root, "shop_customers"),
                            out, now, after=_last_id(spark, root, "shop_customers"))
    return feeds.signup_outcomes(spark, out)


def placement_stream(spark: SparkSession, root: str, run_id: str | None = None, now: dt.datetime = PLACEMENT_TIME,
                     feeds_root: str | None = None) -> DataFrame:
    """Requests placed all-or-nothing as they arrive in ``feeds_root`` (by default beside the store), dated
    ``now``, stock carried between batches."""
    checkpoint_root(spark)
    out = _stream_dir(spark, "placement_stream", run_id)
    tables = _store_tables(spark, root)
    feeds.run_placement(read_stream(spark, feeds_root or root, "order_requests"), tables["shop_customers"], tables["shop_products"],
                        _last_id(spark, root, "shop_orders"),
                        _last_id(spark, root, "shop_order_details"), out, now)
    return feeds.placement_outcomes(spark, out)


def placement_stream_any_order(spark: SparkSession, root: str, feed: str | None = None,
                               run_id: str | None = None) -> DataFrame:
    """Requests placed as they arrive, file by file, from the folder ``feed`` (by default beside the
    store), where later files may bring smaller request ids; earlier outcomes are corrected, so
    the last ones equal placing all requests at once."""
    checkpoint_root(spark)
    out = _stream_dir(spark, "placement_stream_any_order", run_id)
    feeds.run_placement_any_order(
        read_stream(spark, feed or root, "order_requests", max_files=1), read_table(spark, root, "shop_customers"),
        _products(spark, root), _last_id(spark, root, "shop_orders"), _last_id(spark, root, "shop_order_details"),
        out, PLACEMENT_TIME)
    return feeds.current_rows(spark, out, "outcomes").select("request_id", "status", "order_id", "total_amount")


def refresh_sales_reports(spark: SparkSession, root: str, now: dt.datetime = PLACEMENT_TIME) -> DataFrame:
    """Keep the sales reports of a clean store up to date while removals are carried out and the waiting
    requests are placed, from the changed rows alone; return the refreshed purchase report.

    Every store version is written with the summaries that its reports and the next refresh need
    (``_summaries``), the last one with the reports themselves (``_reports``)."""
    checkpoint_root(spark)
    folder = new_run_dir(spark, "refresh_sales_reports")

    def with_summaries(store: str, summaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {name: written(df, f"{store}/_summaries", name) for name, df in summaries.items()}

    raw = _store_tables(spark, root)
    flagged = validation.flag_store(raw)
    clean = write_store(spark, {t: df.where(F.size("rules") == 0).drop("rules") for t, df in flagged.items()},
                        f"{folder}/clean", high_water=high_water_marks(spark, root, raw))
    tables = _store_tables(spark, clean)
    summaries = with_summaries(clean, refresh.summarised(tables["shop_order_details"], tables["shop_orders"], tables))

    removed = written(maintenance.cascade_removals(tables, read_table(spark, root, "removal_requests")), folder, "removed")
    left = write_version(spark, f"{folder}/left", base=clean, replaced=maintenance.without_removed(tables, removed))
    gone = refresh.changed_rows(tables, removed)
    taken_off = refresh.summarised(gone["shop_order_details"], gone["shop_orders"], tables, sign=-1)
    summaries = with_summaries(left, refresh.refreshed(summaries, taken_off))

    place_orders_complete(spark, left, now=now, feeds_root=root, out=f"{folder}/placed")
    after = _store_tables(spark, f"{folder}/placed")
    # Placement appends, so the new rows are those behind the highest ids of the version before.
    marks = high_water_marks(spark, left, {t: tables[t] for t in ("shop_orders", "shop_order_details")})
    new_orders = after["shop_orders"].where(F.col("order_id") > marks["shop_orders"])
    new_lines = after["shop_order_details"].where(F.col("order_detail_id") > marks["shop_order_details"])
    put_on = refresh.summarised(new_lines, new_orders, after | {"shop_orders": new_orders})
    summaries = with_summaries(f"{folder}/placed", refresh.refreshed(summaries, put_on))
    return {name: written(report(summaries), f"{folder}/placed/_reports", name)
            for name, report in refresh.REPORTS.items()}["customer_purchase_report"]


# Approximate dashboards and planning ----------------------------------------------------

def approx_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog)."""
    return sketches.approx_buyers_per_product(read_table(spark, root, "shop_order_details"),
                                              read_table(spark, root, "shop_orders"))


def approx_daily_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering customers per day (HyperLogLog)."""
    return sketches.approx_daily_active_buyers(read_table(spark, root, "shop_orders"))


def buyers_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated different customers in every span of months, from stored daily summaries alone."""
    days = written(sketches.daily_buyers(read_table(spark, root, "shop_orders")), new_run_dir(spark, "buyers_by_day"), "days")
    return sketches.buyers_in_any_period(days)


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of distinct orders' totals."""
    return sketches.approx_order_amount_quantiles(read_table(spark, root, "shop_orders"))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least one percent of order lines, with their counts."""
    checkpoint_root(spark)
    return sketches.heavy_hitter_products(read_table(spark, root, "shop_order_details"))


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's units per product and units to reorder."""
    return forecast.product_demand_forecast(_products(spark, root), read_table(spark, root, "shop_order_details"),
                                            read_table(spark, root, "shop_orders"),
                                            month=dt.date(2025, 7, 1))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of products is bought together, compared with chance."""
    return affinity.product_affinity(read_table(spark, root, "shop_order_details"), _products(spark, root))


def end_of_day_close(spark: SparkSession, root: str, now: dt.datetime = PLACEMENT_TIME,
                     feeds_root: str | None = None, out: str | None = None) -> DataFrame:
    """Nightly close at ``now`` of the store at ``root``, with the day's requests and removals from
    ``feeds_root`` (by default beside the store). The new version is ``store`` in the new folder ``out``; see
    ``shopkeep.plans.close``."""
    checkpoint_root(spark)
    return close.close_day(spark, root, out or new_run_dir(spark, "end_of_day_close"), now, feeds_root)
