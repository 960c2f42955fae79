"""Runnable ingest jobs: feed import, catalogue load, priorities, dimension
backfill, sync look-back split, known-order filter, confirmation outbox,
order texts, pickup-page weights and the contact sheet.

Jobs that update a table return the new table; with ``out_dir`` they also
write it (and their side outputs) under that folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.functions import columns as C
from orderlens.operators import ingest as I
from orderlens.operators import texts as X
from orderlens.operators.history import order_history
from orderlens.operators.lists import list_order
from orderlens.plans.settings import DEFAULT
from orderlens.sources.catalog import parse_catalog, require_rows
from orderlens.sources.feed import order_elements, parse_envelopes, rejected_envelopes
from orderlens.sources.tables import Tables


def _write(out_dir: str | None, **tables: DataFrame) -> None:
    if out_dir:
        for name, df in tables.items():
            df.write.parquet(f"{out_dir}/{name}")


def catalog(t: Tables) -> DataFrame:
    return parse_catalog(t.sku_sheet)


def load_sku_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue sheet as one clean row per SKU; fails when no valid row exists."""
    cat = catalog(Tables(spark, folder))
    require_rows(cat)
    if out_dir:
        _write(out_dir, sku_catalog=cat)
    return cat


def feed_batch(envelopes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed feed: (order rows, line rows, rejected envelopes)."""
    parsed = parse_envelopes(envelopes)
    elements = order_elements(parsed)
    return I.feed_orders(elements), I.feed_lines(elements), rejected_envelopes(parsed)


def _report(orders: DataFrame, lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Orders fetched, orders upserted, lines and errors of one import."""
    o = orders.agg(F.count(F.lit(1)).alias("orders_fetched"),
                   F.count_distinct("order_id").alias("orders_upserted"),
                   F.count_if(F.col("order_id").isNull()).alias("order_errors"))
    return o.select("orders_fetched", "orders_upserted",
                    lines.agg(F.count(F.lit(1))).scalar().alias("lines"),
                    (F.col("order_errors") + rejected.agg(F.count(F.lit(1))).scalar()).alias("errors"))


def import_tables(t: Tables, envelopes: DataFrame, stored_orders: DataFrame, stored_lines: DataFrame,
                  as_of: datetime) -> dict[str, DataFrame]:
    """Merge a set of landed envelopes into the stored order and line tables."""
    fed_orders, fed_lines, rejected = feed_batch(envelopes)
    # An order without a key is rejected together with its lines.
    good_lines = fed_lines.where(F.col("order_id").isNotNull())
    orders = I.complete_sizes(I.merge_orders(stored_orders, fed_orders, t.priority_rules, as_of), fed_orders, catalog(t))
    lines = I.merge_lines(stored_lines, good_lines, catalog(t), as_of)
    return {"mp_orders": orders, "mp_lines": lines, "rejected": rejected,
            "report": _report(fed_orders, good_lines, rejected), "fed_orders": fed_orders}


def import_order_feed(spark: SparkSession, folder: str, out_dir: str | None = None,
                      as_of: datetime | None = None) -> DataFrame:
    """Stored orders after importing every landed feed envelope."""
    t = Tables(spark, folder)
    r = import_tables(t, t.feed_envelopes, t.mp_orders, t.mp_lines, as_of or DEFAULT.as_of)
    if out_dir:
        _write(out_dir, mp_orders=r["mp_orders"].drop("inserted"), mp_lines=r["mp_lines"],
               rejected=r["rejected"], report=r["report"])
    return r["mp_orders"].select("order_id", "feed_order_id", "phone", "delivery_state", "date_confirmed",
                                 "date_add", "payment_done", "priority", "order_status", "inserted")


def import_feed_lines(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """The line table written by the feed import."""
    t = Tables(spark, folder)
    r = import_tables(t, t.feed_envelopes, t.mp_orders, t.mp_lines, as_of or DEFAULT.as_of)
    return r["mp_lines"].select("line_id", "order_id", "pos", "sku", "price_brutto", "quantity", "is_discount_line",
                                "thickness", "default_width_in_inches", "default_length_in_mm", "is_round",
                                "return_initiated")


def lookback_split(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Synced order elements marked inside the sync look-back window or late."""
    t = Tables(spark, folder)
    elements = order_elements(parse_envelopes(t.feed_envelopes.where(F.col("origin") == "sync")))
    dc = F.coalesce(F.col("o.date_confirmed"), F.lit(0))
    out = elements.select(
        "envelope_id", "pos", F.col("o.external_order_id").alias("order_id"),
        F.when(dc != 0, F.timestamp_seconds(dc)).alias("date_confirmed"),
        F.coalesce(F.col("o.confirmed"), F.lit(False)).alias("_confirmed"), "window_from")
    in_window = F.coalesce(F.col("_confirmed") & (F.col("date_confirmed") >= F.col("window_from")), F.lit(False))
    out = out.select("envelope_id", "pos", "order_id", "date_confirmed", in_window.alias("in_window"))
    _write(out_dir, late_orders=out.where(~F.col("in_window")))
    return out


def drop_known_orders(spark: SparkSession, folder: str, recent: int = 200, out_dir: str | None = None) -> DataFrame:
    """Feed order elements not among the newest stored orders."""
    t = Tables(spark, folder)
    known = t.mp_orders.orderBy(*list_order()).limit(recent).select("order_id")
    elements = order_elements(parse_envelopes(t.feed_envelopes)).select(
        "envelope_id", "pos", F.col("o.external_order_id").alias("order_id"))
    # `known` holds at most `recent` ids.
    kept = elements.join(F.broadcast(known), "order_id", "left_anti")
    if out_dir:
        dropped = elements.join(F.broadcast(known), "order_id", "left_semi").agg(F.count(F.lit(1)).alias("dropped"))
        _write(out_dir, report=dropped)
    return kept.select("envelope_id", "pos", "order_id")


def reprioritize_orders(spark: SparkSession, folder: str, out_dir: str | None = None,
                        as_of: datetime | None = None) -> DataFrame:
    """Every order's priority recomputed from its real lines after a rule change."""
    t = Tables(spark, folder)
    r = I.reprioritize(t.mp_orders, t.mp_lines, t.priority_rules)
    if out_dir:
        ts = F.lit(as_of or DEFAULT.as_of)
        upd = (t.mp_orders.join(r.select("order_id", F.col("priority").alias("_p"), "changed"), "order_id", "left"))
        new = upd.select(*[F.when(F.col("changed"), F.col("_p")).otherwise(F.col(c)).alias(c) if c == "priority"
                           else F.when(F.col("changed"), ts).otherwise(F.col(c)).alias(c) if c == "updated_at"
                           else F.col(c) for c in t.mp_orders.columns])
        _write(out_dir, mp_orders=new, report=r.agg(F.count_if("changed").alias("changed")))
    return r


def backfill_order_dimensions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Missing default sizes of stored orders filled from the catalogue by main SKU."""
    t = Tables(spark, folder)
    r = I.backfill_dimensions(t.mp_orders, catalog(t))
    _write(out_dir, mp_orders=r.drop("backfilled"))
    return r.select("order_id", "default_width_in_inches", "default_length_in_inches", "default_width_in_mm",
                    "default_length_in_mm", "is_round", "backfilled")


def order_detail_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the size text of its real lines as sent to customers."""
    t = Tables(spark, folder)
    return X.order_detail_text(t.mp_lines, catalog(t))


def pickup_schedule_items(spark: SparkSession, folder: str) -> DataFrame:
    """SKU and quantity pairs of pasted pickup pages, weighed from the catalogue."""
    t = Tables(spark, folder)
    return X.schedule_items(t.pickup_pages, catalog(t))


def pickup_schedule_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per pasted page: matched and unmatched items, total weight and line count."""
    t = Tables(spark, folder)
    return X.schedule_totals(t.pickup_pages, X.schedule_items(t.pickup_pages, catalog(t)))


def contact_rows(t: Tables, orders: DataFrame, known_phones: DataFrame | None = None) -> DataFrame:
    """Contact-sheet rows of ``orders``, each phone kept once and phones in ``known_phones`` left out.

    Keeps ``_t`` and ``_digits`` for ordering and for the known-phone set.
    """
    o = orders.withColumn("_digits", C.digits("phone")).withColumn("_t", C.order_time())
    keyed = o.where(F.col("_digits") != "")
    if known_phones is not None:
        keyed = keyed.join(known_phones.select(F.col("phone").alias("_digits")), "_digits", "left_anti")
    first = keyed.groupBy("_digits").agg(F.min(F.struct("_t", "order_id")).alias("_f")).select("_f.order_id")
    kept = o.where(F.col("_digits") == "").unionByName(o.join(first, "order_id", "left_semi"))
    code, number = X.split_phone(F.col("_digits"))
    details = X.order_detail_text(t.mp_lines, catalog(t))
    skus = X.order_sku_list(t.mp_lines)
    return (kept.join(details, "order_id", "left").join(skus, "order_id", "left")
            .select("order_id", F.coalesce(F.trim("delivery_fullname"), F.lit("")).alias("name"),
                    code.alias("country_code"), number.alias("phone"), X.contact_address().alias("address"),
                    F.coalesce("details", F.lit("")).alias("details"), F.coalesce("skus", F.lit("")).alias("skus"),
                    "_t", "_digits"))


def contact_sheet(spark: SparkSession, folder: str, known_phones: DataFrame | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """New customer contacts, each phone exported once.

    ``known_phones`` (column ``phone``: digit strings) lists phones exported
    before; with ``out_dir`` the sheet is written as CSV and the grown
    known-phone set as Parquet.
    """
    t = Tables(spark, folder)
    sheet = contact_rows(t, t.mp_orders, known_phones)
    if out_dir:
        (sheet.orderBy("_t", "order_id").drop("_t", "_digits").coalesce(1).write
         .option("header", True).option("escape", '"').csv(f"{out_dir}/contact_sheet"))
        phones = sheet.where(F.col("_digits") != "").select(F.col("_digits").alias("phone"))
        if known_phones is not None:
            phones = phones.unionByName(known_phones.select("phone"))
        _write(out_dir, known_phones=phones.distinct())
    return sheet.drop("_t", "_digits")


def import_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one feed import: orders fetched, orders upserted, lines and errors."""
    fed_orders, fed_lines, rejected = feed_batch(Tables(spark, folder).feed_envelopes)
    return _report(fed_orders, fed_lines.where(F.col("order_id").isNotNull()), rejected)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed pages rejected whole (invalid JSON or a status other than SUCCESS), with the reason."""
    return rejected_envelopes(parse_envelopes(Tables(spark, folder).feed_envelopes))


def order_sku_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, its real lines' SKUs in feed order, ``SKU (xq)`` when more than one unit."""
    return X.order_sku_list(Tables(spark, folder).mp_lines)


def fill_main_product(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stored orders with the main-product columns taken from their first real line."""
    t = Tables(spark, folder)
    r = I.main_product(t.mp_orders, t.mp_lines)
    _write(out_dir, mp_orders=r.drop("filled"))
    return r.select("order_id", "main_product_name", "main_sku", "main_price_brutto", "filled")


def new_contacts(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    """Contact-sheet rows of orders placed from ``cutoff`` on (default 2026-07-01 UTC) whose phone was
    not already exported by an earlier sheet (the sheet of the orders before ``cutoff``)."""
    t = Tables(spark, folder)
    cutoff = cutoff or datetime(2026, 7, 1, tzinfo=timezone.utc)
    before = t.mp_orders.where(C.order_time() < F.lit(cutoff))
    known = (before.select(C.digits("phone").alias("phone")).where(F.col("phone") != "").distinct())
    after = t.mp_orders.where(C.order_time() >= F.lit(cutoff))
    return contact_rows(t, after, known).drop("_t", "_digits")


def import_order_sizes(spark: SparkSession, folder: str, out_dir: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """Main product and default sizes of every order after a feed import, missing sizes completed from the catalogue."""
    t = Tables(spark, folder)
    orders = import_tables(t, t.feed_envelopes, t.mp_orders, t.mp_lines, as_of or DEFAULT.as_of)["mp_orders"].drop("inserted")
    _write(out_dir, mp_orders=orders)
    return orders.select("order_id", "main_sku", "main_product_name", "main_price_brutto", *I.DEFAULT_SIZES, "is_round")


def order_version_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Which status, confirmation, payment and phone the feed showed of each order, and from when until when."""
    history = order_history(feed_batch(Tables(spark, folder).feed_envelopes)[0])
    _write(out_dir, order_history=history)
    return history
