"""Direct (off-marketplace) orders: dashboard panels, lists, business-rule
checks, shipment readiness, carrier manifest and CSV export.

Items are nested per order with one ``groupBy(order_id)`` over the item table;
an order has a handful of items, so each collected list is small. Orders and
nested items meet in a join on ``order_id``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.functions import columns as C
from orderlens.functions.periods import DayRange, local_date
from orderlens.operators.joins import shuffled
from orderlens.operators.ranking import top_k, top_n_with_others
from orderlens.operators.series import daily_counts, with_day_text

ITEM_FIELDS = ("item_id", "pos", "item", "sku", "hsn", "dimension", "thickness", "quantity", "weight",
               "amount", "unit_price", "tax_rate", "customer_width_in_inches", "customer_length_in_inches",
               "customer_width_in_mm", "customer_length_in_mm")


def live(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("deleted_at").isNull())


def direct_date(offset_minutes: int = 330) -> Column:
    """Business date of a direct order: its invoice date, else the local date it was created."""
    return F.coalesce(F.col("invoice_date"), local_date(F.col("created_at"), offset_minutes))


def nest_items(items: DataFrame, fields=ITEM_FIELDS) -> DataFrame:
    """``(order_id, items)``: each order's items as an array in entry (``item_id``) order."""
    present = [f for f in fields if f in items.columns]
    return (items.groupBy("order_id")
            .agg(F.array_sort(F.collect_list(F.struct(*present))).alias("items")))


def with_items(orders: DataFrame, items: DataFrame, fields=ITEM_FIELDS) -> DataFrame:
    """Orders with their nested ``items`` (``[]`` when none)."""
    nested = nest_items(items, fields)
    return (orders.join(shuffled(nested), "order_id", "left")
            .withColumn("items", F.coalesce(F.col("items"), F.array().cast(nested.schema["items"].dataType))))


# ------------------------------------------------------------------ dashboard


def scope(orders: DataFrame, rng: DayRange, status: str | None = None, state: str | None = None,
          city: str | None = None, items: DataFrame | None = None, thickness: str | None = None) -> DataFrame:
    """Live direct orders whose direct date is in ``rng``.

    ``status`` is exact; ``state`` and ``city`` are wildcard matches on the
    trimmed value; ``thickness`` keeps orders with an item whose trimmed
    thickness matches the wildcard.
    """
    # invoice_date is a date; created_at bounds the rows without one.
    d = live(orders).where(
        (F.col("invoice_date").isNotNull() & rng.contains_date(F.col("invoice_date")))
        | (F.col("invoice_date").isNull() & rng.contains(F.col("created_at"))))
    if status is not None:
        d = d.where(F.col("order_status") == status)
    if state is not None:
        d = d.where(C.wildcard_match(F.trim(F.col("state")), state))
    if city is not None:
        d = d.where(C.wildcard_match(F.trim(F.col("city")), city))
    if thickness is not None:
        hits = items.where(C.wildcard_match(F.trim(F.col("thickness")), thickness)).select("order_id")
        d = d.join(hits, "order_id", "left_semi")
    return d.withColumn("direct_date", direct_date(rng.offset_minutes))


def summary(scoped: DataFrame, rng: DayRange) -> DataFrame:
    s = F.col("order_status")
    return scoped.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(s == "manufactured").alias("manufactured"),
        F.count_if(s == "other-issues").alias("other_issues"),
        F.count_if(s == "cancelled").alias("cancelled"),
        F.count_if(s == "on-hold").alias("on_hold"),
    ).withColumn("per_day", F.col("total_orders") / F.lit(float(rng.n_days)))


def trends(scoped: DataFrame, rng: DayRange) -> DataFrame:
    spark = scoped.sparkSession
    placed = daily_counts(spark, scoped, rng, "direct_date", {"orders": F.count(F.lit(1))})
    touched = (scoped.where(F.col("order_status") == "other-issues")
               .select(F.coalesce(local_date(F.col("updated_at"), rng.offset_minutes),
                                  F.col("direct_date")).alias("d")))
    issues = daily_counts(spark, touched, rng, "d", {"other_issues": F.count(F.lit(1))})
    return with_day_text(placed.join(issues, "day"))


def breakdowns(scoped: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` states, cities and item thicknesses by distinct orders, each with Others."""
    na = "Not available"
    out = None
    dims = {
        "state": scoped.select("order_id", C.label("state", na).alias("label")),
        "city": scoped.select("order_id", C.label("city", na).alias("label")),
        "thickness": (items.join(scoped.select("order_id"), "order_id")
                      .select("order_id", C.thickness_label().alias("label"))),
    }
    for name, rows in dims.items():
        per = rows.groupBy("label").agg(F.count_distinct("order_id").alias("orders"))
        part = top_n_with_others(per, "label", "orders", n).select(F.lit(name).alias("dimension"), "rank",
                                                                   "label", "orders")
        out = part if out is None else out.unionByName(part)
    return out


def facets(scoped: DataFrame) -> DataFrame:
    states = scoped.select(F.lit("state").alias("kind"), C.nonblank_trim("state").alias("value"))
    cities = scoped.select(F.lit("city").alias("kind"), C.nonblank_trim("city").alias("value"))
    return states.unionByName(cities).where(F.col("value").isNotNull()).distinct()


# ---------------------------------------------------------------------- lists


@dataclass(frozen=True)
class DirectFilters:
    """Filters of the direct order list. Text tests ignore case."""

    search: str | None = None          # in order id, waybill, mobile, name or pincode
    order_id: str | None = None
    awb: str | None = None
    mobile: str | None = None
    customer_name: str | None = None
    status: str | None = None
    payment_status: str | None = None
    priority: str | None = None
    source: str | None = None
    pincode: str | None = None
    created_from: datetime | None = None
    created_to: datetime | None = None  # inclusive
    item_name: str | None = None
    item_quantity: int | None = None


def filter_orders(orders: DataFrame, items: DataFrame, f: DirectFilters) -> DataFrame:
    """Live direct orders passing every given test; the item tests are independent."""
    d = live(orders)
    if f.search:
        hit = None
        for c in ("order_id", "awb", "mobile", "customer_name", "pincode"):
            test = F.coalesce(C.contains_ci(c, f.search), F.lit(False))
            hit = test if hit is None else hit | test
        d = d.where(hit)
    for c, v in (("order_id", f.order_id), ("awb", f.awb), ("mobile", f.mobile),
                 ("customer_name", f.customer_name)):
        if v:
            d = d.where(C.contains_ci(c, v))
    for c, v in (("order_status", f.status), ("payment_status", f.payment_status), ("priority", f.priority),
                 ("source", f.source), ("pincode", f.pincode)):
        if v is not None:
            d = d.where(F.col(c) == v)
    if f.created_from is not None:
        d = d.where(F.col("created_at") >= F.lit(f.created_from))
    if f.created_to is not None:
        d = d.where(F.col("created_at") <= F.lit(f.created_to))
    if f.item_name:
        d = d.join(items.where(C.contains_ci("item", f.item_name)).select("order_id"), "order_id", "left_semi")
    if f.item_quantity is not None:
        d = d.join(items.where(F.col("quantity") == f.item_quantity).select("order_id"), "order_id", "left_semi")
    return d


def page(orders: DataFrame, items: DataFrame, page_no: int = 1, size: int = 20) -> DataFrame:
    """One page of live direct orders, newest first, with items and the live total."""
    size = min(size, 500) if size > 0 else 20
    d = live(orders)
    order = [F.col("created_at").desc(), F.col("order_id").asc()]
    top = top_k(d.select("order_id", "created_at"), order, page_no * size)
    top = top.where(F.col("rank") > (page_no - 1) * size)
    total = d.agg(F.count(F.lit(1))).scalar()
    # Items of the page only: the page holds at most `size` ids.
    its = items.join(F.broadcast(top.select("order_id")), "order_id")
    nested = with_items(top, its, ("item_id", "item", "quantity", "sku"))
    nested = nested.withColumn("items", F.transform("items", lambda x: F.struct(
        x["item"].alias("item"), x["quantity"].alias("quantity"), x["sku"].alias("sku"))))
    return nested.select("rank", "order_id", "items", total.alias("total_orders")).orderBy("rank")


# --------------------------------------------------------------------- checks

ORDER_STATUSES_NEEDING_ISSUES = ("cancelled", "on-hold", "other-issues", "returned")


def _nonneg(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) < 0)


def order_rule_checks() -> list[tuple[str, Column]]:
    """The order rules as (code, broken) pairs, in reporting order; a code is ``field:rule``."""
    pay = F.lower(F.trim(F.col("payment_status")))
    cod = F.coalesce(F.col("cod_amount"), F.lit(0.0))

    def above_amount(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)) > F.col("amount")

    def not_digits(c: str, n: int) -> Column:
        return ~C.blank(c) & ~F.trim(F.col(c)).rlike(f"^[0-9]{{{n}}}$")

    return [
        ("cod_amount:zero_if_paid_full", (pay == "paid-full") & (cod != 0)),
        ("cod_amount:positive_if_paid_advance", (pay == "paid-advance") & (cod <= 0)),
        *[(f"{c}:negative", _nonneg(c)) for c in ("amount", "advance_amount", "cod_amount")],
        *[(f"{c}:above_amount", above_amount(c)) for c in ("advance_amount", "cod_amount")],
        *[(f"{c}:{n}_digits", not_digits(c, n)) for c, n in (("mobile", 10), ("alternate_mobile", 10), ("pincode", 6))],
        *[(f"{c}:negative", _nonneg(c)) for c in ("total_weight", "length_cm", "width_cm", "height_cm")],
        ("issues:missing", F.trim(F.col("order_status")).isin(*ORDER_STATUSES_NEEDING_ISSUES) & C.blank("issues")),
    ]


# Item fields that may not be negative.
ITEM_RULES = ("quantity", "weight", "amount", "unit_price", "tax_rate", "customer_width_in_inches",
              "customer_length_in_inches", "customer_width_in_mm", "customer_length_in_mm")


def item_rule_errors(items_col: Column) -> Column:
    """Codes ``item<n>.field:negative`` of negative item values, items numbered from 1 in array order."""
    def per_item(x, i):
        return F.array_compact(F.array(*[F.when(x[f] < 0, F.concat(F.lit("item"), (i + 1).cast("string"), F.lit(f".{f}:negative")))
                                         for f in ITEM_RULES]))
    return F.flatten(F.transform(items_col, per_item))


def rule_report(orders_with_items: DataFrame) -> DataFrame:
    """Every broken business rule of each order (orders must carry nested ``items``)."""
    order_errs = F.array_compact(F.array(*[F.when(bad, F.lit(msg)) for msg, bad in order_rule_checks()]))
    r = orders_with_items.select("order_id", order_errs.alias("_oe"), item_rule_errors(F.col("items")).alias("_ie"))
    return r.select("order_id", F.size("_oe").alias("order_errors"), F.size("_ie").alias("item_errors"),
                    ((F.size("_oe") + F.size("_ie")) == 0).alias("valid"),
                    F.concat("_oe", "_ie").alias("errors"))


def shipment_weight(items_col: Column) -> Column:
    """``total_weight`` when positive, else the sum of item weight x max(quantity, 1)."""
    from_items = F.aggregate(items_col, F.lit(0.0), lambda acc, x: acc + F.coalesce(
        x["weight"] * F.greatest(F.coalesce(x["quantity"], F.lit(0)), F.lit(1)), F.lit(0.0)))
    return F.when(F.col("total_weight") > 0, F.col("total_weight")).otherwise(from_items)


def readiness(orders_with_items: DataFrame) -> DataFrame:
    """Ordered codes of what blocks booking each order with the carrier."""
    items = F.col("items")
    has_hsn = F.exists(items, lambda x: x["hsn"].isNotNull() & (F.trim(x["hsn"]) != ""))
    checks = [
        ("pickup_location", C.blank("pickup_location")),
        ("order_id", C.blank("order_id")),
        ("name", C.blank("customer_name")),
        ("address", C.blank("address")),
        ("pincode", C.blank("pincode")),
        ("mobile", C.blank("mobile")),
        ("city", C.blank("city")),
        ("state", C.blank("state")),
        ("items", F.size(items) == 0),
        ("hsn", ~has_hsn),
        ("weight", ~(shipment_weight(items) > 0)),
        ("length", ~F.coalesce(F.col("length_cm") > 0, F.lit(False))),
        ("width", ~F.coalesce(F.col("width_cm") > 0, F.lit(False))),
        ("height", ~F.coalesce(F.col("height_cm") > 0, F.lit(False))),
    ]
    blockers = F.array_compact(F.array(*[F.when(bad, F.lit(code)) for code, bad in checks]))
    return orders_with_items.withColumn("blockers", blockers).withColumn("ready", F.size("blockers") == 0)


def manifest(ready_orders: DataFrame) -> DataFrame:
    """One carrier shipment record per ready order."""
    items = F.col("items")
    qty = F.aggregate(items, F.lit(0).cast("long"),
                      lambda acc, x: acc + F.when(x["quantity"] > 0, x["quantity"]).otherwise(F.lit(0)))
    names = F.filter(F.transform(items, lambda x: F.trim(x["item"])), lambda v: v.isNotNull() & (v != ""))
    hsn = F.filter(F.transform(items, lambda x: F.trim(x["hsn"])), lambda v: v.isNotNull() & (v != ""))
    cod = F.when(F.col("cod_amount") > 0, F.col("cod_amount")).otherwise(F.lit(0.0))
    return ready_orders.select(
        "order_id", F.trim("customer_name").alias("name"), F.trim("mobile").alias("mobile"),
        F.trim("pincode").alias("pincode"), C.label("country", "India").alias("country"),
        F.when(F.col("cod_amount") > 0, F.lit("COD")).otherwise(F.lit("Pre-paid")).alias("payment_mode"),
        cod.alias("cod_amount"), F.greatest(qty, F.lit(1).cast("long")).alias("quantity"),
        shipment_weight(items).alias("weight"),
        F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(F.lit("Direct order")).alias("products_desc"),
        F.array_join(hsn, ",").alias("hsn_codes"),
    )


# --------------------------------------------------------------------- export


def _fixed(c: Column, decimals: int) -> Column:
    return F.call_function("format_number", c, F.lit("0." + "0" * decimals))


def items_text(items_col: Column) -> Column:
    """``Item: x, Qty: n[, SKU: s][, Dim: d][, Weight: w][, Amount: a]`` per item, joined by ``; ``."""
    def one(x):
        def text_part(field, name):
            return F.when(x[field].isNotNull() & (F.trim(x[field]) != ""), F.concat(F.lit(f", {name}: "), x[field]))

        def num_part(field, name, decimals):
            return F.when(x[field].isNotNull(), F.concat(F.lit(f", {name}: "), _fixed(x[field], decimals)))

        return F.concat_ws("", F.concat(F.lit("Item: "), F.coalesce(x["item"], F.lit("")),
                                        F.lit(", Qty: "), x["quantity"].cast("string")),
                           text_part("sku", "SKU"), text_part("dimension", "Dim"),
                           num_part("weight", "Weight", 3), num_part("amount", "Amount", 2))
    return F.array_join(F.transform(items_col, one), "; ")


EXPORT_COLUMNS = (
    "order_id", "source", "order_status", "payment_status", "priority", "amount", "advance_amount",
    "cod_amount", "customer_name", "mobile", "alternate_mobile", "email", "alternate_email", "address",
    "landmark", "city", "state", "country", "pincode", "remarks", "issues", "shipment_type", "service_type",
    "pickup_location", "package_count", "total_weight", "length_cm", "width_cm", "height_cm", "invoice_date",
    "courier_name", "awb", "courier_status", "created_at", "items_text")


def export_frame(orders_with_items: DataFrame) -> DataFrame:
    """Live orders as export rows: floats with two decimals, times in RFC 3339."""
    out = orders_with_items.withColumn("items_text", items_text(F.col("items")))
    cols = []
    for name in EXPORT_COLUMNS:
        c = F.col(name)
        dtype = out.schema[name].dataType.simpleString()
        if dtype == "double":
            c = _fixed(c, 2)
        elif dtype == "timestamp":
            # RFC 3339 in UTC, whatever the session time zone.
            c = F.concat(F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss"),
                         F.lit("Z"))
        elif dtype == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(name))
    return out.select(*cols, F.col("created_at").alias("_created"))


def write_export(rows: DataFrame, path: str) -> None:
    """Write export rows as one CSV file with a header, newest first; NULL is empty."""
    (rows.orderBy(F.col("_created").desc(), F.col("order_id")).drop("_created")
     .coalesce(1)
     .write
     .option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def soft_delete(orders: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stamp ``deleted_at`` on live orders named by delete requests.

    ``deletes`` has ``(order_id, received_at, request_id)``, one row per
    request. The earliest request for a live order stamps it; later ones and
    requests for unknown or already deleted ids are not found. Returns the
    updated orders and the not-found requests.
    """
    first = (deletes.groupBy("order_id")
             .agg(F.min(F.struct("received_at", "request_id")).alias("f")))
    live_ids = live(orders).select("order_id")
    stamps = first.join(live_ids, "order_id").select("order_id", F.col("f.received_at").alias("_stamp"),
                                                      F.col("f.request_id").alias("_req"))
    updated = (orders.join(stamps, "order_id", "left")
               .withColumn("deleted_at", F.coalesce(F.col("deleted_at"), F.col("_stamp"))))
    applied = stamps.select("order_id", F.col("_req").alias("request_id"))
    not_found = deletes.join(applied, ["order_id", "request_id"], "left_anti")
    return updated.drop("_stamp", "_req"), not_found
