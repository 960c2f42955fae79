"""Runnable direct-order jobs: dashboard panels, lists, rule checks, changes,
shipment readiness and manifest, CSV export, soft deletes and carrier replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.functions.periods import DayRange, utc
from orderlens.operators import direct as D
from orderlens.operators.courier import (apply_bookings, booking_results, dispatch_outcomes,
                                         postcode_answers)
from orderlens.operators.courier import reconcile_bookings as _reconcile
from orderlens.operators.direct_changes import apply_direct_changes as apply_changes
from orderlens.operators.joins import shuffled
from orderlens.plans.settings import DEFAULT, ReportSettings
from orderlens.sources.requests import unique_requests
from orderlens.sources.tables import Tables


def _scoped(spark: SparkSession, folder: str, settings: ReportSettings) -> DataFrame:
    return D.scope(Tables(spark, folder).direct_orders, settings.year)


def direct_summary(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Live direct orders of the year by status, and orders per day."""
    return D.summary(_scoped(spark, folder, settings), settings.year)


def direct_trends(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Direct orders per day, and other-issues orders per day of last update."""
    return D.trends(_scoped(spark, folder, settings), settings.year)


def direct_breakdowns(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Top ten states, cities and item thicknesses by live direct orders, each with Others."""
    return D.breakdowns(_scoped(spark, folder, settings), Tables(spark, folder).direct_items)


def direct_facets(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Distinct states and cities of the year's live direct orders."""
    return D.facets(_scoped(spark, folder, settings))


def direct_scope(spark, folder, rng: DayRange | None = None, status: str = "manufactured",
                 state: str = "maha*", thickness: str = "2mm") -> DataFrame:
    """Live direct orders in scope of a filtered direct dashboard (wildcard state and item thickness)."""
    t = Tables(spark, folder)
    rng = rng or DEFAULT.year
    d = D.scope(t.direct_orders, rng, status=status, state=state, items=t.direct_items, thickness=thickness)
    return d.select("order_id", "state")


def filter_direct_orders(spark, folder, filters: D.DirectFilters | None = None) -> DataFrame:
    """Direct order list filtered by search, status, creation dates and item tests."""
    filters = filters or D.DirectFilters(
        search="4000", status="confirmed", created_from=utc(2026, 1, 1),
        created_to=utc(2026, 6, 30, 23, 59, 59), item_name="cover", item_quantity=1)
    t = Tables(spark, folder)
    return D.filter_orders(t.direct_orders, t.direct_items, filters).select("order_id", "created_at")


def page_direct_orders(spark, folder, page_no: int = 1, size: int = 20) -> DataFrame:
    """One page of live direct orders, newest first, with items and the live total."""
    t = Tables(spark, folder)
    return D.page(t.direct_orders, t.direct_items, page_no, size)


def direct_order_rule_report(spark, folder) -> DataFrame:
    """Every stored direct order checked against the order and item business rules."""
    t = Tables(spark, folder)
    return D.rule_report(D.with_items(t.direct_orders, t.direct_items))


def shipment_readiness(spark, folder) -> DataFrame:
    """What blocks booking each live direct order with the carrier."""
    t = Tables(spark, folder)
    r = D.readiness(D.with_items(D.live(t.direct_orders), t.direct_items))
    return r.select("order_id", "blockers", "ready")


def shipment_manifest(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Carrier shipment records for every live direct order ready to ship.

    With ``out_dir`` the records are also written there as JSON lines.
    """
    t = Tables(spark, folder)
    ready = D.readiness(D.with_items(D.live(t.direct_orders), t.direct_items)).where(F.col("ready"))
    out = D.manifest(ready)
    if out_dir:
        out.write.json(out_dir)
    return out


def export_direct_orders(spark, folder, out_path: str | None = None) -> DataFrame:
    """Live direct orders with their item text, newest first.

    With ``out_path`` the full 35-column export is also written there as one
    CSV file with a header.
    """
    t = Tables(spark, folder)
    nested = D.with_items(D.live(t.direct_orders), t.direct_items)
    if out_path:
        D.write_export(D.export_frame(nested), out_path)
    return (nested.select("order_id", "created_at", D.items_text(F.col("items")).alias("items_text"))
            .orderBy(F.col("created_at").desc(), "order_id"))


def soft_delete_direct_orders(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Soft-delete direct orders named by delete requests.

    With ``out_dir`` the updated table is written to ``<out_dir>/direct_orders``
    and the not-found requests to ``<out_dir>/not_found``.
    """
    t = Tables(spark, folder)
    deletes = unique_requests(t.edit_requests, "direct_delete").select("order_id", "received_at", "request_id")
    updated, not_found = D.soft_delete(t.direct_orders, deletes)
    if out_dir:
        updated.write.parquet(f"{out_dir}/direct_orders")
        not_found.write.parquet(f"{out_dir}/not_found")
    return updated.select("order_id", "deleted_at")


def apply_direct_changes(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Direct orders after create and update requests (defaults, rules, ids, item replacement).

    With ``out_dir`` the new ``direct_orders`` and ``direct_items`` tables and
    the rejected requests (with every broken rule) are written there.
    """
    t = Tables(spark, folder)
    orders, items, rejected = apply_changes(t.direct_orders, t.direct_items, t.edit_requests)
    if out_dir:
        orders.drop("created").write.parquet(f"{out_dir}/direct_orders")
        items.write.parquet(f"{out_dir}/direct_items")
        rejected.write.parquet(f"{out_dir}/rejected")
    counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    return (orders.join(shuffled(counts), "order_id", "left")
            .select("order_id", "order_status", "payment_status", "priority", "cod_amount",
                    F.coalesce("item_count", F.lit(0)).alias("item_count"), "created"))


def book_shipments(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Carrier booking replies written onto the live direct orders they booked."""
    t = Tables(spark, folder)
    updated = apply_bookings(t.direct_orders, booking_results(t.courier_replies))
    if out_dir:
        updated.drop("booked").write.parquet(f"{out_dir}/direct_orders")
    return updated.where(F.col("booked")).select("order_id", "awb", "courier_order_id", "courier_status",
                                                 "manifested_at", "order_status")


def bulk_dispatch_report(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Outcome of each attempted carrier booking: success or the first reason it failed."""
    t = Tables(spark, folder)
    live = D.live(t.direct_orders)
    ready = D.readiness(D.with_items(live, t.direct_items)).select("order_id", "ready")
    out = dispatch_outcomes(booking_results(t.courier_replies), live, ready)
    if out_dir:
        out.agg(F.count(F.lit(1)).alias("requested"), F.count_if(F.col("outcome") == "success").alias("success"),
                F.count_if(F.col("outcome") != "success").alias("failed")
                ).write.parquet(f"{out_dir}/report")
    return out


def postcode_lookup(spark, folder) -> DataFrame:
    """Carrier postcode replies read into one serviceability answer each."""
    t = Tables(spark, folder)
    return postcode_answers(t.courier_replies, t.state_followups)


def direct_order_export_rows(spark, folder) -> DataFrame:
    """The 35 export columns of every live direct order as text, as the CSV export writes them."""
    t = Tables(spark, folder)
    rows = D.export_frame(D.with_items(D.live(t.direct_orders), t.direct_items))
    return rows.drop("_created")


def reconcile_bookings(spark, folder) -> DataFrame:
    """The carrier's bookings beside the waybills on direct orders: lost, double, differing and orphaned shipments."""
    t = Tables(spark, folder)
    return _reconcile(t.direct_orders, booking_results(t.courier_replies))


def direct_request_run(spark, folder, out_dir: str | None = None, pickup_location: str = "Main warehouse") -> DataFrame:
    """Live direct orders after the whole log of create, update and delete requests, and whether each can ship.

    With ``out_dir`` also the new tables, the rejected requests and what blocks each order that is not ready.
    """
    t = Tables(spark, folder)
    orders, items, rejected = apply_changes(t.direct_orders, t.direct_items, t.edit_requests, pickup_location, with_deletes=True)
    checked = D.readiness(D.with_items(D.live(orders), items))
    if out_dir:
        orders.drop("created").write.parquet(f"{out_dir}/direct_orders")
        items.write.parquet(f"{out_dir}/direct_items")
        rejected.write.parquet(f"{out_dir}/rejected")
        checked.where(~F.col("ready")).select("order_id", "blockers").write.parquet(f"{out_dir}/blocked")
    return checked.select("order_id", "created", "order_status", "courier_type", "shipment_type", "service_type", "pickup_location",
                          "invoice_date", "ready")
