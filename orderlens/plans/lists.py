"""Runnable order-list jobs: filters, search, work lists, pages, id lookups,
dashboard scope, highlight tags, dispatch windows, review queue and repeat
customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.functions.periods import utc
from orderlens.operators import customers as CU
from orderlens.operators import lists as L
from orderlens.operators.cutting import cut_list as _cut_list
from orderlens.operators.cutting import material_needs
from orderlens.operators.reviews import QueueFilters, filter_review_queue
from orderlens.operators.reviews import review_queue as _review_queue
from orderlens.operators.rollup import Scope, scoped_orders
from orderlens.plans.settings import DEFAULT, ReportSettings
from orderlens.sources.requests import REVIEW_STATUS_FIELDS, parse_body, unique_requests
from orderlens.sources.tables import Tables


def filter_orders(spark: SparkSession, folder: str, filters: L.OrderFilters | None = None) -> DataFrame:
    """Order list filtered on header fields (by default: customer ``aarav*`` in
    Maharashtra, manufactured, ordered in March 2026)."""
    filters = filters or L.OrderFilters(customer="aarav*", state="Maharashtra", status="manufactured",
                                        date_from=date(2026, 3, 1), date_to=date(2026, 3, 31))
    o = L.filter_orders(Tables(spark, folder).mp_orders, filters)
    return o.select("order_id", "delivery_fullname", "user_login", "delivery_state", "order_status")


def line_filter_orders(spark, folder, filters: L.LineFilters | None = None) -> DataFrame:
    """Lines that pass every line test at once (by default: 2 mm, return flagged, quantity at least 1)."""
    filters = filters or L.LineFilters(thickness="2mm", return_initiated=True, quantity=("gte", 1))
    t = Tables(spark, folder)
    _, passing = L.filter_by_line(t.mp_orders, t.mp_lines, filters)
    return passing.select("line_id", "order_id", "thickness", "quantity")


def search_orders(spark, folder, text: str = "kala") -> DataFrame:
    """Orders matching free text in a header field or any line."""
    t = Tables(spark, folder)
    return L.search_orders(t.mp_orders, t.mp_lines, text)


def issues_worklist(spark, folder) -> DataFrame:
    """Orders with a line flagged for other issues, with those lines."""
    t = Tables(spark, folder)
    return L.worklist(t.mp_orders, t.mp_lines, "issues")


def returns_worklist(spark, folder) -> DataFrame:
    """Orders with a return-initiated line, with those lines."""
    t = Tables(spark, folder)
    return L.worklist(t.mp_orders, t.mp_lines, "returns")


def claims_worklist(spark, folder) -> DataFrame:
    """Orders in status returned, with all their lines."""
    t = Tables(spark, folder)
    return L.worklist(t.mp_orders, t.mp_lines, "claims")


def page_orders(spark, folder, page_no: int = 1, size: int = 100) -> DataFrame:
    """One page of the order list, newest first, with lines and review confidence."""
    t = Tables(spark, folder)
    return L.page_orders(t.mp_orders, t.mp_lines, t.review_intents, page_no, size)


def _requested_ids(t: Tables) -> DataFrame:
    reqs = parse_body(unique_requests(t.edit_requests, "review_status"), REVIEW_STATUS_FIELDS)
    return L.requested_ids(reqs)


def lookup_orders(spark, folder) -> DataFrame:
    """The ids named in review-status requests, in request order with repeats, flagged found or not."""
    t = Tables(spark, folder)
    return L.lookup_orders(_requested_ids(t), t.mp_orders)


def changed_orders(spark, folder, since=None, until=None) -> DataFrame:
    """Requested ids that are missing or changed within ``(since, until]``."""
    t = Tables(spark, folder)
    since = since or utc(2026, 6, 1)
    until = until or utc(2026, 7, 1)
    return L.changed_orders(_requested_ids(t), t.mp_orders, t.mp_lines, t.review_intents, since, until)


def dashboard_scope(spark, folder, scope: Scope | None = None) -> DataFrame:
    """Orders in scope of a filtered returns dashboard, with their line count."""
    t = Tables(spark, folder)
    scope = scope or Scope(rng=DEFAULT.year, state="Maharashtra", thickness="2mm", returned=True,
                           compromised=False)
    o = scoped_orders(t.mp_orders, scope, t.mp_lines)
    n = t.mp_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return (o.select("order_id").join(n, "order_id", "left")
            .select("order_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines")))


def tag_lines(spark, folder) -> DataFrame:
    """Highlight tags of every order line from the default rules."""
    t = Tables(spark, folder)
    return L.tag_lines(t.mp_orders, t.mp_lines)


def shipping_windows(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders in each preset dispatch window relative to today."""
    return L.assign_windows(Tables(spark, folder).mp_orders, settings.as_of, offset_minutes=settings.offset_minutes)


def review_queue(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders due for a review request."""
    t = Tables(spark, folder)
    return _review_queue(t.mp_orders, t.mp_lines, t.review_intents, t.state_followups, settings.as_of,
                         settings.offset_minutes)


def repeat_customers_by_phone(spark, folder) -> DataFrame:
    """Groups of two or more orders from the same phone digits."""
    t = Tables(spark, folder)
    return CU.repeat_by_phone(t.mp_orders, t.mp_lines)


def repeat_customers_by_address(spark, folder) -> DataFrame:
    """Groups of two or more orders to the same normalised address."""
    t = Tables(spark, folder)
    return CU.repeat_by_address(t.mp_orders, t.mp_lines)


def repeat_returning_customers_by_phone(spark, folder) -> DataFrame:
    """Groups of two or more orders from the same phone digits, counting only orders with a
    return-flagged line (discount lines too), as the returns page lists repeat returners."""
    t = Tables(spark, folder)
    return CU.repeat_by_phone(t.mp_orders, t.mp_lines, returns_only=True)


def review_queue_filtered(spark, folder, filters=None, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The review queue narrowed by filters (by default: Maharashtra orders not yet requested,
    confidence at least 50, with a round real line)."""
    t = Tables(spark, folder)
    filters = filters or QueueFilters(states=("MH",), statuses=("not-requested",), confidence=("gte", 50),
                                      is_round=True)
    queue = _review_queue(t.mp_orders, t.mp_lines, t.review_intents, t.state_followups, settings.as_of,
                          settings.offset_minutes)
    return filter_review_queue(queue, t.mp_lines, filters)


def repeat_customers_in_range(spark, folder, start=None, end=None) -> DataFrame:
    """Phone repeat-customer groups among orders placed in ``[start, end)`` (by default the first
    half of 2026, UTC days; a date-only end day is not included)."""
    t = Tables(spark, folder)
    start = start or utc(2026, 1, 1)
    end = end or utc(2026, 7, 1)
    return CU.repeat_by_phone(t.mp_orders, t.mp_lines, start=start, end=end)


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The customer behind each order of both channels, found by shared phones, logins and addresses."""
    t = Tables(spark, folder)
    return CU.customer_identities(t.mp_orders, t.live_direct_orders())


def cut_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every cover still to be cut, most urgent first per thickness; with ``out_dir`` also the material
    needed and the lines without a size."""
    t = Tables(spark, folder)
    cuts = _cut_list(t.mp_orders, t.mp_lines)
    if out_dir:
        material_needs(cuts).write.parquet(f"{out_dir}/material")
        cuts.where("width_mm is null").select("line_id", "order_id", "notes").write.parquet(f"{out_dir}/without_size")
    return cuts
