"""Review requests: the follow-up queue and review-intent updates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from orderlens.functions import columns as C
from orderlens.functions.periods import local_date
from orderlens.operators.lists import compare
from orderlens.operators.ranking import ordered_rank
from orderlens.operators.joins import broadcast_if_small

REVIEW_STATUSES = ("not-requested", "requested", "received-review")


def state_aliases(settings: DataFrame) -> DataFrame:
    """One row per lower-cased state name or code of the follow-up settings.

    Matching a delivery state against a name **or** a code becomes an
    equi-join on this table instead of a join with an OR condition.
    """
    return settings.select("state_code", "state_name", "followup_days",
                           F.explode(F.array_distinct(F.array(F.lower(F.trim("state_name")),
                                                              F.lower(F.trim("state_code"))))).alias("alias"))


def _real_line_summary(lines: DataFrame) -> DataFrame:
    """Per order, over real lines in ``line_id`` order: names, quantities, thicknesses, round, special."""
    ordered = F.array_sort(F.collect_list(F.struct("line_id", C.nonblank_trim("name").alias("name"),
                                                   "quantity")))
    return (lines.where(C.real_line()).groupBy("order_id").agg(
        ordered.alias("_l"),
        C.sorted_join(F.collect_set(C.nonblank_trim("thickness")), ", ").alias("_thick"),
        F.bool_or(C.flag("is_round")).alias("_round"),
        F.bool_or(F.coalesce(F.lower(F.col("corner_radius_and_notes")).contains("[special]"),
                             F.lit(False))).alias("_special"))
            .select("order_id", "_thick", "_round", "_special",
                    F.nullif(F.array_join(F.transform("_l", lambda x: x["name"]), ", "), F.lit("")).alias("_names"),
                    F.nullif(F.array_join(F.transform(F.filter("_l", lambda x: x["quantity"].isNotNull()),
                                                      lambda x: C.whole_number_text(x["quantity"])), ", "),
                             F.lit("")).alias("_qty")))


def review_queue(orders: DataFrame, lines: DataFrame, intents: DataFrame, settings: DataFrame,
                 as_of: datetime, offset_minutes: int = 330) -> DataFrame:
    """Orders due for a review request, with line summaries and review state."""
    t = C.order_time()
    status = F.col("order_status")
    o = (orders.where(status.isNotNull() & ~status.isin("cancelled", "returned"))
         .withColumn("t", t).withColumn("alias", F.lower(F.trim("delivery_state"))))
    # The settings table lists the country's states and territories: a few dozen rows.
    due = (o.join(broadcast_if_small(state_aliases(settings)), "alias")
           .where(F.col("t") <= F.lit(as_of) - F.make_dt_interval(F.col("followup_days"))))
    # Summarise only the lines of due orders; both sides are then partitioned on order_id.
    due_lines = lines.join(due.select("order_id"), "order_id", "left_semi")
    j = (due.join(_real_line_summary(due_lines), "order_id", "left")
         .join(intents.select("order_id", "review_confidence", "review_request_status"), "order_id", "left"))
    out = j.select(
        "order_id", "t",
        C.customer_name("Not available").alias("customer"),
        F.coalesce("phone", F.lit("")).alias("phone"),
        "state_code", "state_name",
        F.coalesce("_names", C.nonblank_trim("main_product_name"), F.lit("Not available")).alias("products"),
        F.coalesce("_qty", F.lit("Not set")).alias("quantities"),
        F.coalesce("_thick", F.lit("Not set")).alias("thicknesses"),
        F.coalesce("_round", F.lit(False)).alias("has_round"),
        F.coalesce("_special", F.lit(False)).alias("has_special"),
        F.coalesce("review_confidence", F.lit(0)).alias("review_confidence"),
        F.coalesce("review_request_status", F.lit("not-requested")).alias("review_request_status"),
    )
    order = [local_date(F.col("t"), offset_minutes).desc(), F.col("state_name").asc(),
             F.col("review_confidence").desc(), F.col("t").desc(), F.col("order_id").asc()]
    ranked = ordered_rank(out, order)
    return ranked.select("rank", *[c for c in out.columns if c != "t"])


def upsert_intents(intents: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ordered review changes to the review-intent table.

    ``changes`` has ``(order_id, seq, request_id, confidence, status,
    updated_by, updated_at)`` with exactly one of ``confidence`` and ``status``
    set per row; ``seq`` orders the changes. Each field takes its last change;
    the other keeps the stored value (NULL for a new row); ``updated_by`` and
    ``updated_at`` come from the last change of the order. Returns the new
    table and the number of orders written per request.
    """
    last = F.struct("seq", "updated_by", "updated_at")
    per_order = changes.groupBy("order_id").agg(
        F.max_by("confidence", F.when(F.col("confidence").isNotNull(), F.col("seq"))).alias("_conf"),
        F.max(F.when(F.col("confidence").isNotNull(), F.col("seq"))).alias("_conf_seq"),
        F.max_by("status", F.when(F.col("status").isNotNull(), F.col("seq"))).alias("_status"),
        F.max(F.when(F.col("status").isNotNull(), F.col("seq"))).alias("_status_seq"),
        F.max(last).alias("_last"))
    merged = intents.join(per_order, "order_id", "full_outer")
    changed = F.col("_last").isNotNull()
    table = merged.select(
        "order_id",
        F.when(F.col("_conf_seq").isNotNull(), F.col("_conf").cast("int"))
         .otherwise(F.col("review_confidence")).alias("review_confidence"),
        F.when(F.col("_status_seq").isNotNull(), F.col("_status"))
         .otherwise(F.col("review_request_status")).alias("review_request_status"),
        F.when(changed, F.col("_last.updated_by")).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(changed, F.col("_last.updated_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    written = changes.groupBy("request_id").agg(F.count_distinct("order_id").alias("orders_written"))
    return table, written


@dataclass(frozen=True)
class QueueFilters:
    """Filters of the review queue; every given test must hold.

    ``states`` and ``statuses`` are lists of state codes or names and review
    request statuses. ``confidence`` is ``(op, value)`` with ``op`` defaulting
    to ``gte``. The line tests (``quantity``, ``is_round``, ``thickness``,
    ``special``) each look at real lines and may be met by different lines.
    ``search`` is a wildcard on order id, phone or customer (``search_in``:
    ``order_id``, ``phone``, ``customer`` or ``all``).
    """

    states: tuple[str, ...] = ()
    statuses: tuple[str, ...] = ()
    confidence: tuple[str, int] | None = None
    quantity: tuple[str, float] | None = None
    is_round: bool | None = None
    thickness: str | None = None
    special: bool | None = None
    search: str | None = None
    search_in: str = "all"


def filter_review_queue(queue: DataFrame, lines: DataFrame, f: QueueFilters) -> DataFrame:
    """Rows of ``review_queue`` that pass the filters; ranks are kept."""
    q = queue
    if f.states:
        wanted = [s.strip().lower() for s in f.states]
        q = q.where(F.lower("state_code").isin(wanted) | F.lower("state_name").isin(wanted))
    if f.statuses:
        q = q.where(F.col("review_request_status").isin(list(f.statuses)))
    if f.confidence is not None:
        op, value = f.confidence
        q = q.where(compare(F.col("review_confidence"), op or "gte", value))
    real = lines.where(C.real_line())
    tests = []
    if f.quantity is not None:
        tests.append(compare(F.col("quantity"), f.quantity[0], f.quantity[1]))
    if f.is_round is not None:
        tests.append(F.coalesce(F.col("is_round"), F.lit(False)) == f.is_round)
    if f.thickness:
        tests.append(C.thickness_key().contains(f.thickness.strip().replace(" ", "").lower()))
    if f.special is not None:
        has = F.coalesce(F.lower("corner_radius_and_notes").contains("[special]"), F.lit(False))
        tests.append(has == f.special)
    for test in tests:
        q = q.join(real.where(test).select("order_id"), "order_id", "left_semi")
    if f.search:
        cols = {"order_id": ["order_id"], "phone": ["phone"], "customer": ["customer"]}.get(
            f.search_in, ["order_id", "phone", "customer"])
        hit = None
        for c in cols:
            t = F.coalesce(C.wildcard_match(c, f.search), F.lit(False))
            hit = t if hit is None else hit | t
        q = q.where(hit)
    return q.select(*queue.columns)
