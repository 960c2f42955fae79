"""Per-order rollup of marketplace orders and their real lines.

Every reporting-year panel (executive, returns, claims) reads one row per
scoped order. The rollup is built with one shuffle per side on ``order_id``:
the real lines are joined to the scoped orders and grouped by ``order_id``
(the grouping reuses the join's partitioning), and the result is joined back
to the scoped orders, which are already partitioned the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from orderlens.functions import columns as C
from orderlens.functions.periods import DayRange, coalesce_in_range


@dataclass(frozen=True)
class Scope:
    """Dashboard scope of marketplace orders.

    ``rng`` bounds the order time. ``state``, ``city`` and ``status`` are exact,
    untrimmed matches. ``thickness`` keeps orders with a real line of that
    normalised thickness. ``returned``, ``compromised`` and ``claimed``: true
    keeps orders with a real line carrying the flag, false those with none.
    Each line test may be met by a different line.
    """

    rng: DayRange
    state: str | None = None
    city: str | None = None
    status: str | None = None
    thickness: str | None = None
    returned: bool | None = None
    compromised: bool | None = None
    claimed: bool | None = None


def scoped_orders(orders: DataFrame, scope: Scope, lines: DataFrame | None = None) -> DataFrame:
    """Orders in scope, with their order time as ``t``."""
    o = orders.where(coalesce_in_range(F.col("date_confirmed"), F.col("date_add"),
                                       scope.rng.start, scope.rng.end))
    if scope.state is not None:
        o = o.where(F.col("delivery_state") == scope.state)
    if scope.city is not None:
        o = o.where(F.col("delivery_city") == scope.city)
    if scope.status is not None:
        o = o.where(F.col("order_status") == scope.status)
    line_tests = []
    if scope.thickness is not None:
        key = scope.thickness.replace(" ", "").lower()
        line_tests.append((C.thickness_key() == key, True))
    if scope.returned is not None:
        line_tests.append((C.flag("return_initiated"), scope.returned))
    if scope.compromised is not None:
        line_tests.append((C.flag("return_initiated_compromised"), scope.compromised))
    if scope.claimed is not None:
        line_tests.append((C.flag("safety_claimed"), scope.claimed))
    if line_tests and lines is None:
        raise ValueError("line tests in the scope need the lines table")
    for test, wanted in line_tests:
        hits = lines.where(C.real_line() & test).select("order_id")
        o = o.join(hits, "order_id", "left_semi" if wanted else "left_anti")
    return o.withColumn("t", C.order_time())


def scoped_real_lines(lines: DataFrame, scoped: DataFrame) -> DataFrame:
    """Real lines of the scoped orders, carrying the order time ``t``."""
    return lines.where(C.real_line()).join(scoped.select("order_id", "t"), "order_id")


def _event_time(flag_col: str, time_col: str) -> F.Column:
    """Per-line event time of a flag: flag time, else line update, else order time."""
    return F.when(C.flag(flag_col), F.coalesce(F.col(time_col), F.col("updated_at"), F.col("t")))


def line_summary(real_lines: DataFrame) -> DataFrame:
    """One row per order summarising its real lines (see ``order_rollup``)."""
    name = C.label("name", "Unnamed product")
    return real_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_real_lines"),
        C.sorted_join(F.collect_set(name), " | ").alias("products"),
        C.sorted_join(F.collect_set(C.thickness_label()), ", ").alias("thicknesses"),
        C.sorted_join(F.collect_set(C.nonblank_trim("thickness")), ", ").alias("raw_thicknesses"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity"),
        F.bool_or(C.flag("return_initiated")).alias("returned"),
        F.bool_or(C.flag("safety_claimed")).alias("claimed"),
        F.bool_or(C.flag("other_issues")).alias("issue"),
        F.bool_or(C.flag("return_initiated_compromised")).alias("compromised"),
        F.bool_or(F.col("customer_width_in_inches").isNull()
                  | F.col("customer_length_in_inches").isNull()
                  | C.blank("corner_radius_and_notes")).alias("inputs_incomplete"),
        C.sorted_join(F.collect_set(C.nonblank_trim("return_initiated_reason")), " | ").alias("reasons"),
        C.sorted_join(F.collect_set(C.nonblank_trim("return_initiated_followup_action")), " | ").alias("followups"),
        C.sorted_join(F.collect_set(C.nonblank_trim("safety_claim_issues")), " | ").alias("claim_issues"),
        F.min(_event_time("return_initiated", "return_initiated_updated_at")).alias("return_at"),
        F.min(_event_time("safety_claimed", "safety_claimed_updated_at")).alias("claim_at"),
        F.max("updated_at").alias("lines_updated_at"),
        F.max("return_initiated_updated_at").alias("max_return_at"),
        F.max("return_initiated_compromised_updated_at").alias("max_compromised_at"),
        F.max("safety_claimed_updated_at").alias("max_claim_at"),
        F.max("other_issue_updated_at").alias("max_issue_at"),
    )


def order_rollup(orders: DataFrame, lines: DataFrame, scope: Scope) -> DataFrame:
    """One row per scoped order, kept even without real lines.

    Columns: order identity and status, ``t``; ``customer``; ``phone``,
    ``state``, ``city`` (trimmed, else ``Not available``); over real lines
    ``products``, ``thicknesses`` (standard labels), ``raw_thicknesses``,
    ``quantity``, the flags ``returned``, ``claimed``, ``issue``,
    ``compromised``, ``inputs_incomplete``; text lists ``reasons``,
    ``followups``, ``claim_issues``; event times ``return_at`` and
    ``claim_at``; and the latest-activity times ``return_last_updated``,
    ``claim_last_updated`` and ``last_touch``.
    """
    scoped = scoped_orders(orders, scope, lines)
    summary = line_summary(scoped_real_lines(lines, scoped))
    r = scoped.join(summary, "order_id", "left")
    na = "Not available"
    return r.select(
        "order_id", "t", "order_status", "delivery_state", "delivery_city",
        F.col("updated_at").alias("order_updated_at"),
        C.customer_name().alias("customer"),
        C.label("phone", na).alias("phone"),
        C.label("delivery_state", na).alias("state"),
        C.label("delivery_city", na).alias("city"),
        F.coalesce("products", F.lit("Unnamed product")).alias("products"),
        F.coalesce("thicknesses", F.lit("Not set")).alias("thicknesses"),
        F.coalesce("raw_thicknesses", F.lit("Not set")).alias("raw_thicknesses"),
        F.coalesce("quantity", F.lit(0.0)).alias("quantity"),
        *[F.coalesce(c, F.lit(False)).alias(c)
          for c in ("returned", "claimed", "issue", "compromised", "inputs_incomplete")],
        F.coalesce("n_real_lines", F.lit(0)).alias("n_real_lines"),
        "reasons", "followups", "claim_issues", "return_at", "claim_at",
        F.greatest("t", "updated_at", "lines_updated_at", "max_return_at",
                   "max_compromised_at").alias("return_last_updated"),
        F.greatest("t", "updated_at", "lines_updated_at", "max_claim_at").alias("claim_last_updated"),
        F.greatest("t", "lines_updated_at", "max_return_at", "max_claim_at",
                   "max_issue_at").alias("last_touch"),
    )


ROLLUP_COLUMNS = ("order_id", "customer", "phone", "state", "city", "products", "thicknesses",
                  "quantity", "returned", "claimed", "issue", "reasons", "return_at")
