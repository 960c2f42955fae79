"""Hand edits of stored orders and lines.

Edits are sparse: a key absent from the request body, or given as JSON null,
leaves the column unchanged. Several edits of one row in a batch apply in
``(received_at, request_id)`` order, so each column takes its last given value
(``max_by`` over that sequence). The work is one aggregation per key and one
join with the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.sources.requests import LINE_PATCH_FIELDS

PRIORITIES = ("p1", "p2", "p3", "p4")
ORDER_STATUSES = ("received", "manufactured", "cancelled", "returned")

# Order columns a hand edit may set.
ORDER_EDIT_COLUMNS = ("priority", "order_status", "internal_notes", "corner_radius_and_notes", "is_round",
                      "is_fresh_roll", "is_fresh_roll_addressed", "fresh_roll_addressed_action",
                      "default_width_in_inches", "default_length_in_inches", "default_width_in_mm",
                      "default_length_in_mm", "customer_width_in_mm", "customer_length_in_mm")

# Line flags and the column stamped when the flag is given.
LINE_FLAG_TIMES = (("safety_claimed", "safety_claimed_updated_at"),
                   ("return_initiated", "return_initiated_updated_at"),
                   ("return_initiated_compromised", "return_initiated_compromised_updated_at"),
                   ("other_issues", "other_issue_updated_at"))

LINE_EDIT_COLUMNS = tuple(f.name for f in LINE_PATCH_FIELDS.fields)


def seq() -> Column:
    """Application order of requests."""
    return F.struct("received_at", "request_id")


def order_patch_reason(known_orders: DataFrame, patches: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) to parsed order patches (body struct ``b``)."""
    known = known_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    p = patches.join(known, "order_id", "left")

    def b(field: str) -> Column:
        return F.col(f"b.{field}")

    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_order"))
              .when(b("priority").isNotNull() & ~b("priority").isin(*PRIORITIES), F.lit("invalid_priority"))
              .when(b("order_status").isNotNull() & ~b("order_status").isin(*ORDER_STATUSES),
                    F.lit("invalid_status"))
              .when(b("review_confidence").isNotNull()
                    & ((b("review_confidence") < 0) | (b("review_confidence") > 100)),
                    F.lit("invalid_confidence")))
    return p.withColumn("reason", reason).drop("_known")


def _last_given(c: str, prefix: str = "b") -> Column:
    v = F.col(f"{prefix}.{c}")
    return F.max_by(v, F.when(v.isNotNull(), seq()))


def apply_order_patches(orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored orders with accepted patches applied."""
    per = accepted.groupBy("order_id").agg(
        *[_last_given(c).alias(f"_n_{c}") for c in ORDER_EDIT_COLUMNS],
        F.max(F.when(F.col("b.order_status").isNotNull(), F.col("received_at"))).alias("_status_at"),
        F.max_by(F.struct("edited_by", "received_at"), seq()).alias("_last"),
    )
    j = orders.join(per, "order_id", "left")
    out = []
    for c in orders.columns:
        if c in ORDER_EDIT_COLUMNS:
            out.append(F.coalesce(F.col(f"_n_{c}").cast(orders.schema[c].dataType), F.col(c)).alias(c))
        elif c == "order_status_updated_at":
            out.append(F.coalesce(F.col("_status_at"), F.col(c)).alias(c))
        elif c == "updated_by":
            out.append(F.coalesce(F.col("_last.edited_by"), F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_last.received_at"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def line_patch_reason(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Add ``reason``: a patch applies only to a stored line of the same order."""
    known = lines.select("line_id", F.col("order_id").alias("_stored_order"))
    p = patches.join(known, "line_id", "left")
    reason = (F.when(F.col("_stored_order").isNull(), F.lit("unknown_line"))
              .when(~F.col("_stored_order").eqNullSafe(F.col("order_id")), F.lit("order_mismatch")))
    return p.withColumn("reason", reason).drop("_stored_order")


def apply_line_patches(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored lines with accepted patches applied; a given flag stamps its time."""
    per = accepted.groupBy("line_id").agg(
        *[_last_given(c).alias(f"_n_{c}") for c in LINE_EDIT_COLUMNS],
        *[F.max(F.when(F.col(f"b.{f}").isNotNull(), F.col("received_at"))).alias(f"_t_{f}")
          for f, _ in LINE_FLAG_TIMES],
        F.max_by(F.struct("edited_by", "received_at"), seq()).alias("_last"),
    )
    stamps = {t: f for f, t in LINE_FLAG_TIMES}
    j = lines.join(per, "line_id", "left")
    out = []
    for c in lines.columns:
        if c in LINE_EDIT_COLUMNS:
            out.append(F.coalesce(F.col(f"_n_{c}").cast(lines.schema[c].dataType), F.col(c)).alias(c))
        elif c in stamps:
            out.append(F.coalesce(F.col(f"_t_{stamps[c]}"), F.col(c)).alias(c))
        elif c == "updated_by":
            out.append(F.coalesce(F.col("_last.edited_by"), F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_last.received_at"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)

