"""Runnable hand-edit jobs: order edits, line edits and review-intent updates.

Each job returns the updated table. With ``out_dir`` it also writes the new
table and the rejected requests (with a reason) under that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.operators import edits as E
from orderlens.operators.line_log import replay
from orderlens.operators.reviews import REVIEW_STATUSES, upsert_intents
from orderlens.plans.ingest import catalog, feed_batch
from orderlens.sources.requests import (LINE_PATCH_FIELDS, ORDER_PATCH_FIELDS, REVIEW_STATUS_FIELDS, parse_body,
                                        unique_requests)
from orderlens.sources.tables import Tables


def _write(out_dir: str | None, **tables: DataFrame) -> None:
    if out_dir:
        for name, df in tables.items():
            df.write.parquet(f"{out_dir}/{name}")


def _order_patches(t: Tables) -> DataFrame:
    patches = parse_body(unique_requests(t.edit_requests, "order_patch"), ORDER_PATCH_FIELDS)
    return E.order_patch_reason(t.mp_orders, patches)


def apply_order_edits(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stored orders after hand edits; invalid requests are rejected whole."""
    t = Tables(spark, folder)
    patches = _order_patches(t)
    updated = E.apply_order_patches(t.mp_orders, patches.where(F.col("reason").isNull()))
    _write(out_dir, mp_orders=updated,
           rejected=patches.where(F.col("reason").isNotNull()).select("request_id", "order_id", "reason"))
    return updated.select("order_id", "priority", "order_status", "order_status_updated_at", "internal_notes",
                          "corner_radius_and_notes", "is_round", "default_width_in_inches", "updated_by",
                          "updated_at")


def apply_line_edits(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stored lines after hand edits of fields and flags, each given flag stamping its time."""
    t = Tables(spark, folder)
    patches = E.line_patch_reason(t.mp_lines, parse_body(unique_requests(t.edit_requests, "line_patch"),
                                                         LINE_PATCH_FIELDS))
    updated = E.apply_line_patches(t.mp_lines, patches.where(F.col("reason").isNull()))
    _write(out_dir, mp_lines=updated,
           rejected=patches.where(F.col("reason").isNotNull()).select("request_id", "line_id", "order_id", "reason"))
    return updated.select("line_id", "return_initiated", "return_initiated_updated_at", "return_initiated_reason",
                          "return_initiated_compromised", "safety_claimed", "safety_claimed_updated_at",
                          "other_issues", "other_issue_updated_at", "customer_width_in_inches", "updated_at")


def review_changes(t: Tables) -> DataFrame:
    """Ordered review changes from accepted order patches and valid review-status requests."""
    seq = F.struct("received_at", "request_id")
    conf = (_order_patches(t).where(F.col("reason").isNull() & F.col("b.review_confidence").isNotNull())
            .select("order_id", seq.alias("seq"), "request_id",
                    F.col("b.review_confidence").cast("int").alias("confidence"),
                    F.lit(None).cast("string").alias("status"),
                    F.col("edited_by").alias("updated_by"), F.col("received_at").alias("updated_at")))
    reqs = parse_body(unique_requests(t.edit_requests, "review_status"), REVIEW_STATUS_FIELDS)
    reqs = reqs.where(F.col("b.status").isin(*REVIEW_STATUSES))
    listed = (reqs.select("received_at", "request_id", "edited_by", F.col("b.status").alias("status"),
                          F.explode(F.col("b.order_ids")).alias("raw"))
              .select("received_at", "request_id", "edited_by", "status", F.trim("raw").alias("order_id"))
              .where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
              .dropDuplicates(["request_id", "order_id"])
              .join(t.mp_orders.select("order_id"), "order_id", "left_semi"))
    status = listed.select("order_id", seq.alias("seq"), "request_id",
                           F.lit(None).cast("int").alias("confidence"), "status",
                           F.col("edited_by").alias("updated_by"), F.col("received_at").alias("updated_at"))
    return conf.unionByName(status)


def apply_review_updates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Review intents after confidence and request-status changes."""
    t = Tables(spark, folder)
    table, written = upsert_intents(t.review_intents, review_changes(t))
    _write(out_dir, review_intents=table, written=written)
    return table


def replay_line_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The line table after all feed pages and line edits, applied in the order they happened."""
    t = Tables(spark, folder)
    _, pages, rejected = feed_batch(t.feed_envelopes)
    patches = parse_body(unique_requests(t.edit_requests, "line_patch"), LINE_PATCH_FIELDS)
    lines, judged = replay(t.mp_lines, pages, patches, catalog(t))
    _write(out_dir, mp_lines=lines.drop("edits"), rejected_pages=rejected,
           rejected_patches=judged.where("reason is not null").select("request_id", "line_id", "order_id", "reason"))
    return lines.select("line_id", "order_id", "sku", "default_width_in_inches", "default_length_in_mm", "is_round",
                        "customer_width_in_inches", "corner_radius_and_notes", "return_initiated", "return_initiated_updated_at",
                        "safety_claimed", "edits")
