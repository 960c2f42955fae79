"""Feed pages and hand edits of order lines replayed as one log, each entry judged by the state it meets.

A page always applies, so a line's feed columns come from its last page. A patch applies
only to a line that exists by then under the patch's order; that is decided by the last page
before it (or the stored line), a running maximum along the line's entries. What is left is one
aggregation per line, without replaying entries one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlens.operators import ingest as I
from orderlens.operators.edits import apply_line_patches
from orderlens.operators.ranking import running_totals

# Columns that both pages and patches set: the later one counts.
SHARED = ("thickness", "is_round")


def judge_patches(stored: DataFrame, pages: DataFrame, patches: DataFrame) -> DataFrame:
    """``patches`` with ``reason``: NULL if the patch applies, else unknown_line or order_mismatch.

    ``stored``: line_id, order_id. ``pages``: line_id, order_id, seq of every fed version.
    At equal times pages come before patches.
    """
    edited = patches.select("line_id").distinct()
    known = pages.select("line_id", F.col("seq.fetched_at").alias("at"), F.lit(0).alias("kind"),
                         F.col("seq.envelope_id").alias("id"), F.col("seq.pos").alias("pos"), F.col("order_id").alias("owner"))
    asked = patches.select("line_id", F.col("received_at").alias("at"), F.lit(1).alias("kind"), F.col("request_id").alias("id"),
                           F.lit(0).alias("pos"))
    log = known.join(edited, "line_id", "left_semi").unionByName(asked, allowMissingColumns=True)
    order = [F.col(c).asc() for c in ("at", "kind", "id", "pos", "owner")]
    place = F.struct("at", "kind", "id", "pos", "owner")
    met = running_totals(log, order, maxes={"_met": F.when(F.col("kind") == 0, place)}, group_by=["line_id"])
    met = met.where("kind = 1").select(F.col("id").alias("request_id"), F.col("_met.owner").alias("_fed"))
    rows = (patches.join(met, "request_id", "left")
            .join(stored.select("line_id", F.col("order_id").alias("_stored")), "line_id", "left"))
    owner = F.coalesce("_fed", "_stored")
    reason = (F.when(owner.isNull(), F.lit("unknown_line"))
              .when(~owner.eqNullSafe(F.col("order_id")), F.lit("order_mismatch")))
    return rows.withColumn("reason", reason).drop("_fed", "_stored")


def replay(stored: DataFrame, pages: DataFrame, patches: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines after the whole log, patches with the reason of each rejected one).

    ``pages`` are feed lines (``ingest.feed_lines``), ``patches`` parsed line patches, one row per
    request. Lines carry ``edits``, the number of patches applied in this replay.
    """
    pages = pages.where("line_id is not null and order_id is not null")
    patches = judge_patches(stored.select("line_id", "order_id"), pages, patches)
    times = pages.groupBy("line_id").agg(F.min("seq.fetched_at").alias("_first_page"), F.max("seq.fetched_at").alias("_last_page"))
    accepted = patches.where("reason is null").drop("reason").join(times.select("line_id", "_last_page"), "line_id", "left")
    stands = F.col("_last_page").isNull() | (F.col("received_at") >= F.col("_last_page"))
    accepted = accepted.withColumn("b", F.struct(*[
        F.when(stands, F.col(f"b.{c}")).alias(c) if c in SHARED else F.col(f"b.{c}").alias(c)
        for c in accepted.schema["b"].dataType.names]))

    fed = I.merge_lines(stored, pages, catalog, None).join(times, "line_id", "left")
    fed = (fed.withColumn("created_at", F.coalesce("created_at", "_first_page"))
           .withColumn("updated_at", F.coalesce("_last_page", "updated_at")))
    lines = apply_line_patches(fed, accepted)
    # A line's last entry may be a page that came after its last patch.
    lines = lines.withColumn("updated_at", F.greatest("updated_at", "_last_page")).drop("_first_page", "_last_page")
    edits = accepted.groupBy("line_id").agg(F.count(F.lit(1)).alias("edits"))
    return (lines.join(edits, "line_id", "left").withColumn("edits", F.coalesce("edits", F.lit(0).cast("long"))), patches)
