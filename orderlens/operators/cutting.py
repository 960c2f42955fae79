"""The covers still to be cut, with their final size, most urgent first within a material."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.functions import columns as C
from orderlens.operators.ingest import PRIORITY_ORDER
from orderlens.operators.ranking import running_totals
from orderlens.sources.catalog import INCH_TO_MM

# Pairs of size columns in the order they are tried, and their unit in mm.
SIZES = (("customer_{}_in_mm", 1.0), ("customer_{}_in_inches", INCH_TO_MM), ("default_{}_in_mm", 1.0),
         ("default_{}_in_inches", INCH_TO_MM))


def final_size() -> Column:
    """Width and length in mm from the first pair with both values positive; NULL when there is none."""
    pairs = []
    for name, unit in SIZES:
        width, length = F.col(name.format("width")), F.col(name.format("length"))
        pairs.append(F.when((width > 0) & (length > 0), F.struct((width * unit).alias("width_mm"), (length * unit).alias("length_mm"))))
    return F.coalesce(*pairs)


def cut_list(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per real line of received orders, ranked by priority and age within its thickness.

    There are only a few thicknesses, so ranks are running counts over sorted ranges of
    lines; no task holds a whole thickness.
    """
    urgency = F.coalesce(F.array_position(F.array(*map(F.lit, PRIORITY_ORDER)), F.lower(F.trim("priority"))), F.lit(0))
    waiting = orders.where("order_status = 'received'").select(
        "order_id", F.when(urgency == 0, len(PRIORITY_ORDER) + 1).otherwise(urgency).alias("_urgency"), C.order_time().alias("_t"))
    pieces = F.when(F.coalesce("quantity", F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("quantity"))
    covers = lines.where(C.real_line()).select(
        "line_id", "order_id", C.thickness_label().alias("thickness"), final_size().alias("_size"), "is_round", pieces.alias("pieces"),
        C.nonblank_trim("corner_radius_and_notes").alias("notes")).join(waiting, "order_id")
    ranked = running_totals(covers, [F.col(c).asc() for c in ("_urgency", "_t", "order_id", "line_id")],
                            sums={"cut_rank": F.lit(1).cast("long")}, group_by=["thickness"])
    return ranked.select("line_id", "order_id", "thickness", "cut_rank", "_size.width_mm", "_size.length_mm", "is_round", "pieces",
                         (F.col("_size.width_mm") * F.col("_size.length_mm") * F.col("pieces") / 1_000_000).alias("area_m2"), "notes")


def material_needs(cuts: DataFrame) -> DataFrame:
    """Pieces and area still to be cut per thickness, and how many lines lack a size."""
    return cuts.groupBy("thickness").agg(F.sum("pieces").alias("pieces"), F.sum("area_m2").alias("area_m2"),
                                         F.count_if(F.col("width_mm").isNull()).alias("lines_without_size"))
