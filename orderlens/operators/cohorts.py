"""How the return rate of each month's orders builds up over the months after the order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.functions import columns as C
from orderlens.functions.periods import IST_OFFSET_MINUTES, local_date


def month_number(ts: Column, offset_minutes: int) -> Column:
    """Months since year 0 of an instant's local calendar month."""
    day = local_date(ts, offset_minutes)
    return F.year(day) * 12 + F.month(day) - 1


def return_cohorts(orders: DataFrame, lines: DataFrame, last_year: int, last_month: int,
                   offset_minutes: int = IST_OFFSET_MINUTES) -> DataFrame:
    """Per month of orders and month after it, up to the last month: orders, those returned by then, and their share.

    An order counts as returned from the earliest time one of its real lines was flagged. A
    month without returns has a row too, so ``returned`` never falls along a cohort.
    """
    last = last_year * 12 + last_month - 1
    placed = (orders.select("order_id", C.order_time().alias("t")).withColumn("cohort", month_number(F.col("t"), offset_minutes))
              .where(F.col("cohort") <= last))
    flagged = (lines.where(C.real_line() & C.flag("return_initiated"))
               .select("order_id", F.coalesce("return_initiated_updated_at", "updated_at").alias("_at"))
               .join(placed.select("order_id", "t"), "order_id")
               .groupBy("order_id").agg(F.min(F.coalesce("_at", "t")).alias("returned_at")))
    returned_in = month_number(F.col("returned_at"), offset_minutes)
    age = F.when(returned_in <= last, F.greatest(returned_in - F.col("cohort"), F.lit(0)))
    # From here on there is one row per pair of months.
    counts = (placed.join(flagged, "order_id", "left").groupBy("cohort", age.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n")))
    sizes = counts.groupBy("cohort").agg(F.sum("n").alias("orders"))
    grid = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))))
    so_far = Window.partitionBy("cohort").orderBy("months_since")
    filled = grid.join(counts, ["cohort", "months_since"], "left")
    returned = F.coalesce(F.sum("n").over(so_far), F.lit(0))
    year, month = F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1
    return (filled.withColumn("returned", returned)
            .select(F.format_string("%04d-%02d", year, month).alias("cohort"), F.col("months_since").cast("int").alias("months_since"),
                    "orders", "returned", C.rate("returned", "orders").alias("return_rate")))
