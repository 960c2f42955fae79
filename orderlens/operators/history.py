"""What the feed showed about an order over time, as periods that touch and never overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

TRACKED = ("order_status_id", "confirmed", "date_confirmed", "payment_done", "phone")


def order_history(fed: DataFrame) -> DataFrame:
    """Periods of equal tracked values per order, from all its fed versions (``ingest.feed_orders`` rows).

    Of versions fetched at the same time the last one counts. Neighbouring versions that
    are equal in all tracked columns, NULL equal to NULL, form one period; it ends where the next begins,
    the last one is open (``valid_to`` NULL). Versions without an order id are left out.
    """
    values = F.struct(*TRACKED)
    shown = (fed.where("order_id is not null").groupBy("order_id", F.col("seq.fetched_at").alias("valid_from"))
             .agg(F.max_by(values, "seq").alias("v")))
    # An order has as many rows here as pages showed it.
    in_time = Window.partitionBy("order_id").orderBy("valid_from")
    starts = (shown.withColumn("_before", F.lag(F.struct("v")).over(in_time))
              .where(~F.struct("v").eqNullSafe(F.col("_before"))))
    return starts.select("order_id", F.row_number().over(in_time).alias("version"), "valid_from",
                         F.lead("valid_from").over(in_time).alias("valid_to"), "v.*")
