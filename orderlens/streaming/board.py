"""A live board over the order feed: orders and payments per day and feed status.

The stream keeps each order's newest version as state. A newer version gives two changes:
the row that the order leaves loses it, the row that it enters gains it. Versions are
compared by fetched time, envelope and place in it, so the order in which pages arrive
doesn't matter, and a replayed page changes nothing. After every batch the board of the
batch before plus the batch's changes is written as a new version, under the batch's id:
a batch that is run again after a stop writes the same version again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens.functions.periods import IST_OFFSET_MINUTES, local_date
from orderlens.sources.feed import order_elements, parse_envelopes
from orderlens.streaming.sync import FEED_SCHEMA

VERSION = ["fetched", "envelope_id", "pos"]
PLACE = ["order_day", "order_status_id", "paid"]
STATE = "fetched long, envelope_id long, pos int, order_day string, order_status_id long, paid double"
CHANGES = "order_day string, order_status_id long, orders long, paid double"


def order_versions(envelopes: DataFrame, offset_minutes: int = IST_OFFSET_MINUTES) -> DataFrame:
    """Each fed version of an order, with its row of the board. Absent numbers count as 0, elements without an id are left out."""
    confirmed, added = (F.nullif(F.coalesce(F.col(f"o.{c}"), F.lit(0)), F.lit(0)) for c in ("date_confirmed", "date_add"))
    day = local_date(F.timestamp_seconds(F.coalesce(confirmed, added)), offset_minutes)
    return (order_elements(parse_envelopes(envelopes)).where("o.external_order_id <> ''")
            .select(F.col("o.external_order_id").alias("order_id"), F.unix_micros("fetched_at").alias("fetched"), "envelope_id",
                    "pos", day.cast("string").alias("order_day"),
                    F.coalesce("o.order_status_id", F.lit(0)).alias("order_status_id"),
                    F.coalesce("o.payment_done", F.lit(0.0)).alias("paid")))


def _changes(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What an order's new versions change on the board."""
    old = new = state.get if state.exists else None
    for part in parts:
        for row in part[[*VERSION, *PLACE]].itertuples(index=False, name=None):
            if new is None or row[:3] > new[:3]:
                new = row
    if new is old:
        return
    state.update(new)
    rows = [(new[3], new[4], 1, new[5])] + ([(old[3], old[4], -1, -old[5])] if old else [])
    yield pd.DataFrame(rows, columns=["order_day", "order_status_id", "orders", "paid"])


def board_changes(versions: DataFrame) -> DataFrame:
    """The changes of the board (a stream) that a stream of order versions makes."""
    return versions.groupBy("order_id").applyInPandasWithState(_changes, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)


def start_board(spark: SparkSession, feed_dir: str, work_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, available_now: bool = True,
                processing_time: str = "1 minute") -> StreamingQuery:
    """Start the board over the feed pages in ``feed_dir``; progress, state and boards live under ``work_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(changes: DataFrame, batch: int) -> None:
        rows = changes.withColumn("order_day", F.col("order_day").cast("date"))
        if batch:
            rows = rows.unionByName(spark.read.parquet(f"{work_dir}/board/version={batch - 1}"))
        (rows.groupBy("order_day", "order_status_id").agg(F.sum("orders").alias("orders"), F.sum("paid").alias("paid"))
         .where("orders > 0").write.mode("overwrite").parquet(f"{work_dir}/board/version={batch}"))

    writer = (board_changes(order_versions(reader.parquet(feed_dir))).writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def current_board(spark: SparkSession, work_dir: str) -> DataFrame:
    """The board after the last finished batch: order_day, order_status_id, orders and paid."""
    boards = spark.read.schema("order_day date, order_status_id long, orders long, paid double, version long").parquet(f"{work_dir}/board")
    return boards.where(F.col("version") == boards.agg(F.max("version")).scalar()).drop("version")
