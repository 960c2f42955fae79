"""Readers for the stored tables.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy: Catalyst prunes the columns a job does not use and pushes its filters
into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

TABLE_NAMES = (
    "feed_envelopes", "mp_orders", "mp_lines", "review_intents", "sku_sheet",
    "priority_rules", "state_followups", "direct_orders", "direct_items",
    "edit_requests", "courier_replies", "pickup_pages",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Path under which a file stream finds every file of one stored table.

    A table is one file or a folder of files. A stream takes a plain path only if it is a folder;
    a pattern that matches just the table's name serves both.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


@dataclass
class Tables:
    """Lazily opened tables of one folder, read once per job."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def live_direct_orders(self) -> DataFrame:
        """Direct orders that are not soft-deleted."""
        return self.direct_orders.where(F.col("deleted_at").isNull())
