"""Size-checked broadcast of lookup tables, and joins with tables that grow.

Lookup tables here (the catalogue, the priority rules, the state list) are
hand-maintained configuration and small in practice, but their size is data.
``broadcast_if_small`` counts the rows first and hints a broadcast only under
a limit; beyond it the join is left to Spark, which plans a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows of a lookup table that may be copied to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a join side that Spark shuffles, however small it looks.

    For tables that grow with the orders. Spark judges a few columns of a compressed table far below
    their size in memory, so it would gather millions of ids on the driver to copy them to every task.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    # limit + count stops reading as soon as the limit is passed.
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
