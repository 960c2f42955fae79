"""Ranking, top-k and chart-slice helpers that stay distributed.

A window with ``orderBy`` but no ``partitionBy`` moves a whole table into one
task. ``ordered_rank`` numbers rows of a total order without doing that: the
rows are range-partitioned on the sort key, each partition is sorted and
numbered locally and written once to the shared folder, and a per-partition
offset (one row per partition, so its size is bounded by the partition count)
is added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.operators.joins import shuffled
from orderlens.session import materialize

_PART = "_rank_part"
_LOCAL = "_rank_local"


def _range_partitioned(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``. Without a count, adaptive execution sizes the partitions; it only
    merges neighbouring ranges, so partition ids stay in sort order."""
    return df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)


def ordered_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                 partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, of type ``dtype``.

    ``order`` must be a total order (end it with a unique key); ties would
    make the numbering depend on shuffle arrival order.
    """
    ordered = _range_partitioned(df, order, partitions).sortWithinPartitions(*order)
    tagged = (ordered
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)))
    # Range boundaries come from sampling, so two evaluations of the plan may
    # cut the rows differently. Writing the numbered rows once makes the
    # partition sizes and the local numbers come from the same cut, and the
    # written copy survives the loss of an executor.
    tagged = materialize(tagged, "ranked")
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets holds one row per partition: a bounded broadcast.
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col("_offset") + F.col(_LOCAL) + 1).cast(dtype))
            .drop(_PART, _LOCAL, "_offset"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of at
    most ``k`` rows per partition, so the window over the result sees at most
    ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_with_others(slices: DataFrame, label_col: str, value_col: str, n: int,
                      others: str = "Others") -> DataFrame:
    """Chart slices: the ``n`` largest, then one ``Others`` row with the rest.

    Slices sort by value desc, then label. ``Others`` holds the sum of the
    remaining values and appears only when that sum is positive. ``n <= 0``
    keeps every slice. The result has ``rank``, ``label_col`` and ``value_col``.
    """
    order = [F.col(value_col).desc(), F.col(label_col).asc()]
    if n <= 0:
        return ordered_rank(slices, order).select("rank", label_col, value_col)
    top = top_k(slices, order, n).select("rank", label_col, value_col)
    # The anti join's right side holds at most n labels.
    rest = (slices.join(F.broadcast(top.select(label_col)), label_col, "left_anti")
            .agg(F.sum(value_col).alias(value_col))
            .where(F.col(value_col) > 0)
            .select(F.lit(n + 1).alias("rank"), F.lit(others).alias(label_col),
                    F.col(value_col).cast(slices.schema[value_col].dataType).alias(value_col)))
    return top.unionByName(rest)


def running_totals(df: DataFrame, order: Sequence[Column], sums: dict[str, Column] | None = None,
                   maxes: dict[str, Column] | None = None, partitions: int | None = None,
                   group_by: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running sums and running maxima over a total order, without one-task windows.

    With ``group_by``, the totals restart for each group. Rows are
    range-partitioned on the group keys and ``order`` and written once (as in
    ``ordered_rank``), so even a group holding most rows is spread over many
    partitions. Each partition computes its local running values with a window
    over that partition only, and an offset table (one row per partition and
    group) carries the totals of the group's rows in earlier partitions.
    Running maxima skip NULLs and are NULL until the first non-NULL value.
    """
    sums, maxes, keys = sums or {}, maxes or {}, list(group_by)
    inputs = [c.alias(f"_in_{k}") for k, c in {**sums, **maxes}.items()]
    ordered = _range_partitioned(df.select("*", *inputs), [F.col(k).asc() for k in keys] + list(order), partitions)
    tagged = materialize(ordered.withColumn(_PART, F.spark_partition_id()), "scanned")
    upto = (Window.partitionBy(_PART, *keys).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.select("*", *[F.sum(f"_in_{k}").over(upto).alias(f"_ls_{k}") for k in sums],
                          *[F.max(f"_in_{k}").over(upto).alias(f"_lm_{k}") for k in maxes])
    totals = tagged.groupBy(_PART, *keys).agg(*[F.sum(f"_in_{k}").alias(f"_ts_{k}") for k in sums],
                                              *[F.max(f"_in_{k}").alias(f"_tm_{k}") for k in maxes],
                                              F.count(F.lit(1)).alias("_rows"))
    # One row per partition a group spans, so each group's window here is short.
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *keys,
                            *[F.coalesce(F.sum(f"_ts_{k}").over(before), F.lit(0)).alias(f"_os_{k}") for k in sums],
                            *[F.max(f"_tm_{k}").over(before).alias(f"_om_{k}") for k in maxes])
    # Without groups the offsets hold one row per partition: a bounded broadcast.
    out = local.join(F.broadcast(offsets) if not keys else shuffled(offsets), [_PART, *keys])
    for k in sums:
        out = out.withColumn(k, F.coalesce(F.col(f"_ls_{k}"), F.lit(0)) + F.col(f"_os_{k}"))
    for k in maxes:
        out = out.withColumn(k, F.greatest(F.col(f"_lm_{k}"), F.col(f"_om_{k}")))
    helpers = [c for c in out.columns if c.startswith(("_in_", "_ls_", "_lm_", "_os_", "_om_"))] + [_PART]
    return out.drop(*helpers)
