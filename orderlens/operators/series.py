"""Day spines and zero-filled time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.functions.periods import DayRange, day_key, day_label


def day_spine(spark: SparkSession, rng: DayRange) -> DataFrame:
    """One row per day of the range: ``day`` (date)."""
    return (spark.range(rng.n_days)
            .select(F.date_add(F.lit(rng.first), F.col("id").cast("int")).alias("day")))


def daily_counts(spark: SparkSession, events: DataFrame, rng: DayRange, day_col: str,
                 measures: dict[str, object]) -> DataFrame:
    """Aggregate ``events`` per day of the range and zero-fill missing days.

    ``measures`` maps output names to aggregate expressions. Days outside the
    range are dropped. The per-day aggregate holds at most one row per day of
    the range, so broadcasting it to the spine is bounded by the range length.
    """
    per_day = (events.where(rng.contains_date(F.col(day_col)))
               .groupBy(F.col(day_col).alias("day"))
               .agg(*[expr.alias(name) for name, expr in measures.items()]))
    out = day_spine(spark, rng).join(F.broadcast(per_day), "day", "left")
    cols = [F.coalesce(F.col(name), F.lit(0)).cast(per_day.schema[name].dataType).alias(name)
            for name in measures]
    return out.select("day", *cols)


def with_day_text(daily: DataFrame, label: bool = True) -> DataFrame:
    """Replace the ``day`` date with its ``yyyy-MM-dd`` key (and ``dd MMM`` label)."""
    extra = [day_label(F.col("day")).alias("label")] if label else []
    rest = [c for c in daily.columns if c != "day"]
    return daily.select(day_key(F.col("day")).alias("day"), *extra, *rest).orderBy("day")


def rebucket(daily: DataFrame, grain: str, value_cols: Sequence[str]) -> DataFrame:
    """Sum a zero-filled day series into Monday weeks or calendar months.

    ``grain`` is ``week`` (key = the Monday, ``yyyy-MM-dd``, label ``dd MMM``;
    the first key may fall before the range) or ``month`` (key ``yyyy-MM``,
    label ``MMM yyyy``). Totals are kept.
    """
    if grain == "week":
        start = F.date_trunc("week", F.col("day")).cast("date")
        key, lab = F.date_format(start, "yyyy-MM-dd"), F.date_format(start, "dd MMM")
        name = "week"
    elif grain == "month":
        start = F.trunc(F.col("day"), "month")
        key, lab = F.date_format(start, "yyyy-MM"), F.date_format(start, "MMM yyyy")
        name = "month"
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return (daily.groupBy(key.alias(name), lab.alias("label"))
            .agg(*[F.sum(c).cast("long").alias(c) for c in value_cols])
            .orderBy(name))
