"""Operations dashboard: recent activity over overlapping periods, daily
trends over the chart range, business-day risk and four top-seven charts.

Overlapping periods are handled without a join: each event row carries the
array of period bounds and ``explode(filter(...))`` emits one row per period
containing it, so an event is copied at most once per period.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlens.functions import columns as C
from orderlens.functions.periods import DayRange, coalesce_in_range
from orderlens.operators.ranking import top_k, top_n_with_others
from orderlens.operators.series import daily_counts, with_day_text


@dataclass(frozen=True)
class Period:
    """A named half-open interval ``[start, end)`` of instants."""

    name: str
    start: datetime
    end: datetime
    label: str | None = None


def recent_periods(as_of: datetime, offset_minutes: int = 330) -> list[Period]:
    """Today, yesterday and the last 3, 7, 15 and 30 local days up to ``as_of``."""
    shift = timedelta(minutes=offset_minutes)
    local = as_of + shift
    today = datetime(local.year, local.month, local.day, tzinfo=as_of.tzinfo) - shift
    day = timedelta(days=1)
    return [
        Period("today", today, as_of),
        Period("yesterday", today - day, today),
        Period("last_3_days", today - 2 * day, as_of),
        Period("last_7_days", today - 6 * day, as_of),
        Period("last_15_days", today - 14 * day, as_of),
        Period("last_30_days", today - 29 * day, as_of),
    ]


def business_days(as_of: datetime, days: int = 7, start_minutes_local: int = 13 * 60 + 30,
                  offset_minutes: int = 330) -> list[Period]:
    """The last ``days`` business days, newest first; the newest ends at ``as_of``.

    A business day starts at ``start_minutes_local`` past local midnight. Keys
    are the local start as ``yyyy-MM-dd-HHmm``; labels are ``Today``,
    ``Yesterday`` or ``dd MMM`` of the local start plus twelve hours.
    """
    shift = timedelta(minutes=offset_minutes)
    local = as_of + shift
    start_local = datetime(local.year, local.month, local.day, tzinfo=as_of.tzinfo) + timedelta(
        minutes=start_minutes_local)
    if start_local > local:
        start_local -= timedelta(days=1)
    out = []
    for i in range(days):
        s_local = start_local - timedelta(days=i)
        start = s_local - shift
        end = as_of if i == 0 else start + timedelta(days=1)
        name = "Today" if i == 0 else "Yesterday" if i == 1 else (s_local + timedelta(hours=12)).strftime("%d %b")
        out.append(Period(s_local.strftime("%Y-%m-%d-%H%M"), start, end, name))
    return out


def _periods_frame(spark: SparkSession, periods: list[Period]) -> DataFrame:
    rows = [(i, p.name, p.label) for i, p in enumerate(periods)]
    return spark.createDataFrame(rows, "ord INT, period STRING, label STRING")


def explode_periods(df: DataFrame, ts: Column, periods: list[Period]) -> DataFrame:
    """One output row per (row, period containing ``ts``), with the period name."""
    bounds = F.array(*[F.struct(F.lit(p.name).alias("name"), F.lit(p.start).alias("s"), F.lit(p.end).alias("e"))
                       for p in periods])
    hit = F.filter(bounds, lambda p: (ts >= p["s"]) & (ts < p["e"]))
    return df.withColumn("_p", F.explode(hit)).withColumn("period", F.col("_p.name")).drop("_p")


def _span(periods: list[Period]) -> tuple[datetime, datetime]:
    return min(p.start for p in periods), max(p.end for p in periods)


FLAG_EVENTS = (("returns", "return_initiated", "return_initiated_updated_at"),
               ("claims", "safety_claimed", "safety_claimed_updated_at"),
               ("issues", "other_issues", "other_issue_updated_at"))


def activity_events(orders: DataFrame, lines: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``(metric, ts, order_id)``: order placements and flag events in ``[start, end)``.

    Flag events come from every line, discount lines included, at the flag's
    own time.
    """
    s, e = F.lit(start), F.lit(end)
    placed = (orders.where(coalesce_in_range(F.col("date_confirmed"), F.col("date_add"), start, end))
              .select(F.lit("orders").alias("metric"), C.order_time().alias("ts"), "order_id"))
    out = placed
    for metric, flag_col, time_col in FLAG_EVENTS:
        ev = (lines.where(F.col(flag_col) & (F.col(time_col) >= s) & (F.col(time_col) < e))
              .select(F.lit(metric).alias("metric"), F.col(time_col).alias("ts"), "order_id"))
        out = out.unionByName(ev)
    return out


METRICS = ("orders", "returns", "claims", "issues")


def _distinct_orders_per(events: DataFrame, key: str) -> DataFrame:
    """Distinct orders per ``key`` and metric, as one column per metric."""
    distinct = events.select(key, "metric", "order_id").distinct()
    return distinct.groupBy(key).agg(*[F.count_if(F.col("metric") == m).alias(m) for m in METRICS])


def period_activity(orders: DataFrame, lines: DataFrame, as_of: datetime, offset_minutes: int = 330) -> DataFrame:
    periods = recent_periods(as_of, offset_minutes)
    start, end = _span(periods)
    events = explode_periods(activity_events(orders, lines, start, end), F.col("ts"), periods)
    per = _distinct_orders_per(events, "period")
    spark = orders.sparkSession
    # One row per period: a bounded broadcast.
    out = _periods_frame(spark, periods).join(F.broadcast(per), "period", "left")
    return out.orderBy("ord").select("period", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in METRICS])


def _missing_inputs() -> Column:
    return (F.col("customer_width_in_inches").isNull() & F.col("customer_length_in_inches").isNull()
            & C.blank("corner_radius_and_notes"))


def _incomplete_inputs() -> Column:
    return (F.col("customer_width_in_inches").isNull() | F.col("customer_length_in_inches").isNull()
            | C.blank("corner_radius_and_notes"))


def _real_lines_of_orders_in(orders: DataFrame, lines: DataFrame, start: datetime, end: datetime) -> DataFrame:
    o = (orders.where(coalesce_in_range(F.col("date_confirmed"), F.col("date_add"), start, end))
         .select("order_id", C.order_time().alias("t")))
    return lines.where(C.real_line()).join(o, "order_id")


def period_missing_inputs(orders: DataFrame, lines: DataFrame, as_of: datetime,
                          offset_minutes: int = 330) -> DataFrame:
    periods = recent_periods(as_of, offset_minutes)
    start, end = _span(periods)
    rows = explode_periods(_real_lines_of_orders_in(orders, lines, start, end), F.col("t"), periods)
    per = rows.groupBy("period").agg(F.count_if(_missing_inputs()).alias("missing_lines"),
                                     F.count(F.lit(1)).alias("total_lines"))
    # One row per period: a bounded broadcast.
    out = _periods_frame(orders.sparkSession, periods).join(F.broadcast(per), "period", "left")
    return (out.orderBy("ord")
            .select("period", F.coalesce("missing_lines", F.lit(0)).alias("missing_lines"),
                    F.coalesce("total_lines", F.lit(0)).alias("total_lines"))
            .withColumn("missing_rate", C.rate("missing_lines", "total_lines")))


def daily_activity(orders: DataFrame, lines: DataFrame, rng: DayRange) -> DataFrame:
    events = activity_events(orders, lines, rng.start, rng.end).withColumn("d", rng.local_date(F.col("ts")))
    per = _distinct_orders_per(events, "d")
    daily = daily_counts(orders.sparkSession, per, rng, "d", {m: F.sum(m).cast("long") for m in METRICS})
    return with_day_text(daily)


def daily_incomplete_lines(orders: DataFrame, lines: DataFrame, rng: DayRange) -> DataFrame:
    rows = _real_lines_of_orders_in(orders, lines, rng.start, rng.end).withColumn("d", rng.local_date(F.col("t")))
    daily = daily_counts(orders.sparkSession, rows, rng, "d", {
        "incomplete_lines": F.count_if(_incomplete_inputs()), "total_lines": F.count(F.lit(1))})
    return with_day_text(daily.withColumn("rate", C.rate("incomplete_lines", "total_lines")), label=False)


def business_day_risk(orders: DataFrame, lines: DataFrame, as_of: datetime, days: int = 7,
                      offset_minutes: int = 330) -> DataFrame:
    """Lines missing customer inputs per order, per business day (may exceed 100)."""
    periods = business_days(as_of, days, offset_minutes=offset_minutes)
    start, end = _span(periods)
    o = (orders.where(coalesce_in_range(F.col("date_confirmed"), F.col("date_add"), start, end))
         .select("order_id", C.order_time().alias("t")))
    o = explode_periods(o, F.col("t"), periods)
    per_order = o.groupBy("period").agg(F.count(F.lit(1)).alias("orders"))
    missing = (lines.where(C.real_line() & _missing_inputs()).join(o, "order_id")
               .groupBy("period").agg(F.count(F.lit(1)).alias("missing_lines")))
    # One row per business day: bounded broadcasts.
    out = (_periods_frame(orders.sparkSession, periods)
           .join(F.broadcast(per_order), "period", "left")
           .join(F.broadcast(missing), "period", "left"))
    return (out.orderBy("ord")
            .select(F.col("period").alias("key"), "label",
                    F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("missing_lines", F.lit(0)).alias("missing_lines"))
            .withColumn("risk", C.rate("missing_lines", "orders")))


def location_label() -> Column:
    """``city / state`` of trimmed non-blank parts, else ``Unknown``."""
    both = F.concat_ws(" / ", C.nonblank_trim("delivery_city"), C.nonblank_trim("delivery_state"))
    return F.when(both == "", F.lit("Unknown")).otherwise(both)


def _orders_in(orders: DataFrame, rng: DayRange) -> DataFrame:
    return orders.where(coalesce_in_range(F.col("date_confirmed"), F.col("date_add"), rng.start, rng.end))


def orders_by_location(orders: DataFrame, rng: DayRange, n: int = 7) -> DataFrame:
    per = _orders_in(orders, rng).groupBy(location_label().alias("label")).agg(F.count(F.lit(1)).alias("orders"))
    return top_n_with_others(per, "label", "orders", n)


def lines_by_thickness(orders: DataFrame, lines: DataFrame, rng: DayRange, n: int = 7) -> DataFrame:
    rows = _real_lines_of_orders_in(orders, lines, rng.start, rng.end)
    per = rows.groupBy(C.label("thickness", "Unknown").alias("label")).agg(F.count(F.lit(1)).alias("lines"))
    return top_n_with_others(per, "label", "lines", n)


def units_by_sku(orders: DataFrame, lines: DataFrame, rng: DayRange, n: int = 7) -> DataFrame:
    """Units per SKU label, ranked on the raw sum, shown rounded half away from zero."""
    rows = _real_lines_of_orders_in(orders, lines, rng.start, rng.end)
    per = (rows.groupBy(C.label("sku", "Unknown").alias("label"))
           .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("raw"))
           .where(F.col("raw") > 0)
           .withColumn("units", F.round("raw").cast("long")))
    order = [F.col("raw").desc(), F.col("label").asc()]
    top = top_k(per, order, n)
    # The anti join's right side holds at most n labels.
    rest = (per.join(F.broadcast(top.select("label")), "label", "left_anti")
            .agg(F.sum("units").alias("units")).where(F.col("units") > 0)
            .select(F.lit(n + 1).alias("rank"), F.lit("Others").alias("label"), F.col("units").cast("long")))
    return top.select("rank", "label", "units").unionByName(rest)


def returns_by_location(orders: DataFrame, lines: DataFrame, rng: DayRange, n: int = 7) -> DataFrame:
    t = F.col("return_initiated_updated_at")
    hits = lines.where(F.col("return_initiated") & (t >= F.lit(rng.start)) & (t < F.lit(rng.end))).select("order_id")
    per = (orders.join(hits, "order_id", "left_semi")
           .groupBy(location_label().alias("label")).agg(F.count(F.lit(1)).alias("orders")))
    return top_n_with_others(per, "label", "orders", n)
