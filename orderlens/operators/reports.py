"""Executive, returns and safety-claims panels over the order rollup.

The returns and claims dashboards have the same shape; each panel takes a
``FlagKind`` saying which line flag it counts. Panels read either the rollup
(one row per scoped order) or the scoped real lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.functions import columns as C
from orderlens.functions.periods import DayRange, local_date
from orderlens.operators.ranking import ordered_rank, top_k
from orderlens.operators.series import daily_counts, rebucket, with_day_text


@dataclass(frozen=True)
class FlagKind:
    """Which line flag a returns-or-claims panel counts."""

    line_flag: str        # flag column on mp_lines
    order_flag: str       # matching boolean column of the rollup
    event_at: str         # rollup column with the order's first event time
    last_updated: str     # rollup column with the order's latest activity
    count_name: str       # output name of the flagged-order count


RETURNS = FlagKind("return_initiated", "returned", "return_at", "return_last_updated", "returns")
CLAIMS = FlagKind("safety_claimed", "claimed", "claim_at", "claim_last_updated", "claims")


def _count_if(cond) -> F.Column:
    return F.count_if(cond)


# --------------------------------------------------------------------- shared


def rate_by_state(rollup: DataFrame, kind: FlagKind) -> DataFrame:
    """Orders, flagged orders and rate per state label, ranked by flagged, orders, state."""
    n = kind.count_name
    per_state = (rollup.groupBy("state")
                 .agg(F.count(F.lit(1)).alias("orders"), _count_if(F.col(kind.order_flag)).alias(n))
                 .withColumn("rate", C.rate(n, "orders")))
    ranked = ordered_rank(per_state, [F.col(n).desc(), F.col("orders").desc(), F.col("state").asc()])
    return ranked.select("rank", "state", "orders", n, "rate")


def _standard_thickness_rows(spark: SparkSession) -> DataFrame:
    rows = [(i, key, lab) for i, (key, lab) in enumerate(C.STANDARD_THICKNESSES, start=1)]
    return spark.createDataFrame(rows, "rank INT, key STRING, thickness STRING")


def rate_by_thickness(real_lines: DataFrame, kind: FlagKind) -> DataFrame:
    """Per standard thickness: distinct orders, distinct flagged orders, rate; four rows."""
    n = kind.count_name
    keys = [k for k, _ in C.STANDARD_THICKNESSES]
    per_order = (real_lines.select("order_id", C.thickness_key().alias("key"), C.flag(kind.line_flag).alias("f"))
                 .where(F.col("key").isin(keys))
                 .groupBy("key", "order_id").agg(F.bool_or("f").alias("f")))
    per_key = per_order.groupBy("key").agg(F.count(F.lit(1)).alias("orders"), _count_if(F.col("f")).alias(n))
    spark = real_lines.sparkSession
    # At most four keys survive the filter: a bounded broadcast.
    out = _standard_thickness_rows(spark).join(F.broadcast(per_key), "key", "left")
    return (out.select("rank", "thickness",
                       F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                       F.coalesce(n, F.lit(0)).cast("long").alias(n))
            .withColumn("rate", C.rate(n, "orders"))
            .orderBy("rank"))


def top_cities(rollup: DataFrame, kind: FlagKind, k: int = 20) -> DataFrame:
    """The ``k`` cities with most flagged orders, then city name."""
    n = kind.count_name
    per_city = rollup.where(F.col(kind.order_flag)).groupBy("city").agg(F.count(F.lit(1)).alias(n))
    return top_k(per_city, [F.col(n).desc(), F.col("city").asc()], k).select("rank", "city", n)


def top_products(real_lines: DataFrame, kind: FlagKind, k: int = 20) -> DataFrame:
    """Products with the highest flagged-order rate among those flagged at least once."""
    n = kind.count_name
    per_order = (real_lines.select(C.label("name", "Unnamed product").alias("product"), "order_id",
                                   C.flag(kind.line_flag).alias("f"))
                 .groupBy("product", "order_id").agg(F.bool_or("f").alias("f")))
    per_product = (per_order.groupBy("product")
                   .agg(F.count(F.lit(1)).alias("orders"), _count_if(F.col("f")).alias(n))
                   .where(F.col(n) > 0)
                   .withColumn("rate", C.rate(n, "orders")))
    order = [F.col("rate").desc(), F.col(n).desc(), F.col("orders").desc(), F.col("product").asc()]
    return top_k(per_product, order, k).select("rank", "product", "orders", n, "rate")


def by_status(rollup: DataFrame, kind: FlagKind) -> DataFrame:
    """Flagged orders per stored status (NULL its own row), in workflow order."""
    per = rollup.where(F.col(kind.order_flag)).groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return (per.select(C.status_rank().alias("rank"), "order_status", "orders")
            .orderBy("rank", F.col("order_status").asc_nulls_last()))


def flagged_line_labels(real_lines: DataFrame, kind: FlagKind, text_col: str) -> DataFrame:
    """Flagged real lines per trimmed text value (``Not specified`` when blank)."""
    return (real_lines.where(C.flag(kind.line_flag))
            .groupBy(C.label(text_col, "Not specified").alias("label"))
            .agg(F.count(F.lit(1)).alias("lines")))


def event_trend(rollup: DataFrame, kind: FlagKind, rng: DayRange, grain: str) -> DataFrame:
    """Flagged orders per day of their first event, zero-filled, summed to ``grain``."""
    n = kind.count_name
    events = rollup.where(F.col(kind.order_flag)).select(rng.local_date(F.col(kind.event_at)).alias("d"))
    daily = daily_counts(rollup.sparkSession, events, rng, "d", {n: F.count(F.lit(1))})
    return rebucket(daily, grain, [n])


# -------------------------------------------------------------------- returns


def returns_summary(rollup: DataFrame, rng: DayRange) -> DataFrame:
    flagged = F.col("returned")
    agg = rollup.agg(
        F.count(F.lit(1)).alias("total_orders"),
        _count_if(flagged).alias("flagged"),
        _count_if(F.col("order_status") == "returned").alias("status_returned"),
        _count_if(F.col("compromised")).alias("compromised"),
        _count_if(flagged & F.col("order_status").isNotNull() & (F.col("order_status") != "returned")).alias("pending"),
    )
    return agg.select("*", C.rate("flagged", "total_orders").alias("return_rate"),
                      C.rate("compromised", "flagged").alias("compromise_rate"),
                      (F.col("flagged") / F.lit(float(rng.n_days))).alias("flagged_per_day"))


def compromised_breakdown(rollup: DataFrame) -> DataFrame:
    """Flagged orders as ``Compromised`` and ``Not Compromised``; always two rows."""
    agg = rollup.where(F.col("returned")).agg(
        _count_if(F.col("compromised")).alias("c"), _count_if(~F.col("compromised")).alias("n"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("Compromised").alias("label"), F.col("c").alias("orders")),
        F.struct(F.lit("Not Compromised").alias("label"), F.col("n").alias("orders")))))


def return_details(rollup: DataFrame) -> DataFrame:
    """Every return-flagged order, latest activity first."""
    r = rollup.where(F.col("returned")).select(
        "order_id", "customer", "phone", "state", "city", "products", "thicknesses", "quantity",
        F.coalesce("reasons", F.lit("Not specified")).alias("reasons"),
        F.coalesce("followups", F.lit("Not specified")).alias("followups"),
        "compromised", "order_status", "return_at", F.col("return_last_updated").alias("last_updated"))
    ranked = ordered_rank(r, [F.col("last_updated").desc(), F.col("order_id").asc()])
    return ranked.select("rank", *r.columns)


def pending_returns(rollup: DataFrame) -> DataFrame:
    """Return-flagged orders whose status is set and not yet ``returned``."""
    d = (rollup.where(F.col("returned") & F.col("order_status").isNotNull()
                      & (F.col("order_status") != "returned"))
         .select("order_id", "customer", "phone", "state", "city", "thicknesses", "quantity",
                 F.coalesce("reasons", F.lit("Not specified")).alias("reasons"),
                 F.coalesce("followups", F.lit("Not specified")).alias("followups"),
                 "compromised", "order_status", F.col("return_last_updated").alias("last_updated")))
    ranked = ordered_rank(d, [F.col("last_updated").desc(), F.col("order_id").asc()])
    return ranked.select("rank", *d.columns)


# --------------------------------------------------------------------- claims


def claims_summary(rollup: DataFrame) -> DataFrame:
    returned = F.col("order_status") == "returned"
    agg = rollup.agg(
        F.count(F.lit(1)).alias("total_orders"),
        _count_if(F.col("claimed")).alias("claimed"),
        _count_if(returned).alias("status_returned"),
        _count_if(returned & F.col("claimed")).alias("returned_claimed"),
    )
    return agg.select("*", C.rate("claimed", "total_orders").alias("claim_rate"),
                      C.rate("returned_claimed", "status_returned").alias("conversion_rate"),
                      F.col("claimed").alias("pending"))


def claim_order_details(rollup: DataFrame) -> DataFrame:
    """Every scoped order with its claim flag, issues and latest claim activity."""
    d = rollup.select(
        "order_id", "customer", "phone", "state", "city", "products", "thicknesses", "quantity",
        "claimed", F.coalesce("claim_issues", F.lit("Not specified")).alias("issues"),
        "order_status", "claim_at", F.col("claim_last_updated").alias("last_updated"))
    ranked = ordered_rank(d, [F.col("last_updated").desc(), F.col("order_id").asc()])
    return ranked.select("rank", *d.columns)


def claim_cases(rollup: DataFrame) -> DataFrame:
    """The claimed orders of ``claim_order_details``, renumbered."""
    d = rollup.where(F.col("claimed")).select(
        "order_id", "customer", "phone", "state", "city", "products", "thicknesses", "quantity",
        F.coalesce("claim_issues", F.lit("Not specified")).alias("issues"),
        "order_status", F.col("claim_last_updated").alias("last_updated"))
    ranked = ordered_rank(d, [F.col("last_updated").desc(), F.col("order_id").asc()])
    return ranked.select("rank", *d.columns)


def claim_insights(rollup: DataFrame, real_lines: DataFrame, offset_minutes: int) -> DataFrame:
    """State, thickness, product and weekday with most claimed orders, else ``No data``."""
    def best(df: DataFrame, insight: str, value: str, claims: str, tiebreak: F.Column) -> DataFrame:
        agg = df.where(F.col(claims) > 0).agg(
            F.min_by(F.struct(F.col(value).alias("v"), F.col(claims).alias("c")), tiebreak).alias("b"))
        return agg.select(F.lit(insight).alias("insight"),
                          F.coalesce(F.col("b.v"), F.lit("No data")).alias("value"),
                          F.coalesce(F.col("b.c"), F.lit(0)).cast("long").alias("claims"))

    states = rollup.groupBy("state").agg(F.count(F.lit(1)).alias("orders"),
                                         _count_if(F.col("claimed")).alias("claims"))
    thick = rate_by_thickness(real_lines, CLAIMS)
    per_product = (real_lines.where(C.flag("safety_claimed"))
                   .groupBy(C.label("name", "Unnamed product").alias("product"))
                   .agg(F.count_distinct("order_id").alias("claims")))
    weekday = local_weekday(F.col("claim_at"), offset_minutes)
    per_day = (rollup.where(F.col("claimed")).groupBy(weekday.alias("weekday"))
               .agg(F.count(F.lit(1)).alias("claims")))
    parts = [
        best(states, "state", "state", "claims", F.struct(-F.col("claims"), -F.col("orders"), F.col("state"))),
        best(thick, "thickness", "thickness", "claims", F.struct(-F.col("claims"), F.col("rank"))),
        best(per_product, "product", "product", "claims", F.struct(-F.col("claims"), F.col("product"))),
        best(per_day, "weekday", "weekday", "claims", F.struct(-F.col("claims"), F.col("weekday"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ executive


def executive_summary(rollup: DataFrame) -> DataFrame:
    status = F.col("order_status")
    agg = rollup.agg(
        F.count(F.lit(1)).alias("total_orders"),
        _count_if(status == "manufactured").alias("manufactured"),
        _count_if(status == "cancelled").alias("cancelled"),
        _count_if(status == "returned").alias("returned"),
        _count_if(F.col("claimed")).alias("claim_orders"),
        _count_if(F.col("issue")).alias("issue_orders"),
        _count_if(F.col("returned") & status.isNotNull() & (status != "returned")).alias("open_returns"),
    )
    return agg.select("*", C.rate("returned", "total_orders").alias("return_rate"),
                      F.col("claim_orders").alias("pending_claims"),
                      F.col("issue_orders").alias("pending_issues"))


def issue_distribution(rollup: DataFrame) -> DataFrame:
    """Each order in the first of Returned, Safety Claimed, Other Issues, No Issues."""
    returned = F.coalesce(F.col("order_status") == "returned", F.lit(False))
    claimed = ~returned & F.col("claimed")
    issue = ~returned & ~F.col("claimed") & F.col("issue")
    agg = rollup.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(returned).alias("r"), _count_if(claimed).alias("c"), _count_if(issue).alias("i"))
    none = F.col("total") - F.col("r") - F.col("c") - F.col("i")

    def row(rank, name, value):
        return F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("category"), value.alias("orders"))

    return agg.select(F.inline(F.array(
        row(1, "No Issues", none), row(2, "Returned", F.col("r")),
        row(3, "Safety Claimed", F.col("c")), row(4, "Other Issues", F.col("i")))))


def orders_by_label(rows: DataFrame, label_col: F.Column, distinct_orders: bool) -> DataFrame:
    """Orders per label; distinct orders when the rows are lines."""
    value = F.count_distinct("order_id") if distinct_orders else F.count(F.lit(1))
    return rows.groupBy(label_col.alias("label")).agg(value.alias("orders"))


# Price bands of the main product price: label and lower bound, in order.
PRICE_BANDS = (("Below 1000", None), ("1000-1500", 1000), ("1500-2000", 1500), ("2000-2500", 2000),
               ("2500-3000", 2500), ("3000-4000", 3000), (">4000", 4000))


def orders_by_price_band(scoped: DataFrame) -> DataFrame:
    """Orders per price band of ``main_price_brutto``; NULL is ``Unknown`` (rank 8)."""
    price = F.col("main_price_brutto")
    # From the top band down, so the highest lower bound reached wins.
    chain = F.when(price.isNull(), F.lit(8))
    for i in range(len(PRICE_BANDS), 1, -1):
        chain = chain.when(price >= PRICE_BANDS[i - 1][1], F.lit(i))
    chain = chain.otherwise(F.lit(1))
    names = F.element_at(F.array(*[F.lit(n) for n, _ in PRICE_BANDS], F.lit("Unknown")), F.col("rank"))
    per = scoped.groupBy(chain.alias("rank")).agg(F.count(F.lit(1)).alias("orders"))
    return per.select(F.col("rank").cast("int"), names.alias("band"), "orders").orderBy("rank")


def recent_activity(rollup: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` orders touched last."""
    r = rollup.select("order_id", "customer", "state", "order_status", "returned", "claimed", "issue",
                      F.col("raw_thicknesses").alias("thicknesses"), "last_touch")
    ranked = top_k(r, [F.col("last_touch").desc(), F.col("order_id").asc()], k)
    return ranked.select("rank", *r.columns)


def location_facets(scoped: DataFrame, city_scoped: DataFrame | None = None) -> DataFrame:
    """Distinct non-blank trimmed states of ``scoped`` and cities of ``city_scoped`` (default ``scoped``)."""
    city_scoped = scoped if city_scoped is None else city_scoped
    states = scoped.select(F.lit("state").alias("kind"), C.nonblank_trim("delivery_state").alias("value"))
    cities = city_scoped.select(F.lit("city").alias("kind"), C.nonblank_trim("delivery_city").alias("value"))
    return states.unionByName(cities).where(F.col("value").isNotNull()).distinct()


def orders_trend(scoped: DataFrame, rng: DayRange) -> DataFrame:
    days = scoped.select(rng.local_date(F.col("t")).alias("d"))
    return with_day_text(daily_counts(scoped.sparkSession, days, rng, "d", {"orders": F.count(F.lit(1))}))


def returned_orders_trend(scoped: DataFrame, rng: DayRange) -> DataFrame:
    changed = F.coalesce(F.col("order_status_updated_at"), F.col("updated_at"), F.col("t"))
    days = scoped.where(F.col("order_status") == "returned").select(rng.local_date(changed).alias("d"))
    return with_day_text(daily_counts(scoped.sparkSession, days, rng, "d", {"returned": F.count(F.lit(1))}))


def input_gap_trend(rollup: DataFrame, rng: DayRange) -> DataFrame:
    days = rollup.select(rng.local_date(F.col("t")).alias("d"), "inputs_incomplete")
    daily = daily_counts(rollup.sparkSession, days, rng, "d", {
        "orders": F.count(F.lit(1)), "gap_orders": F.count_if(F.col("inputs_incomplete"))})
    out = daily.select("day", "orders", "gap_orders",
                       F.when(F.col("orders") == 0, F.lit(0.0))
                       .otherwise(F.col("gap_orders") * 100.0 / F.col("orders")).alias("pct"))
    return with_day_text(out, label=False)


def local_weekday(ts: F.Column, offset_minutes: int) -> F.Column:
    return F.date_format(local_date(ts, offset_minutes), "EEEE")
