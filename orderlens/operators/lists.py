"""Order lists: header and line filters, free-text search, work lists,
pages, id lookups, highlight tags and dispatch windows."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.functions import columns as C
from orderlens.operators.ranking import ordered_rank, top_k


def list_order() -> list[Column]:
    """Order-list sort: confirmed time desc (NULLs last), added time desc, then id."""
    return [F.col("date_confirmed").desc_nulls_last(), F.col("date_add").desc_nulls_last(), F.col("order_id").asc()]


def compare(c: Column, op: str, value) -> Column:
    """``gt``, ``gte``, ``lt``, ``lte``; anything else is equality."""
    v = F.lit(value)
    return {"gt": c > v, "gte": c >= v, "lt": c < v, "lte": c <= v}.get(op, c == v)


def _utc_day_start(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


@dataclass(frozen=True)
class OrderFilters:
    """Header filters of the order list; every given test must hold.

    Wildcard tests: ``order_id``, ``phone``, ``customer`` (delivery name or
    login). ``city`` is a substring test. The rest are exact. Date-only bounds
    are UTC days and the end day is included; datetime bounds are used as is.
    """

    order_id: str | None = None
    phone: str | None = None
    customer: str | None = None
    city: str | None = None
    feed_order_id: int | None = None
    order_status_id: int | None = None
    confirmed: bool | None = None
    state: str | None = None
    priority: str | None = None
    status: str | None = None
    is_fresh_roll: bool | None = None
    is_fresh_roll_addressed: bool | None = None
    date_from: date | datetime | None = None
    date_to: date | datetime | None = None


def filter_orders(orders: DataFrame, f: OrderFilters) -> DataFrame:
    o = orders
    if f.order_id:
        o = o.where(C.wildcard_match("order_id", f.order_id))
    if f.phone:
        o = o.where(C.wildcard_match("phone", f.phone))
    if f.customer:
        o = o.where(F.coalesce(C.wildcard_match("delivery_fullname", f.customer), F.lit(False))
                    | F.coalesce(C.wildcard_match("user_login", f.customer), F.lit(False)))
    if f.city:
        o = o.where(F.col("delivery_city").ilike(f"%{f.city}%"))
    if f.feed_order_id is not None:
        o = o.where(F.col("feed_order_id") == f.feed_order_id)
    if f.order_status_id is not None and f.order_status_id > 0:
        o = o.where(F.col("order_status_id") == f.order_status_id)
    for name in ("confirmed", "is_fresh_roll", "is_fresh_roll_addressed"):
        v = getattr(f, name)
        if v is not None:
            o = o.where(F.col(name) == v)
    for col_name, v in (("delivery_state", f.state), ("priority", f.priority), ("order_status", f.status)):
        if v is not None:
            o = o.where(F.col(col_name) == v)
    t = C.order_time()
    if f.date_from is not None:
        start = f.date_from if isinstance(f.date_from, datetime) else _utc_day_start(f.date_from)
        o = o.where(t >= F.lit(start))
    if f.date_to is not None:
        if isinstance(f.date_to, datetime):
            o = o.where(t <= F.lit(f.date_to))
        else:
            o = o.where(t < F.lit(_utc_day_start(f.date_to) + timedelta(days=1)))
    return o


@dataclass(frozen=True)
class LineFilters:
    """Line tests that must all hold on one and the same line.

    Discount lines count. Flags compare with ``=`` so NULL matches neither
    value; ``exclude_*`` keep lines whose flag, NULL read as false, differs.
    Size tests are ``(op, value)`` pairs for ``compare``.
    """

    sku: str | None = None
    thickness: str | None = None
    quantity: tuple[str, float] | None = None
    width: tuple[str, float] | None = None
    length: tuple[str, float] | None = None
    is_round: bool | None = None
    return_initiated: bool | None = None
    safety_claimed: bool | None = None
    other_issues: bool | None = None
    return_initiated_compromised: bool | None = None
    exclude: dict = field(default_factory=dict)
    missing_customer_inputs: bool = False
    has_customer_inputs: bool = False

    def test(self) -> Column | None:
        tests: list[Column] = []
        if self.sku:
            tests.append(C.wildcard_match("sku", self.sku))
        if self.thickness:
            key = self.thickness.strip().replace(" ", "").lower()
            tests.append(C.thickness_key().ilike(f"%{key}%"))
        for col_name, spec in (("quantity", self.quantity), ("default_width_in_inches", self.width),
                               ("default_length_in_inches", self.length)):
            if spec is not None:
                tests.append(compare(F.col(col_name), spec[0], spec[1]))
        for name in ("is_round", "return_initiated", "safety_claimed", "other_issues",
                     "return_initiated_compromised"):
            v = getattr(self, name)
            if v is not None:
                tests.append(F.col(name) == v)
        for name, v in self.exclude.items():
            tests.append(C.flag(name) != v)
        missing = (F.col("customer_width_in_inches").isNull() & F.col("customer_length_in_inches").isNull()
                   & C.blank("corner_radius_and_notes"))
        if self.missing_customer_inputs:
            tests.append(missing & F.col("customer_width_in_mm").isNull() & F.col("customer_length_in_mm").isNull())
        if self.has_customer_inputs:
            tests.append(~missing)
        if not tests:
            return None
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return F.coalesce(out, F.lit(False))


def filter_by_line(orders: DataFrame, lines: DataFrame, lf: LineFilters) -> tuple[DataFrame, DataFrame]:
    """Orders having one line that passes every test, and only those passing lines."""
    test = lf.test()
    passing = lines if test is None else lines.where(test)
    return orders.join(passing.select("order_id"), "order_id", "left_semi"), passing


def search_orders(orders: DataFrame, lines: DataFrame, text: str) -> DataFrame:
    """Orders where ``text`` occurs (any case) in a header field or any line's SKU or name."""
    def hit(cols):
        out = None
        for c in cols:
            t = F.coalesce(C.contains_ci(c, text), F.lit(False))
            out = t if out is None else out | t
        return out
    header_hit = hit(["order_id", "phone", "user_login", "delivery_fullname", "delivery_city"])
    line_ids = lines.where(hit(["sku", "name"])).select("order_id").distinct().withColumn("_line_hit", F.lit(True))
    o = orders.select("order_id", header_hit.alias("header_hit")).join(line_ids, "order_id", "left")
    return o.where(F.col("header_hit") | F.col("_line_hit").isNotNull()).select("order_id", "header_hit")


def worklist(orders: DataFrame, lines: DataFrame, kind: str, filters: OrderFilters | None = None,
             line_filters: LineFilters | None = None, search: str | None = None) -> DataFrame:
    """A work list: ``issues``, ``returns`` or ``claims``, ranked by list order.

    Each list adds a default filter unless the user gave their own: issues
    keep orders with a line flagged for other issues unless that flag is
    filtered; returns keep orders with a return-initiated line unless that
    flag is filtered, a search is given or an order id is given; claims keep
    orders in status ``returned`` unless a status or an order id is given.
    Line tests return only the passing lines; without line tests every line
    of the order is listed.
    """
    filters = filters or OrderFilters()
    lf = line_filters or LineFilters()
    if kind == "issues":
        if lf.other_issues is None:
            lf = replace(lf, other_issues=True)
    elif kind == "returns":
        if lf.return_initiated is None and not search and not filters.order_id:
            lf = replace(lf, return_initiated=True)
    elif kind == "claims":
        if filters.status is None and not filters.order_id:
            filters = replace(filters, status="returned")
    else:
        raise ValueError(f"unknown work list {kind!r}")
    o = filter_orders(orders, filters)
    if search:
        o = o.join(search_orders(o, lines, search).select("order_id"), "order_id", "left_semi")
    if lf.test() is not None:
        o, o_lines = filter_by_line(o, lines, lf)
    else:
        o_lines = lines.join(o.select("order_id"), "order_id", "left_semi")
    ids = o_lines.groupBy("order_id").agg(F.array_sort(F.collect_list("line_id")).alias("line_ids"))
    out = (o.select("order_id", "date_confirmed", "date_add").join(ids, "order_id", "left")
           .withColumn("line_ids", F.coalesce("line_ids", F.array().cast("array<bigint>"))))
    return ordered_rank(out, list_order()).select("rank", "order_id", "line_ids")


def page_orders(orders: DataFrame, lines: DataFrame, intents: DataFrame, page_no: int = 1,
                size: int = 100) -> DataFrame:
    """One page of the order list with nested lines, review confidence, total and page count."""
    size = size if 0 < size <= 500 else 100
    top = top_k(orders.select("order_id", "date_confirmed", "date_add"), list_order(), page_no * size)
    top = top.where(F.col("rank") > (page_no - 1) * size).select("rank", "order_id")
    # The page holds at most `size` ids, a bounded broadcast.
    page_ids = F.broadcast(top.select("order_id"))
    nested = (lines.join(page_ids, "order_id")
              .groupBy("order_id")
              .agg(F.array_sort(F.collect_list(F.struct("line_id", "sku", "quantity"))).alias("lines")))
    conf = intents.join(page_ids, "order_id").select("order_id", "review_confidence")
    total = orders.agg(F.count(F.lit(1))).scalar()
    out = top.join(nested, "order_id", "left").join(conf, "order_id", "left")
    return out.select(
        "rank", "order_id",
        F.coalesce("lines", F.array().cast(nested.schema["lines"].dataType)).alias("lines"),
        F.coalesce("review_confidence", F.lit(0)).alias("review_confidence"),
        total.alias("total_orders"),
        F.ceil(total / F.lit(size)).cast("long").alias("pages"),
    ).orderBy("rank")


def requested_ids(review_requests: DataFrame) -> DataFrame:
    """``(pos, order_id)``: ids listed by review-status requests, trimmed, blanks dropped,
    numbered in request order, then list order; repeats kept."""
    ids = (review_requests
           .select("received_at", "request_id", F.posexplode("b.order_ids").alias("list_pos", "raw"))
           .select("received_at", "request_id", "list_pos", F.trim(F.col("raw")).alias("order_id"))
           .where(F.col("order_id").isNotNull() & (F.col("order_id") != "")))
    ranked = ordered_rank(ids, [F.col("received_at").asc(), F.col("request_id").asc(), F.col("list_pos").asc()],
                          name="pos", dtype="long")
    return ranked.select("pos", "order_id")


def lookup_orders(ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Requested ids in order with repeats, a ``found`` flag and the first position of each missing id."""
    known = orders.select("order_id").distinct().withColumn("found", F.lit(True))
    r = ids.join(known, "order_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    first = (r.where(~F.col("found")).groupBy("order_id").agg(F.min("pos").alias("_first")))
    out = r.join(first, "order_id", "left")
    return out.select("pos", "order_id", "found",
                      F.coalesce(F.col("pos") == F.col("_first"), F.lit(False)).alias("first_missing"))


def changed_orders(ids: DataFrame, orders: DataFrame, lines: DataFrame, intents: DataFrame,
                   since: datetime, until: datetime) -> DataFrame:
    """Distinct requested ids that are missing, or whose latest change is in ``(since, until]``."""
    seen = ids.groupBy("order_id").agg(F.min("pos").alias("first_pos"))
    seen = ordered_rank(seen, [F.col("first_pos").asc(), F.col("order_id").asc()], name="seen_rank", dtype="long")
    line_max = lines.groupBy("order_id").agg(F.max("updated_at").alias("_l"))
    intent_max = intents.groupBy("order_id").agg(F.max("updated_at").alias("_r"))
    o = (orders.select("order_id", F.col("updated_at").alias("_o"), F.lit(True).alias("_known"))
         .join(line_max, "order_id", "left").join(intent_max, "order_id", "left")
         .select("order_id", "_known", F.greatest("_o", "_l", "_r").alias("last_change")))
    r = seen.join(o, "order_id", "left")
    missing = F.col("_known").isNull()
    changed = (F.col("last_change") > F.lit(since)) & (F.col("last_change") <= F.lit(until))
    return (r.where(missing | changed)
            .select("order_id", "seen_rank", missing.alias("missing"), "last_change"))


# ------------------------------------------------------------ highlight tags


@dataclass(frozen=True)
class TagRule:
    """A highlight rule: ``field`` (quantity, is_round, priority, payment_done) ``op`` (gt, eq) ``value``."""

    key: str
    field: str
    op: str
    value: object
    sort_order: int
    enabled: bool = True


# The default highlight rules, in their sort order.
DEFAULT_TAG_RULES = (
    TagRule("priority_p1", "priority", "eq", "p1", 1),
    TagRule("priority_p2", "priority", "eq", "p2", 2),
    TagRule("priority_p3", "priority", "eq", "p3", 3),
    TagRule("payment_above_4000", "payment_done", "gt", 4000, 4),
    TagRule("quantity_above_1", "quantity", "gt", 1, 5),
    TagRule("round", "is_round", "eq", True, 6),
)


def _rule_test(rule: TagRule) -> Column:
    if rule.field == "priority":
        c = F.lower(F.trim(F.col("_order_priority")))
    elif rule.field == "payment_done":
        c = F.col("_order_payment")
    else:
        c = F.col(rule.field)
    test = c > F.lit(rule.value) if rule.op == "gt" else c == F.lit(rule.value)
    return F.coalesce(test, F.lit(False))


def tag_lines(orders: DataFrame, lines: DataFrame, rules=DEFAULT_TAG_RULES) -> DataFrame:
    """Per line: names of all matching enabled rules in rule order, and the first."""
    active = sorted((r for r in rules if r.enabled), key=lambda r: (r.sort_order, r.key))
    o = orders.select("order_id", F.col("priority").alias("_order_priority"),
                      F.col("payment_done").alias("_order_payment"))
    j = lines.join(o, "order_id", "left")
    tags = F.array_compact(F.array(*[F.when(_rule_test(r), F.lit(r.key)) for r in active])) if active \
        else F.array().cast("array<string>")
    return j.select("line_id", tags.alias("tags")).withColumn("first_tag", F.get(F.col("tags"), 0))


# ---------------------------------------------------------- dispatch windows


@dataclass(frozen=True)
class ShippingWindow:
    """Window from day ``from_day`` to ``to_day`` (relative to today) at a local time of day."""

    key: str
    from_day: int | None
    to_day: int | None
    hour: int = 0
    minute: int = 0


# The preset dispatch windows: key, start day, end day, local hour and minute.
DEFAULT_WINDOWS = (
    ShippingWindow("prime_today", -1, 0, 13, 50),
    ShippingWindow("prime_tomorrow", 0, 1, 13, 50),
    ShippingWindow("one_day_today", -2, -1, 10, 0),
    ShippingWindow("one_day_tomorrow", -1, 0, 10, 0),
    ShippingWindow("custom", 0, 1, 0, 0),
    ShippingWindow("all_date", None, None),
)


def assign_windows(orders: DataFrame, as_of: datetime, windows=DEFAULT_WINDOWS,
                   offset_minutes: int = 330) -> DataFrame:
    """``(order_id, window_key)`` for each half-open window containing the order time."""
    shift = timedelta(minutes=offset_minutes)
    local = as_of + shift
    today = datetime(local.year, local.month, local.day, tzinfo=timezone.utc) - shift
    bounds = []
    for w in windows:
        if w.from_day is None:
            s, e = F.lit(None).cast("timestamp"), F.lit(None).cast("timestamp")
        else:
            at = timedelta(hours=w.hour, minutes=w.minute)
            s = F.lit(today + timedelta(days=w.from_day) + at)
            e = F.lit(today + timedelta(days=w.to_day) + at)
        bounds.append(F.struct(F.lit(w.key).alias("k"), s.alias("s"), e.alias("e")))
    t = C.order_time()
    hit = F.filter(F.array(*bounds), lambda b: (b["s"].isNull() & b["e"].isNull()) | ((t >= b["s"]) & (t < b["e"])))
    return orders.select("order_id", F.explode(F.transform(hit, lambda b: b["k"])).alias("window_key"))
