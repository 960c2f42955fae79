"""Repeat customers: groups of two or more orders sharing a phone number or a
delivery address, one row per member order.

One phone (a reseller's) may carry a large share of all orders, so nothing
here gathers a group into one task. Group sizes and the newest order come from
aggregations with map-side partial results. Member ranks are computed inside
``(key, day bucket)`` partitions, which split a hot key across many tasks,
plus the count of the group's members in newer buckets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.functions import columns as C
from orderlens.operators.components import connected_components
from orderlens.operators.ranking import ordered_rank
from orderlens.session import materialize

BUCKET_SECONDS = 86400
# Orders without a time share a bucket older than any day.
NO_TIME = -(1 << 62)


def phone_key() -> Column:
    """All digits of the phone; NULL when there are none."""
    return F.nullif(C.digits("phone"), F.lit(""))


ADDRESS_FIELDS = ("delivery_address", "delivery_city", "delivery_state", "delivery_postcode")


def address_key() -> Column:
    """Non-blank lower-cased trimmed address, city, state and postcode joined by ``|``; NULL when all blank."""
    parts = [F.nullif(F.lower(F.trim(F.col(c))), F.lit("")) for c in ADDRESS_FIELDS]
    return F.nullif(F.concat_ws("|", *parts), F.lit(""))


def address_display() -> Column:
    return F.concat_ws(", ", *[F.coalesce(F.trim(F.col(c)), F.lit("")) for c in ADDRESS_FIELDS])


def member_products(lines: DataFrame) -> DataFrame:
    """``(order_id, products)``: sorted distinct SKU, else name, else ``Product`` of real lines."""
    value = F.coalesce(C.nonblank_trim("sku"), C.nonblank_trim("name"), F.lit("Product"))
    return (lines.where(C.real_line()).groupBy("order_id")
            .agg(C.sorted_join(F.collect_set(value), " | ").alias("products")))


def repeat_groups(orders: DataFrame, lines: DataFrame, key: Column, display: Column,
                  returns_only: bool = False, start: datetime | None = None,
                  end: datetime | None = None) -> DataFrame:
    """Members of groups of two or more orders with the same non-NULL ``key``.

    Columns: ``key``, ``group_rank`` (by size desc, display name, key),
    ``group_size``, ``display_name`` (``display`` of the newest order by order
    time, ties to the higher id), ``order_id``, ``member_rank`` (newest first,
    ties to the higher id, orders without a time last) and ``products``. ``returns_only`` keeps orders with
    a return-flagged line; ``start`` and ``end`` bound the order time
    ``[start, end)``.
    """
    t = C.order_time()
    o = orders
    if start is not None:
        o = o.where(t >= F.lit(start))
    if end is not None:
        o = o.where(t < F.lit(end))
    if returns_only:
        o = o.join(lines.where(F.col("return_initiated")).select("order_id"), "order_id", "left_semi")
    members = (o.select(key.alias("key"), "order_id", t.alias("t"), display.alias("display"))
               .where(F.col("key").isNotNull())
               .withColumn("bucket", F.coalesce(F.floor(F.unix_seconds("t") / BUCKET_SECONDS), F.lit(NO_TIME))))
    newest = F.struct("t", "order_id")
    per_bucket = members.groupBy("key", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("display", newest).alias("b_display"), F.max(newest).alias("b_newest"))
    groups = (per_bucket.groupBy("key")
              .agg(F.sum("n").alias("group_size"), F.max_by("b_display", "b_newest").alias("display_name"))
              .where(F.col("group_size") >= 2))
    groups = ordered_rank(groups, [F.col("group_size").desc(), F.col("display_name").asc(), F.col("key").asc()],
                          name="group_rank")
    # Members in newer buckets of the same group come first. The window runs over
    # one row per (key, bucket), so even the largest group has few rows here.
    newer = Window.partitionBy("key").orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_bucket.select("key", "bucket", "n").join(groups, "key")
               .withColumn("before", F.coalesce(F.sum("n").over(newer), F.lit(0))))
    local = Window.partitionBy("key", "bucket").orderBy(F.col("t").desc(), F.col("order_id").desc())
    ranked = (members.join(offsets, ["key", "bucket"])
              .withColumn("member_rank", (F.col("before") + F.row_number().over(local)).cast("int")))
    out = ranked.join(member_products(lines), "order_id", "left")
    return out.select("key", F.col("group_rank").cast("int"), F.col("group_size").cast("long"), "display_name",
                      "order_id", "member_rank", "products")


def repeat_by_phone(orders: DataFrame, lines: DataFrame, **kw) -> DataFrame:
    return repeat_groups(orders, lines, phone_key(), F.trim(F.col("phone")), **kw)


def repeat_by_address(orders: DataFrame, lines: DataFrame, **kw) -> DataFrame:
    return repeat_groups(orders, lines, address_key(), address_display(), **kw)


def contact_keys(phone: str, address: tuple[str, ...], login: str | None = None) -> Column:
    """The keys an order shares with others of its customer: phone, login and complete address, each if given."""
    digits = C.digits(phone)
    place = [F.lower(C.nonblank_trim(c)) for c in address]
    keys = [F.when(F.length(digits) >= 10, F.struct(F.lit("phone"), F.array(F.right(digits, F.lit(10))))),
            F.when(F.size(F.array_compact(F.array(*place))) == len(place), F.struct(F.lit("address"), F.array(*place)))]
    if login:
        keys.append(F.when(~C.blank(login), F.struct(F.lit("login"), F.array(F.lower(C.nonblank_trim(login))))))
    # As JSON, equal texts are equal keys, whatever characters they hold.
    return F.array_compact(F.array(*[F.to_json(key) for key in keys]))


def customer_identities(orders: DataFrame, direct_orders: DataFrame) -> DataFrame:
    """The customer behind each order: (channel, order_id, customer_id, customer_orders).

    Orders of both channels belong together if they share a phone (its last ten digits), a
    login or a complete address, also over other orders in between. ``direct_orders``
    are live ones. customer_id is the smallest ``channel:order_id`` of the customer.

    All orders with one key are linked to the first of them, not to each other, so a
    reseller's phone that stands on very many orders gives one link for each.
    """
    market = orders.select(F.lit("marketplace").alias("channel"), "order_id",
                           contact_keys("phone", ADDRESS_FIELDS, "user_login").alias("keys"))
    direct = direct_orders.select(F.lit("direct").alias("channel"), "order_id",
                                  contact_keys("mobile", ("address", "city", "state", "pincode")).alias("keys"))
    # Written once, so every step sees the same numbers.
    rows = materialize(market.unionByName(direct).withColumn("node", F.monotonically_increasing_id()), "contacts")
    held = rows.select("node", F.explode("keys").alias("key"))
    shared = held.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("_last")).where("a < _last")
    links = held.join(shared.select("key", "a"), "key").select("a", F.col("node").alias("b"))
    found = materialize(rows.select("channel", "order_id", "node")
                        .join(connected_components(links), "node", "left")
                        .select("channel", "order_id", F.coalesce("component", "node").alias("customer")), "customers")
    customers = found.groupBy("customer").agg(F.min(F.concat_ws(":", "channel", "order_id")).alias("customer_id"),
                                              F.count(F.lit(1)).alias("customer_orders"))
    return found.join(customers, "customer").select("channel", "order_id", "customer_id", "customer_orders")
