"""Carrier replies read as tables: postcode serviceability answers, booking
results written onto direct orders, and the bulk booking report.

Reply bodies are parsed with ``from_json`` into string maps, so any JSON
value (string, number, boolean, nested object) is read as text and the alias
rules below are plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, StructField, StructType

from orderlens.functions import columns as C
from orderlens.operators.joins import broadcast_if_small

TEXT_MAP = MapType(StringType(), StringType())

# Lists that may hold postcode entries, in the order they are tried.
ENTRY_LISTS = ("delivery_codes", "postal_codes", "pin_codes", "data")

# Field aliases of a postcode entry, first non-blank wins.
FIELD_ALIASES = {
    "pincode": ("pin", "pincode", "postal_code", "postcode"),
    "city": ("city", "city_name", "taluk", "location"),
    "district": ("district", "district_name"),
    "state": ("state", "state_name"),
    "state_code": ("state_code", "st"),
    "country": ("country", "country_name"),
}
FLAG_ALIASES = {"cod": ("cod", "cash", "cash_on_delivery"), "prepaid": ("prepaid", "pre_paid")}

BOOKING_SCHEMA = StructType([
    StructField("success", BooleanType()), StructField("error", StringType()),
    StructField("packages", ArrayType(StructType([
        StructField("status", StringType()), StructField("waybill", StringType()),
        StructField("refnum", StringType()), StructField("remarks", ArrayType(StringType()))]))),
])


def unique_replies(replies: DataFrame, kind: str) -> DataFrame:
    """Replies of one kind, one row per ``reply_id`` (rows equal in it are copies)."""
    return replies.where(F.col("kind") == kind).dropDuplicates(["reply_id"])


def valid_json() -> Column:
    return C.is_json(F.col("body"))


def _text_value(v: Column) -> Column:
    """Trimmed text; whole numbers written with a decimal part lose it; blank is NULL."""
    t = F.trim(v)
    t = F.when(t.rlike(r"^-?[0-9]+\.0+$"), F.regexp_replace(t, r"\.0+$", "")).otherwise(t)
    return F.when(t != "", t)


def _flag_value(v: Column) -> Column:
    """Boolean of a flag text: yes/no words, booleans, numbers (non-zero true); NULL when unusable."""
    t = F.lower(F.trim(v))
    num = t.try_cast("double")
    return (F.when(t.isin("y", "yes", "true", "1"), F.lit(True))
            .when(t.isin("n", "no", "false", "0"), F.lit(False))
            .when(num.isNotNull(), num != 0))


def _entry_fields(entry: Column) -> Column:
    """Merge a nested ``postal_code`` object over the entry's own keys."""
    nested_text = entry["postal_code"]
    nested = F.when(F.trim(nested_text).startswith("{"), F.from_json(nested_text, TEXT_MAP))
    # The nested object itself is not a postcode value.
    own = F.map_filter(entry, lambda k, _: (k != "postal_code")
                       & ~F.coalesce(F.array_contains(F.map_keys(nested), k), F.lit(False)))
    return F.when(nested.isNull(), entry).otherwise(F.map_concat(own, nested))


def _first_alias(m: Column, aliases, parse) -> Column:
    return F.coalesce(*[parse(m[a]) for a in aliases])


def postcode_answers(replies: DataFrame, settings: DataFrame) -> DataFrame:
    """One serviceability answer per postcode reply."""
    r = unique_replies(replies, "pincode")
    top = F.when(valid_json(), F.from_json(F.col("body"), TEXT_MAP))
    lists = [F.from_json(top[name], ArrayType(TEXT_MAP)) for name in ENTRY_LISTS]
    entries = F.coalesce(*[F.when(F.size(x) > 0, x) for x in lists])
    usable = F.when(F.col("http_status") < 400, entries)
    fields = F.transform(usable, lambda e: _entry_fields(e))
    answers = F.transform(fields, lambda m: F.struct(
        *[_first_alias(m, aliases, _text_value).alias(name) for name, aliases in FIELD_ALIASES.items()],
        *[F.coalesce(_first_alias(m, aliases, _flag_value), F.lit(False)).alias(name)
          for name, aliases in FLAG_ALIASES.items()]))
    kept = F.filter(answers, lambda a: a["pincode"].isNotNull() | a["city"].isNotNull() | a["state"].isNotNull()
                    | a["district"].isNotNull())
    first = r.select("reply_id", "requested_pincode", F.get(kept, 0).alias("a"))
    # The state list is the country's states and territories: a few dozen rows.
    names = settings.select(F.upper(F.trim("state_code")).alias("_code"), F.col("state_name").alias("_name"))
    j = first.join(broadcast_if_small(names), F.upper(F.col("a.state_code")) == F.col("_code"), "left")
    found = F.col("a").isNotNull()
    return j.select(
        "reply_id", found.alias("found"),
        F.when(found, F.coalesce("a.pincode", "requested_pincode")).alias("pincode"),
        F.col("a.city").alias("city"), F.col("a.district").alias("district"),
        F.when(found, F.coalesce("a.state", "_name")).alias("state"),
        F.when(found, F.coalesce("a.country", F.lit("India"))).alias("country"),
        F.col("a.cod").alias("cod"), F.col("a.prepaid").alias("prepaid"))


def booking_results(replies: DataFrame) -> DataFrame:
    """Per booking reply: ``failed`` and, when not failed, the courier fields of its first package."""
    r = unique_replies(replies, "booking")
    parsed = F.when(valid_json(), F.from_json(F.col("body"), BOOKING_SCHEMA))
    r = r.withColumn("_b", parsed).withColumn("_pkg", F.get(F.col("_b.packages"), 0))
    has_pkg = F.col("_pkg").isNotNull()
    failed = ((F.col("http_status") >= 400) | F.col("_b").isNull()
              | (~F.coalesce(F.col("_b.success"), F.lit(False)) & ~has_pkg
                 & (F.coalesce(F.trim(F.col("_b.error")), F.lit("")) != "")))
    remarks = F.nullif(F.array_join(F.filter(F.coalesce(F.col("_pkg.remarks"), F.array().cast("array<string>")),
                                             lambda x: x.isNotNull() & (F.trim(x) != "")), "; "), F.lit(""))
    return r.select(
        "reply_id", "received_at", "body", "http_status", F.trim("order_id").alias("order_id"),
        F.col("order_id").alias("given_order_id"), failed.alias("failed"),
        C.nonblank_trim(F.col("_pkg.waybill")).alias("awb"),
        F.coalesce(C.nonblank_trim(F.col("_pkg.refnum")), F.col("order_id")).alias("courier_order_id"),
        F.coalesce(C.nonblank_trim(F.col("_pkg.status")), remarks, F.lit("submitted")).alias("courier_status"),
        F.when(has_pkg, F.col("received_at")).alias("manifested_at"))


def latest_per_order(results: DataFrame) -> DataFrame:
    """The latest reply per order id, by received time, then reply id."""
    cols = [c for c in results.columns if c != "order_id"]
    return (results.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.struct("received_at", "reply_id")).alias("_r"))
            .select("order_id", "_r.*"))


def apply_bookings(orders: DataFrame, results: DataFrame, actor: str = "courier") -> DataFrame:
    """Live direct orders with their latest successful booking written on them.

    The status becomes ``forwarded`` whatever the package status says, and the
    raw reply is kept in ``courier_payload``. Returns the whole table.
    """
    ok = latest_per_order(results.where(~F.col("failed")))
    live_ids = orders.where(F.col("deleted_at").isNull()).select("order_id")
    upd = ok.join(live_ids, "order_id").select(
        "order_id", F.lit(True).alias("_booked"), F.col("awb").alias("_awb"),
        F.col("courier_order_id").alias("_coid"), F.col("courier_status").alias("_cst"),
        F.col("manifested_at").alias("_man"), F.col("body").alias("_payload"), F.col("received_at").alias("_at"))
    j = orders.join(upd, "order_id", "left")
    booked = F.coalesce(F.col("_booked"), F.lit(False))
    repl = {"awb": "_awb", "courier_order_id": "_coid", "courier_status": "_cst", "manifested_at": "_man",
            "courier_payload": "_payload", "updated_at": "_at"}
    out = []
    for c in orders.columns:
        if c in repl:
            out.append(F.when(booked, F.col(repl[c])).otherwise(F.col(c)).alias(c))
        elif c == "order_status":
            out.append(F.when(booked, F.lit("forwarded")).otherwise(F.col(c)).alias(c))
        elif c == "updated_by":
            out.append(F.when(booked, F.lit(actor)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out, booked.alias("booked"))


def dispatch_outcomes(results: DataFrame, live_orders: DataFrame, readiness: DataFrame) -> DataFrame:
    """Per attempted id: ``success`` or the first of not_found, not_ready, carrier_error."""
    attempts = results.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    last = latest_per_order(attempts).select("order_id", "failed")
    live_ids = live_orders.select("order_id", F.lit(True).alias("_live"))
    ready = readiness.select("order_id", "ready")
    j = last.join(live_ids, "order_id", "left").join(ready, "order_id", "left")
    outcome = (F.when(F.col("_live").isNull(), F.lit("not_found"))
               .when(~F.coalesce(F.col("ready"), F.lit(False)), F.lit("not_ready"))
               .when(F.col("failed"), F.lit("carrier_error"))
               .otherwise(F.lit("success")))
    return j.select("order_id", outcome.alias("outcome"))


def reconcile_bookings(orders: DataFrame, results: DataFrame) -> DataFrame:
    """The carrier's bookings beside the waybills on direct orders, with the first finding that applies.

    One row per order id, as given, that was booked or is a live order with a waybill.
    ``results`` come from ``booking_results``; only bookings that gave a waybill count.
    """
    booked = (results.where("not failed and awb is not null").where(~C.blank("given_order_id"))
              .groupBy(F.col("given_order_id").alias("order_id"))
              .agg(F.max_by("awb", F.struct("received_at", "reply_id")).alias("booked_awb"),
                   F.count_distinct("awb").alias("waybills")))
    known = orders.select("order_id", C.nonblank_trim("awb").alias("recorded_awb"), F.col("deleted_at").isNotNull().alias("_deleted"))
    both = known.join(booked, "order_id", "full_outer").where("booked_awb is not null or (not _deleted and recorded_awb is not null)")
    finding = (F.when(F.col("_deleted").isNull(), "unknown_order").when(F.col("_deleted"), "deleted_order")
               .when(F.col("booked_awb").isNull(), "no_booking").when(F.col("waybills") > 1, "double_booking")
               .when(F.col("recorded_awb").isNull(), "not_recorded")
               .when(F.col("recorded_awb") != F.col("booked_awb"), "differs").otherwise("matched"))
    return both.select("order_id", "recorded_awb", "booked_awb", F.coalesce("waybills", F.lit(0).cast("long")).alias("waybills"),
                       finding.alias("finding"))
