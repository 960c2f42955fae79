"""Column expressions shared by the order reports.

All of them are built-in Spark expressions, so they run inside generated code
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The four standard sheet thicknesses: normalised key and display label, in
# size order.
STANDARD_THICKNESSES = (("1mm", "1 mm"), ("1.5mm", "1.5 mm"), ("2mm", "2 mm"), ("3mm", "3 mm"))

# Order statuses in workflow order; anything else sorts after them.
STATUS_ORDER = ("received", "manufactured", "cancelled", "returned")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_time(prefix: str = "") -> Column:
    """When the order was placed: ``coalesce(date_confirmed, date_add)``."""
    return F.coalesce(F.col(prefix + "date_confirmed"), F.col(prefix + "date_add"))


def blank(c: str | Column) -> Column:
    """NULL, or empty after trimming spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def label(c: str | Column, fallback: str) -> Column:
    """Trimmed value, or ``fallback`` when NULL or blank."""
    c = col(c)
    return F.when(blank(c), F.lit(fallback)).otherwise(F.trim(c))


def nonblank_trim(c: str | Column) -> Column:
    """Trimmed value, NULL when blank."""
    c = col(c)
    return F.when(blank(c), F.lit(None).cast("string")).otherwise(F.trim(c))


def customer_name(fallback: str = "Unknown customer") -> Column:
    """First non-blank of the delivery name and the marketplace login."""
    return F.coalesce(nonblank_trim("delivery_fullname"), nonblank_trim("user_login"), F.lit(fallback))


def real_line() -> Column:
    """A line that is not a discount line."""
    return ~F.coalesce(F.col("is_discount_line"), F.lit(False))


def flag(c: str | Column) -> Column:
    """Three-valued flag read as true only when set true."""
    return F.coalesce(col(c), F.lit(False))


def thickness_key(c: str | Column = "thickness") -> Column:
    """Lower-cased thickness with spaces removed; NULL reads as ''."""
    return F.lower(F.replace(F.coalesce(col(c), F.lit("")), F.lit(" "), F.lit("")))


def thickness_label(c: str | Column = "thickness", fallback: str = "Not set") -> Column:
    """Standard label for the four sheet thicknesses, else the trimmed value."""
    key = thickness_key(c)
    out = label(c, fallback)
    for k, lab in reversed(STANDARD_THICKNESSES):
        out = F.when(key == k, F.lit(lab)).otherwise(out)
    return out


def sku_key(c: str | Column = "sku") -> Column:
    """Catalogue key of a SKU: byte-order mark removed, trimmed, upper-cased."""
    return F.upper(F.trim(F.regexp_replace(col(c), "﻿", "")))


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100``, unrounded; 0 when the denominator is 0."""
    n, d = col(numerator), col(denominator)
    return F.when(d == 0, F.lit(0.0)).otherwise(n.cast("double") / d.cast("double") * 100.0)


def status_rank(c: str | Column = "order_status") -> Column:
    """Workflow position of an order status: 1..4, anything else 5."""
    c = col(c)
    out = F.lit(5)
    for i, s in reversed(list(enumerate(STATUS_ORDER, start=1))):
        out = F.when(c == s, F.lit(i)).otherwise(out)
    return out


def wildcard_pattern(value: str) -> str:
    """Turn a user search value into a LIKE pattern.

    The value is trimmed; ``*`` matches any run and ``?`` one character. A
    value with neither matches anywhere. Backslashes are dropped, because a
    backslash before an ordinary character is an invalid LIKE escape.
    """
    v = value.strip().replace("\\", "").replace("*", "%").replace("?", "_")
    if "%" not in v and "_" not in v:
        v = f"%{v}%"
    return v


def wildcard_match(c: str | Column, value: str) -> Column:
    """Case-insensitive wildcard match (see ``wildcard_pattern``)."""
    return col(c).ilike(wildcard_pattern(value))


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test, with the text taken literally."""
    return F.locate(text.lower(), F.lower(col(c))) > 0


def digits(c: str | Column) -> Column:
    """All decimal digits of a value, in order."""
    return F.regexp_replace(F.coalesce(col(c), F.lit("")), "[^0-9]", "")


def whole_number_text(c: str | Column) -> Column:
    """A number as text: whole numbers without decimals, others as Spark prints them."""
    c = col(c)
    return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))


def sorted_join(values: Column, sep: str) -> Column:
    """Sorted distinct non-NULL values of an aggregated array joined by ``sep``; NULL when none."""
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(values)), sep), F.lit(""))


def is_json(body: Column) -> Column:
    """Whether ``body`` is one whole JSON value: of any size, with nothing around it, repeated keys allowed.

    The body is read as the first of two array elements, the second being its own hash.
    Text after the value would add elements or end the array early, so the hash would not
    be the second and last one.
    """
    mark = F.sha2(body, 256)
    values = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(values) == 2) & (F.get(values, 1) == mark), F.lit(False))
