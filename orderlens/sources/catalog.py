"""The product catalogue: the uploaded sheet parsed into one clean row per SKU.

Sheet values arrive as typed text. Numbers that are not plain decimal numbers
read as 0; sizes missing from the size columns are filled from the free-text
``dimension`` (``36 x 60`` or ``42 inch round``). For a SKU listed more than
once, the sheet's last row counts, chosen with one ``max_by`` per SKU key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.functions import columns as C

INCH_TO_MM = 25.4
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

CATALOG_COLUMNS = ("sku", "thickness", "width_in_inches", "length_in_inches", "width_in_mm", "length_in_mm",
                   "weight_kg", "is_round")


def sheet_number(c: str | Column) -> Column:
    """Trimmed text read as a decimal number, else 0."""
    v = F.trim(C.col(c))
    return F.when(v.rlike(_DECIMAL), v.cast("double")).otherwise(F.lit(0.0))


def first_number(text: Column) -> Column:
    """The first run of digits and dots as a number; NULL when none or not a valid number."""
    run = F.regexp_extract(text, "[0-9.]+", 0)
    return F.when(run.rlike(_PLAIN), run.cast("double"))


def _mm(inches: Column) -> Column:
    return F.round(inches * INCH_TO_MM)


def parse_catalog(sheet: DataFrame) -> DataFrame:
    """One row per SKU key with sizes filled from the dimension text."""
    rows = (sheet.select(
        "row_no", C.sku_key("sku").alias("sku"), F.trim("thickness").alias("thickness"),
        sheet_number("width_in_inches").alias("wi"), sheet_number("length_in_inches").alias("li"),
        sheet_number("width_in_mm").alias("wm"), sheet_number("length_in_mm").alias("lm"),
        sheet_number("weight_kg").alias("weight_kg"),
        F.lower(F.trim("is_round")).isin("yes", "true", "1").alias("is_round"),
        F.lower(F.trim("dimension")).alias("dim"))
        .where(F.col("sku").isNotNull() & (F.col("sku") != "")))
    latest = (rows.groupBy("sku").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "sku"]), "row_no").alias("r"))
              .select("sku", "r.*"))
    has_inches = (F.col("wi") > 0) & (F.col("li") > 0)
    dim = F.coalesce(F.col("dim"), F.lit(""))
    is_round_text = dim.contains("round")
    diameter = first_number(dim)
    parts = F.split(dim, "x")
    w_text = first_number(F.get(parts, 0))
    l_text = F.when(F.size(parts) >= 2, first_number(F.get(parts, 1)))
    from_round = ~has_inches & is_round_text & (diameter > 0)
    from_pair = ~has_inches & ~is_round_text & (F.size(parts) >= 2) & (w_text > 0) & (l_text > 0)
    wi = F.when(from_round, diameter).when(from_pair, w_text).otherwise(F.col("wi"))
    li = F.when(from_round, diameter).when(from_pair, l_text).otherwise(F.col("li"))
    wm = (F.when(from_round, _mm(diameter)).when(from_pair, _mm(w_text))
          .when(has_inches & (F.col("wm") == 0), _mm(F.col("wi"))).otherwise(F.col("wm")))
    lm = (F.when(from_round, _mm(diameter)).when(from_pair, _mm(l_text))
          .when(has_inches & (F.col("lm") == 0), _mm(F.col("li"))).otherwise(F.col("lm")))
    return latest.select(
        "sku", "thickness", wi.alias("width_in_inches"), li.alias("length_in_inches"),
        wm.alias("width_in_mm"), lm.alias("length_in_mm"), "weight_kg",
        (F.col("is_round") | from_round).alias("is_round"))


def require_rows(catalog: DataFrame) -> DataFrame:
    """Fail when the sheet gave no valid SKU row (checked with a one-row probe)."""
    if not catalog.take(1):
        raise ValueError("the catalogue sheet has no valid SKU row")
    return catalog


def _header_key(name: str) -> str:
    """Header match key: byte-order mark removed, lower-cased, ``_`` and ``-`` as spaces, spaces collapsed."""
    cleaned = name.replace("﻿", "").strip().lower().replace("_", " ").replace("-", " ")
    return " ".join(cleaned.split())


# Sheet columns and the header names that fill them, first match wins.
SHEET_HEADERS = {
    "sku": ("sku",), "thickness": ("thickness",), "width_in_inches": ("width in inches",),
    "length_in_inches": ("length in inches",), "width_in_mm": ("width in mm",), "length_in_mm": ("length in mm",),
    "weight_kg": ("weight (kg)", "weight"), "is_round": ("is round",), "dimension": ("dimension",),
}


def read_catalog_csv(spark, path: str) -> DataFrame:
    """Read an uploaded catalogue CSV into the sheet's shape (all values as text).

    Headers are matched after removing a byte-order mark, lower-casing, reading
    ``_`` and ``-`` as spaces and collapsing spaces; absent columns read as
    ''. ``row_no`` keeps the file order, taken before any shuffle, so the last
    of repeated SKUs can win in ``parse_catalog``.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).csv(path))
    by_key = {}
    for c in raw.columns:
        by_key.setdefault(_header_key(c), c)
    cols = []
    for target, names in SHEET_HEADERS.items():
        source = next((by_key[n] for n in names if n in by_key), None)
        value = F.coalesce(F.col(f"`{source}`"), F.lit("")) if source else F.lit("")
        cols.append(value.alias(target))
    return raw.select((F.monotonically_increasing_id() + 1).alias("row_no"), *cols)
