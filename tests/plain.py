"""Plain row-by-row readings of the tables, for tests that replay a job one entry after the other."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from orderlens.sources.catalog import parse_catalog

LOCAL = timezone(timedelta(minutes=330))


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def utc(ts: datetime | None) -> datetime | None:
    """As Spark rows give times in a UTC session."""
    return ts and (ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts)


def epoch(seconds: int | None) -> datetime | None:
    return datetime.fromtimestamp(seconds, timezone.utc).replace(tzinfo=None) if seconds else None


def pages(folder: str) -> list[tuple[dict, list[dict]]]:
    """Accepted feed pages with their orders, oldest first."""
    out = []
    for page in sorted(table(folder, "feed_envelopes"), key=lambda p: (p["fetched_at"], p["envelope_id"])):
        try:
            body = json.loads(page["body"])
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("status") == "SUCCESS":
            out.append((page, body.get("orders") or []))
    return out


def is_discount(product: dict) -> bool:
    return (not product.get("sku") or (product.get("price_brutto") or 0) < 0
            or "discount" in (product.get("name") or "").lower())


def sku_key(sku: str | None) -> str | None:
    return sku and sku.replace("﻿", "").strip(" ").upper()


def catalog(spark, folder: str) -> dict:
    return {r.sku: r for r in parse_catalog(spark.read.parquet(f"{folder}/sku_sheet.parquet")).collect()}


def unique(rows: list[dict], key: str) -> list[dict]:
    return list({r[key]: r for r in rows}.values())
