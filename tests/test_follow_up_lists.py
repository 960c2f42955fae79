"""Cut list, return cohorts and booking reconciliation against plain versions."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from orderlens.plans.direct import reconcile_bookings
from orderlens.plans.lists import cut_list
from orderlens.plans.reporting import return_cohorts
from tests.plain import LOCAL, table, unique, utc

FOLDERS = ["sf0.001", "odd"]
LABELS = {"1mm": "1 mm", "1.5mm": "1.5 mm", "2mm": "2 mm", "3mm": "3 mm"}


@pytest.mark.parametrize("name", FOLDERS)
def test_cut_list(spark, data_root, tmp_path, name):
    folder = f"{data_root}/{name}"
    orders = {r["order_id"]: r for r in table(folder, "mp_orders") if r["order_status"] == "received"}
    by_material = defaultdict(list)
    for line in table(folder, "mp_lines"):
        if line["is_discount_line"] or line["order_id"] not in orders:
            continue
        order, raw = orders[line["order_id"]], line["thickness"] or ""
        material = LABELS.get(raw.replace(" ", "").lower()) or raw.strip(" ") or "Not set"
        size = (None, None)
        for kind, unit, factor in (("customer", "mm", 1), ("customer", "inches", 25.4), ("default", "mm", 1), ("default", "inches", 25.4)):
            w, h = line[f"{kind}_width_in_{unit}"], line[f"{kind}_length_in_{unit}"]
            if (w or 0) > 0 and (h or 0) > 0:
                size = w * factor, h * factor
                break
        pieces = line["quantity"] or 1.0
        area = size[0] * size[1] * pieces / 1_000_000 if size[0] else None
        priority = (order["priority"] or "").strip(" ").lower()
        urgency = ("p1", "p2", "p3", "p4").index(priority) if priority in ("p1", "p2", "p3", "p4") else 4
        by_material[material].append(((urgency, order["date_confirmed"] or order["date_add"], line["order_id"], line["line_id"]),
                                      (*size, line["is_round"], pieces, area and pytest.approx(area),
                                       (line["corner_radius_and_notes"] or "").strip(" ") or None)))
    expected = {key[3]: (key[2], material, rank, *rest) for material, rows in by_material.items()
                for rank, (key, rest) in enumerate(sorted(rows, key=lambda r: r[0]), 1)}
    found = {r.line_id: tuple(r)[1:] for r in cut_list(spark, folder, out_dir=str(tmp_path / "cuts")).collect()}
    assert found == expected
    needs = spark.read.parquet(str(tmp_path / "cuts" / "material")).collect()
    assert {r.thickness: r.pieces for r in needs} == {m: sum(rest[3] for _, rest in rows) for m, rows in by_material.items()}
    assert spark.read.parquet(str(tmp_path / "cuts" / "without_size")).count() == sum(r[3] is None for r in expected.values())


@pytest.mark.parametrize("name", FOLDERS)
def test_return_cohorts(spark, data_root, name):
    folder, last = f"{data_root}/{name}", 2026 * 12 + 11

    def month(ts):
        local = utc(ts) + LOCAL.utcoffset(None)
        return local.year * 12 + local.month - 1

    placed = {r["order_id"]: r["date_confirmed"] or r["date_add"] for r in table(folder, "mp_orders")}
    returned = {}
    for line in table(folder, "mp_lines"):
        if line["return_initiated"] and not line["is_discount_line"] and line["order_id"] in placed:
            at = line["return_initiated_updated_at"] or line["updated_at"] or placed[line["order_id"]]
            returned[line["order_id"]] = min(at, returned.get(line["order_id"], at))
    expected = {}
    for cohort in {month(t) for t in placed.values()}:
        own = [i for i, t in placed.items() if month(t) == cohort]
        ages = [max(0, month(returned[i]) - cohort) for i in own if i in returned and month(returned[i]) <= last]
        for age in range(last - cohort + 1):
            n = sum(a <= age for a in ages)
            expected[f"{cohort // 12}-{cohort % 12 + 1:02d}", age] = (len(own), n, pytest.approx(100 * n / len(own)))
    assert {(r.cohort, r.months_since): tuple(r)[2:] for r in return_cohorts(spark, folder).collect()} == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_reconcile_bookings(spark, data_root, name):
    folder, booked = f"{data_root}/{name}", defaultdict(list)
    for reply in unique(table(folder, "courier_replies"), "reply_id"):
        try:
            body = json.loads(reply["body"])
        except ValueError:
            continue
        if reply["kind"] != "booking" or reply["http_status"] >= 400 or not isinstance(body, dict) or not reply["order_id"]:
            continue
        first = (body.get("packages") or [{}])[0]
        if (first.get("waybill") or "").strip(" "):
            booked[reply["order_id"]].append((reply["received_at"], reply["reply_id"], first["waybill"].strip(" ")))
    orders = {r["order_id"]: r for r in table(folder, "direct_orders")}
    expected = {}
    for order_id in {*booked, *orders}:
        order = orders.get(order_id)
        recorded = order and (order["awb"] or "").strip(" ") or None
        latest = max(booked[order_id])[2] if booked.get(order_id) else None
        codes = len({b[2] for b in booked.get(order_id, [])})
        if latest is None and (recorded is None or order["deleted_at"]):
            continue
        finding = ("unknown_order" if order is None else "deleted_order" if order["deleted_at"] else "no_booking" if latest is None
                   else "double_booking" if codes > 1 else "not_recorded" if recorded is None else
                   "differs" if recorded != latest else "matched")
        expected[order_id] = (recorded, latest, codes, finding)
    assert {r.order_id: tuple(r)[1:] for r in reconcile_bookings(spark, folder).collect()} == expected
