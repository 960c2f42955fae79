"""Feed envelopes, the catalogue sheet, carrier replies, pickup pages and phone rules.

Order ids, names, phones and replies below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone


from orderlens.functions.columns import is_json
from orderlens.operators import courier as K
from orderlens.sources.catalog import parse_catalog

AS_OF = datetime(2026, 12, 31, 12, tzinfo=timezone.utc)
FETCHED = datetime(2026, 1, 1, tzinfo=timezone.utc)


def envelopes(spark, bodies):
    rows = [(i + 1, FETCHED, "manual_import", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "envelope_id bigint, fetched_at timestamp, origin string, "
                                       "window_from timestamp, body string")


def order(ext, products, **kw):
    base = {"order_id": 7, "external_order_id": ext, "order_source_id": 0, "confirmed": True,
            "date_confirmed": 0, "date_add": 1735689600, "phone": "", "delivery_fullname": "Test Buyer",
            "payment_done": 0, "products": products}
    base.update(kw)
    return base


def product(pid, sku, name="Cover", price=100.0, qty=1.0):
    return {"order_product_id": pid, "sku": sku, "name": name, "price_brutto": price, "quantity": qty}


def sheet(spark, rows):
    return spark.createDataFrame(rows, "row_no int, sku string, thickness string, width_in_inches string, "
                                       "length_in_inches string, width_in_mm string, length_in_mm string, "
                                       "weight_kg string, is_round string, dimension string")


def test_catalog_rules(spark):
    cat = parse_catalog(sheet(spark, [
        (1, "﻿ab-1", " 2mm", "36", "60", "0", "1524", "2.5", "no", "36 x 60"),
        (2, "AB-1 ", "3mm", "24", "36", "", "", "1,25", "Yes", ""),
        (3, "r-42", "4mm", "0", "0", "0", "0", "1.2kg", "", "42 inch round"),
        (4, "p-1", "1mm", "n/a", "", "", "", "1", "TRUE", "24 x 36.5"),
        (5, "q-1", "1mm", "", "", "7", "8", "1", "0", "1.2.3 x 4"),
        (6, "  ", "1mm", "1", "1", "1", "1", "1", "1", "1 x 1"),
    ]))
    got = {r.sku: r for r in cat.collect()}
    assert set(got) == {"AB-1", "R-42", "P-1", "Q-1"}
    ab = got["AB-1"]  # the later row wins whole
    assert (ab.thickness, ab.width_in_mm, ab.length_in_mm, ab.weight_kg, ab.is_round) == ("3mm", 610.0, 914.0,
                                                                                          0.0, True)
    r = got["R-42"]
    assert (r.width_in_inches, r.length_in_inches, r.width_in_mm, r.is_round) == (42.0, 42.0, 1067.0, True)
    p = got["P-1"]
    assert (p.width_in_inches, p.length_in_inches, p.length_in_mm) == (24.0, 36.5, 927.0)
    q = got["Q-1"]
    assert (q.width_in_inches, q.width_in_mm, q.length_in_mm) == (0.0, 7.0, 8.0)


def postcode_answers(spark, bodies, status=200):
    """Answers to made-up postcode replies, in order; every lookup asked for 700000."""
    states = spark.createDataFrame([("xy", "Example State", 3)], "state_code string, state_name string, followup_days int")
    rows = [(i, AS_OF, "pincode", None, "700000", status, body if isinstance(body, str) else json.dumps(body))
            for i, body in enumerate(bodies)]
    replies = spark.createDataFrame(rows, "reply_id bigint, received_at timestamp, kind string, order_id string, "
                                          "requested_pincode string, http_status int, body string")
    return [r for _, r in sorted((r.reply_id, r) for r in K.postcode_answers(replies, states).collect())]


def test_postcode_aliases_are_tried_in_order(spark):
    entry = {"postcode": "4", "postal_code": "3", "pincode": " ", "location": "last", "taluk": " third ", "district_name": "D",
             "st": "XY", "country_name": "Elsewhere"}
    both = {"data": [{"city": "from data"}], "pin_codes": [entry], "postal_codes": []}
    got = postcode_answers(spark, [both, {"pin_codes": [dict(entry, pin=5.0, city="first")]}, {"data": [{"state_name": "S"}]}])
    assert [(r.pincode, r.city, r.state) for r in got] == [("3", "third", "Example State"), ("5", "first", "Example State"),
                                                          ("700000", None, "S")]
    assert [(r.district, r.country) for r in got] == [("D", "Elsewhere"), ("D", "Elsewhere"), (None, "India")]


def test_postcode_nested_object_overrides_outer_keys(spark):
    nested = {"city": "outer", "district": "kept", "postal_code": {"city": "inner", "pin": 12}}
    got = postcode_answers(spark, [{"postal_codes": [{"note": "no place"}, nested]}])[0]
    assert (got.pincode, got.city, got.district) == ("12", "inner", "kept")


def test_postcode_flags(spark):
    values = [True, False, 2, 0, -0.5, "Yes", "n", "TRUE", "maybe", "", None]
    got = postcode_answers(spark, [{"data": [{"city": "C", "cash": v, "prepaid": v}]} for v in values])
    expected = [True, False, True, False, True, True, False, True, False, False, False]
    assert [r.cod for r in got] == expected and [r.prepaid for r in got] == expected


def test_postcode_replies_without_an_answer(spark):
    unusable = [{}, {"data": []}, {"data": [{"cod": True}]}, "not json", '{"data": [{"city": "C"}]} more']
    assert not any(r.found or r.pincode for r in postcode_answers(spark, unusable))
    assert not postcode_answers(spark, [{"data": [{"city": "C"}]}], status=404)[0].found


def test_catalog_csv_headers_and_last_duplicate(spark, tmp_path):
    # A made-up sheet with loose header names and a repeated SKU.
    text = ("﻿SKU,Thickness,Width_In_Inches,length-in-inches,Width in  MM,Length in mm,Weight,Is_Round,Dimension\n"
            "ab-1,2mm,36,60,914,1524,2.5,no,36 x 60\n"
            "AB-1,3mm,24,36,0,0,1.5,yes,\n"
            ",1mm,1,1,1,1,1,1,\n")
    path = tmp_path / "sheet.csv"
    path.write_text(text, encoding="utf-8")
    from orderlens.sources.catalog import read_catalog_csv
    cat = parse_catalog(read_catalog_csv(spark, str(path))).collect()
    assert len(cat) == 1
    row = cat[0]
    assert (row.sku, row.thickness, row.width_in_mm, row.length_in_mm, row.weight_kg, row.is_round) == (
        "AB-1", "3mm", 610.0, 914.0, 1.5, True)


def test_json_bodies_are_judged_whole(spark):
    bodies = {'{"a": 1}': True, '{"a": 1, "a": 2}': True, '{"a": 1} rest': False, '{"a": 1': False, '{"a": 1}, {"b": 2}': False, "": False,
              "<html>": False, '{"a": [1, {"b": null}]}': True,
              '{"a": 1}] rest': False, "{'a': 1}": False, '{"a": NaN}': False, "],[": False, ' [1, "x"] ': True}
    df = spark.createDataFrame([(b,) for b in bodies] + [(None,)], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_json(df["body"])).collect()} == {**bodies, None: False}
