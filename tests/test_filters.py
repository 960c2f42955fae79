"""Order-list filters and dashboard scope against plain pandas on the small tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from orderlens.functions.periods import DayRange
from orderlens.operators.lists import LineFilters, OrderFilters, filter_by_line, filter_orders
from orderlens.operators.rollup import Scope, scoped_orders


def frames(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return (spark.read.parquet(f"{folder}/mp_orders.parquet"), spark.read.parquet(f"{folder}/mp_lines.parquet"),
            pd.read_parquet(f"{folder}/mp_orders.parquet"), pd.read_parquet(f"{folder}/mp_lines.parquet"))


def blank(s):
    return s.isna() | (s.fillna("").str.strip() == "")


def test_line_filters_hold_on_one_line(spark, data_root):
    o, l, _, pl = frames(spark, data_root)
    cases = [
        (LineFilters(width=("lte", 24.5), length=("gt", 36)),
         (pl.default_width_in_inches <= 24.5) & (pl.default_length_in_inches > 36)),
        (LineFilters(width=("around", 24)), pl.default_width_in_inches == 24),
        (LineFilters(exclude={"return_initiated": True}, is_round=False),
         (pl.return_initiated != True) & (pl.is_round == False)),
        (LineFilters(missing_customer_inputs=True),
         pl.customer_width_in_inches.isna() & pl.customer_length_in_inches.isna()
         & blank(pl.corner_radius_and_notes) & pl.customer_width_in_mm.isna() & pl.customer_length_in_mm.isna()),
        (LineFilters(has_customer_inputs=True, sku="tp-15*"),
         ~(pl.customer_width_in_inches.isna() & pl.customer_length_in_inches.isna()
           & blank(pl.corner_radius_and_notes)) & pl.sku.fillna("").str.lower().str.startswith("tp-15")),
    ]
    for filters, mask in cases:
        orders, lines = filter_by_line(o, l, filters)
        want_lines = set(pl[mask.fillna(False)].line_id)
        assert {r.line_id for r in lines.collect()} == want_lines
        assert {r.order_id for r in orders.collect()} == set(pl[pl.line_id.isin(want_lines)].order_id)


def test_order_filters(spark, data_root):
    o, _, po, _ = frames(spark, data_root)
    start = datetime(2026, 6, 29, 10, 15, tzinfo=timezone.utc)
    end = datetime(2026, 6, 30, 8, 0, tzinfo=timezone.utc)
    t = po.date_confirmed.fillna(po.date_add)
    cases = [
        (OrderFilters(phone="*91*"), po.phone.fillna("").str.contains("91")),
        (OrderFilters(city="pur", confirmed=True), po.delivery_city.fillna("").str.lower().str.contains("pur")
         & po.confirmed),
        (OrderFilters(date_from=start, date_to=end), (t >= start) & (t <= end)),
        (OrderFilters(order_id="40?-*"), po.order_id.str.match(r"^40.-")),
    ]
    for filters, mask in cases:
        got = {r.order_id for r in filter_orders(o, filters).select("order_id").collect()}
        assert got == set(po[mask.fillna(False)].order_id)


def test_scope_line_tests_may_use_different_lines(spark, data_root):
    o, l, po, pl = frames(spark, data_root)
    rng = DayRange.year(2026)
    scope = Scope(rng=rng, status="manufactured", claimed=False, returned=True, thickness="1 MM")
    got = {r.order_id for r in scoped_orders(o, scope, l).select("order_id").collect()}
    real = pl[~pl.is_discount_line]
    key = real.thickness.fillna("").str.lower().str.replace(" ", "")
    t = po.date_confirmed.fillna(po.date_add)
    base = po[(t >= rng.start) & (t < rng.end) & (po.order_status == "manufactured")].order_id
    with_thick = set(real[key == "1mm"].order_id)
    returned = set(real[real.return_initiated == True].order_id)
    claimed = set(real[real.safety_claimed == True].order_id)
    assert got == {i for i in base if i in with_thick and i in returned and i not in claimed}


def test_dashboard_facets_ignore_place_filters(spark, data_root):
    from orderlens.plans.dashboards import facets_for
    from orderlens.sources.tables import Tables

    t = Tables(spark, f"{data_root}/sf0.001")
    scope = Scope(rng=DayRange.year(2026), state="Maharashtra", city="Nowhere", status="manufactured")
    got = facets_for(t, scope).collect()
    states = {r.value for r in got if r.kind == "state"}
    cities = {r.value for r in got if r.kind == "city"}
    base = scoped_orders(t.mp_orders, Scope(rng=scope.rng, status="manufactured"))
    assert states == {r.s.strip() for r in base.select(F.col("delivery_state").alias("s")).collect()
                      if r.s and r.s.strip()}
    in_state = base.where(F.col("delivery_state") == "Maharashtra")
    assert cities == {r.c.strip() for r in in_state.select(F.col("delivery_city").alias("c")).collect()
                      if r.c and r.c.strip()}


def test_worklist_defaults_step_aside_for_user_filters(spark, data_root):
    from orderlens.operators.lists import worklist

    o, l, po, pl = frames(spark, data_root)

    def ids(df):
        return {r.order_id for r in df.collect()}

    flagged = set(pl[pl.return_initiated == True].order_id)
    assert ids(worklist(o, l, "returns")) == flagged & set(po.order_id)
    some_id = sorted(po.order_id)[0]
    assert ids(worklist(o, l, "returns", filters=OrderFilters(order_id=some_id))) == {some_id}
    not_flagged = set(pl[pl.return_initiated == False].order_id)
    assert ids(worklist(o, l, "returns", line_filters=LineFilters(return_initiated=False))) == not_flagged
    from orderlens.operators.lists import search_orders
    # A search replaces the default: every match is listed, flagged or not.
    assert ids(worklist(o, l, "returns", search="kala")) == ids(search_orders(o, l, "kala"))
    returned = set(po[po.order_status == "returned"].order_id)
    assert ids(worklist(o, l, "claims")) == returned
    assert ids(worklist(o, l, "claims", filters=OrderFilters(status="cancelled"))) == set(
        po[po.order_status == "cancelled"].order_id)
    assert ids(worklist(o, l, "claims", filters=OrderFilters(order_id=some_id))) == {some_id}
