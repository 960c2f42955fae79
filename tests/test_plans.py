"""Plan checks: filters reach the scan, and no plan has Python nodes or cartesian joins."""

from __future__ import annotations

import pytest

from orderlens.plans import direct, ingest, lists, operations, reporting


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_scope_reaches_the_scan(spark, data_root):
    plan = physical(reporting.orders_by_state(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(date_confirmed" in plan
    # Only the columns the panel needs are read.
    assert "ReadSchema: struct<date_confirmed:timestamp,date_add:timestamp,delivery_state:string>" in plan


JOBS = [reporting.return_rate_by_state, reporting.claim_insights, reporting.returns_trend,
        reporting.top_returning_products, operations.period_activity, operations.units_by_sku,
        operations.business_day_risk, lists.search_orders, lists.review_queue, lists.repeat_customers_by_phone,
        lists.shipping_windows, lists.tag_lines, direct.direct_breakdowns, direct.shipment_manifest,
        direct.postcode_lookup, ingest.import_order_feed, ingest.pickup_schedule_items]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_nodes(spark, data_root, job):
    plan = physical(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
