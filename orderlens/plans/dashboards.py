"""Whole dashboards: every panel of one refresh.

``*_panels`` return a ``dict`` of panel name to DataFrame for callers that
render panels separately. The registered jobs return one long DataFrame,
``(panel, row_no, row)``, with each panel row as JSON text. The per-order
rollup that most panels read is built once per refresh and written to the
shared folder, so it is neither recomputed per panel nor lost with an executor.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlens.functions import columns as C
from orderlens.operators import direct as D
from orderlens.operators import operations as O
from orderlens.operators import reports as R
from orderlens.operators.rollup import Scope, order_rollup, scoped_orders, scoped_real_lines
from orderlens.plans.settings import DEFAULT, ReportSettings
from orderlens.session import materialize
from orderlens.sources.tables import Tables


def facets_for(t: Tables, scope: Scope) -> DataFrame:
    """Filter lists of a scoped dashboard: states ignore the state and city filters, cities only the city one."""
    no_place = replace(scope, state=None, city=None)
    no_city = replace(scope, city=None)
    return R.location_facets(scoped_orders(t.mp_orders, no_place, t.mp_lines),
                             scoped_orders(t.mp_orders, no_city, t.mp_lines))


def long_form(panels: dict[str, DataFrame]) -> DataFrame:
    """Union of panels as ``(panel, row_no, row)`` with ``row`` the panel row as JSON.

    Ranked panels (top lists and the case lists, which hold every scoped order)
    use their own ``rank`` as ``row_no``, so no panel-wide window is needed.
    Other panels are bounded (a day, week or month series, a few periods, one
    row per label) and are numbered by their key, then the row text.
    """
    out = None
    for name, df in panels.items():
        row = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        if "rank" in df.columns:
            part = df.select(F.lit(name).alias("panel"), F.col("rank").cast("int").alias("row_no"), row.alias("row"))
        else:
            key = next((c for c in ("day", "week", "month", "period", "key") if c in df.columns), None)
            k = F.col(key).cast("string") if key else F.lit("")
            numbered = df.select(k.alias("_k"), row.alias("row"))
            order = Window.orderBy("_k", "row")
            part = numbered.select(F.lit(name).alias("panel"), F.row_number().over(order).alias("row_no"), "row")
        out = part if out is None else out.unionByName(part)
    return out


def executive_panels(t: Tables, settings: ReportSettings = DEFAULT, scope: Scope | None = None) -> dict:
    scope = scope or Scope(rng=settings.year)
    # Most panels read the rollup; it is built once and written to the shared folder.
    rollup = materialize(order_rollup(t.mp_orders, t.mp_lines, scope), "order_rollup")
    scoped = scoped_orders(t.mp_orders, scope, t.mp_lines)
    lines = scoped_real_lines(t.mp_lines, scoped)
    return {
        "summary": R.executive_summary(rollup),
        "orders_trend": R.orders_trend(scoped, scope.rng),
        "returned_orders_trend": R.returned_orders_trend(scoped, scope.rng),
        "input_gap_trend": R.input_gap_trend(rollup, scope.rng),
        "issue_distribution": R.issue_distribution(rollup),
        "orders_by_thickness": R.orders_by_label(lines, C.thickness_label(), True),
        "orders_by_state": R.orders_by_label(scoped, C.label("delivery_state", "Not available"), False),
        "orders_by_sku": R.orders_by_label(lines, C.label("sku", "Unknown SKU"), True),
        "orders_by_price_band": R.orders_by_price_band(scoped),
        "location_facets": facets_for(t, scope),
        "recent_activity": R.recent_activity(rollup),
    }


def _flag_panels(t: Tables, kind: R.FlagKind, settings: ReportSettings, scope: Scope | None) -> dict:
    scope = scope or Scope(rng=settings.year)
    rollup = materialize(order_rollup(t.mp_orders, t.mp_lines, scope), "order_rollup")
    lines = scoped_real_lines(t.mp_lines, scoped_orders(t.mp_orders, scope, t.mp_lines))
    return {
        "trend": R.event_trend(rollup, kind, scope.rng, "week" if kind is R.RETURNS else "month"),
        "rate_by_thickness": R.rate_by_thickness(lines, kind),
        "rate_by_state": R.rate_by_state(rollup, kind),
        "by_status": R.by_status(rollup, kind),
        "top_cities": R.top_cities(rollup, kind),
        "top_products": R.top_products(lines, kind),
        "location_facets": facets_for(t, scope),
    }, rollup, lines


def returns_panels(t: Tables, settings: ReportSettings = DEFAULT, scope: Scope | None = None) -> dict:
    panels, rollup, lines = _flag_panels(t, R.RETURNS, settings, scope)
    panels.update({
        "summary": R.returns_summary(rollup, (scope or Scope(rng=settings.year)).rng),
        "reasons": R.flagged_line_labels(lines, R.RETURNS, "return_initiated_reason"),
        "followups": R.flagged_line_labels(lines, R.RETURNS, "return_initiated_followup_action"),
        "compromised": R.compromised_breakdown(rollup),
        "details": R.return_details(rollup),
        "pending": R.pending_returns(rollup),
    })
    return panels


def claims_panels(t: Tables, settings: ReportSettings = DEFAULT, scope: Scope | None = None) -> dict:
    panels, rollup, lines = _flag_panels(t, R.CLAIMS, settings, scope)
    panels.update({
        "summary": R.claims_summary(rollup),
        "issues": R.flagged_line_labels(lines, R.CLAIMS, "safety_claim_issues"),
        "insights": R.claim_insights(rollup, lines, settings.offset_minutes),
        "order_details": R.claim_order_details(rollup),
        "cases": R.claim_cases(rollup),
    })
    return panels


def operations_panels(t: Tables, settings: ReportSettings = DEFAULT) -> dict:
    o, l = t.mp_orders, t.mp_lines
    return {
        "period_activity": O.period_activity(o, l, settings.as_of, settings.offset_minutes),
        "period_missing_inputs": O.period_missing_inputs(o, l, settings.as_of, settings.offset_minutes),
        "daily_activity": O.daily_activity(o, l, settings.chart),
        "daily_incomplete_lines": O.daily_incomplete_lines(o, l, settings.chart),
        "business_day_risk": O.business_day_risk(o, l, settings.as_of, 7, settings.offset_minutes),
        "orders_by_location": O.orders_by_location(o, settings.chart),
        "lines_by_thickness": O.lines_by_thickness(o, l, settings.chart),
        "units_by_sku": O.units_by_sku(o, l, settings.chart),
        "returns_by_location": O.returns_by_location(o, l, settings.chart),
    }


def direct_panels(t: Tables, settings: ReportSettings = DEFAULT) -> dict:
    scoped = D.scope(t.direct_orders, settings.year)
    return {
        "summary": D.summary(scoped, settings.year),
        "trends": D.trends(scoped, settings.year),
        "breakdowns": D.breakdowns(scoped, t.direct_items),
        "facets": D.facets(scoped),
    }


def operations_dashboard(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Operations dashboard: recent periods, daily trends, business-day risk and four charts."""
    return long_form(operations_panels(Tables(spark, folder), settings))


def executive_dashboard(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Executive dashboard over the reporting year."""
    return long_form(executive_panels(Tables(spark, folder), settings))


def returns_dashboard(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Returns dashboard over the reporting year."""
    return long_form(returns_panels(Tables(spark, folder), settings))


def claims_dashboard(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Safety-claims dashboard over the reporting year."""
    return long_form(claims_panels(Tables(spark, folder), settings))


def direct_dashboard(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Direct-order dashboard over the reporting year."""
    return long_form(direct_panels(Tables(spark, folder), settings))
