"""Runnable reporting-year jobs: executive, returns and safety-claims panels.

Each job takes ``(spark, folder)`` (plus optional settings), reads the stored
order tables from ``folder`` and returns one panel as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions import columns as C
from orderlens.operators import reports as R
from orderlens.operators.cohorts import return_cohorts as _return_cohorts
from orderlens.operators.rollup import ROLLUP_COLUMNS, Scope, order_rollup, scoped_orders, scoped_real_lines
from orderlens.plans.settings import DEFAULT, ReportSettings
from orderlens.sources.tables import Tables


def _year_scope(settings: ReportSettings) -> Scope:
    return Scope(rng=settings.year)


def _rollup(spark: SparkSession, folder: str, settings: ReportSettings) -> DataFrame:
    t = Tables(spark, folder)
    return order_rollup(t.mp_orders, t.mp_lines, _year_scope(settings))


def _scoped(spark: SparkSession, folder: str, settings: ReportSettings) -> DataFrame:
    t = Tables(spark, folder)
    return scoped_orders(t.mp_orders, _year_scope(settings))


def _real_lines(spark: SparkSession, folder: str, settings: ReportSettings) -> DataFrame:
    t = Tables(spark, folder)
    return scoped_real_lines(t.mp_lines, scoped_orders(t.mp_orders, _year_scope(settings)))


# ------------------------------------------------------------------- rollup


def order_rollup_report(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """One summary row per order of the reporting year."""
    return _rollup(spark, folder, settings).select(*ROLLUP_COLUMNS)


def location_facets(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Distinct states and cities of the year's orders, for filter lists."""
    return R.location_facets(_scoped(spark, folder, settings))


# ---------------------------------------------------------------- executive


def executive_summary(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Headline order, status, claim, issue and open-return counts."""
    return R.executive_summary(_rollup(spark, folder, settings))


def issue_distribution(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders split into returned, safety claimed, other issues and no issues."""
    return R.issue_distribution(_rollup(spark, folder, settings))


def orders_by_thickness(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Distinct orders per normalised thickness label of their real lines."""
    return R.orders_by_label(_real_lines(spark, folder, settings), C.thickness_label(), True)


def orders_by_state(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders per trimmed delivery state, without limit."""
    return R.orders_by_label(_scoped(spark, folder, settings), C.label("delivery_state", "Not available"), False)


def orders_by_sku(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Distinct orders per trimmed SKU of real lines, without limit."""
    return R.orders_by_label(_real_lines(spark, folder, settings), C.label("sku", "Unknown SKU"), True)


def orders_by_price_band(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders per band of main product price, in band order."""
    return R.orders_by_price_band(_scoped(spark, folder, settings))


def recent_activity(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The twenty orders touched most recently."""
    return R.recent_activity(_rollup(spark, folder, settings))


def orders_trend(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders per IST day of the year, zero-filled."""
    return R.orders_trend(_scoped(spark, folder, settings), settings.year)


def returned_orders_trend(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders in status returned per IST day of their status change."""
    return R.returned_orders_trend(_scoped(spark, folder, settings), settings.year)


def input_gap_trend(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Daily share of orders with a real line lacking customer inputs."""
    return R.input_gap_trend(_rollup(spark, folder, settings), settings.year)


# ------------------------------------------------------------------ returns


def returns_summary(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Headline return figures and rates."""
    return R.returns_summary(_rollup(spark, folder, settings), settings.year)


def returns_trend(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Weekly count of return-flagged orders by first flag time."""
    return R.event_trend(_rollup(spark, folder, settings), R.RETURNS, settings.year, "week")


def return_rate_by_thickness(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders and return-flagged orders per standard thickness."""
    return R.rate_by_thickness(_real_lines(spark, folder, settings), R.RETURNS)


def return_rate_by_state(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders, return-flagged orders and return rate per delivery state."""
    return R.rate_by_state(_rollup(spark, folder, settings), R.RETURNS)


def return_reasons(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Return-flagged real lines per return reason."""
    return R.flagged_line_labels(_real_lines(spark, folder, settings), R.RETURNS, "return_initiated_reason")


def return_followups(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Return-flagged real lines per follow-up action."""
    return R.flagged_line_labels(_real_lines(spark, folder, settings), R.RETURNS,
                                 "return_initiated_followup_action")


def compromised_breakdown(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Return-flagged orders split into compromised and not compromised."""
    return R.compromised_breakdown(_rollup(spark, folder, settings))


def returns_by_status(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Return-flagged orders per order status, in workflow order."""
    return R.by_status(_rollup(spark, folder, settings), R.RETURNS)


def top_return_cities(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The twenty cities with most return-flagged orders."""
    return R.top_cities(_rollup(spark, folder, settings), R.RETURNS)


def top_returning_products(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The twenty products with the highest return rate."""
    return R.top_products(_real_lines(spark, folder, settings), R.RETURNS)


def return_details(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Case list of every return-flagged order."""
    return R.return_details(_rollup(spark, folder, settings))


def pending_returns(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Return-flagged orders not yet in status returned."""
    return R.pending_returns(_rollup(spark, folder, settings))


# ------------------------------------------------------------------- claims


def claims_summary(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Headline safety-claim figures and rates."""
    return R.claims_summary(_rollup(spark, folder, settings))


def claims_trend(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Monthly count of claimed orders by first claim time."""
    return R.event_trend(_rollup(spark, folder, settings), R.CLAIMS, settings.year, "month")


def claim_rate_by_thickness(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders and safety-claimed orders per standard thickness."""
    return R.rate_by_thickness(_real_lines(spark, folder, settings), R.CLAIMS)


def claim_rate_by_state(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders, claimed orders and claim rate per delivery state."""
    return R.rate_by_state(_rollup(spark, folder, settings), R.CLAIMS)


def claim_issues(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Claimed real lines per claim issue text."""
    return R.flagged_line_labels(_real_lines(spark, folder, settings), R.CLAIMS, "safety_claim_issues")


def claims_by_status(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Claimed orders per order status, in workflow order."""
    return R.by_status(_rollup(spark, folder, settings), R.CLAIMS)


def claim_insights(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """State, thickness, product and weekday with the most claimed orders."""
    t = Tables(spark, folder)
    scope = _year_scope(settings)
    rollup = order_rollup(t.mp_orders, t.mp_lines, scope)
    lines = scoped_real_lines(t.mp_lines, scoped_orders(t.mp_orders, scope))
    return R.claim_insights(rollup, lines, settings.offset_minutes)


def top_claim_cities(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The twenty cities with most claimed orders."""
    return R.top_cities(_rollup(spark, folder, settings), R.CLAIMS)


def top_claim_products(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The twenty products with the highest claim rate."""
    return R.top_products(_real_lines(spark, folder, settings), R.CLAIMS)


def claim_order_details(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Every order of the year with its claim flag, issues and claim activity."""
    return R.claim_order_details(_rollup(spark, folder, settings))


def claim_cases(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Case list of the claimed orders, latest activity first."""
    return R.claim_cases(_rollup(spark, folder, settings))


def scoped_returns_summary(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Headline return figures for a filtered returns dashboard: Maharashtra orders of the year with a
    real 2 mm line (the scope's line tests may be met by different lines)."""
    t = Tables(spark, folder)
    scope = Scope(rng=settings.year, state="Maharashtra", thickness="2mm")
    return R.returns_summary(order_rollup(t.mp_orders, t.mp_lines, scope), settings.year)


def return_cohorts(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders, returned orders and return rate per month of orders and month after it, up to the end of the reporting year."""
    t = Tables(spark, folder)
    last = settings.year.last
    return _return_cohorts(t.mp_orders, t.mp_lines, last.year, last.month, settings.offset_minutes)
