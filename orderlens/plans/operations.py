"""Runnable operations-dashboard jobs over the stored marketplace orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import operations as O
from orderlens.plans.settings import DEFAULT, ReportSettings
from orderlens.sources.tables import Tables


def period_activity(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Orders received and orders with new returns, claims and issues per recent period."""
    t = Tables(spark, folder)
    return O.period_activity(t.mp_orders, t.mp_lines, settings.as_of, settings.offset_minutes)


def period_missing_inputs(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Share of real lines lacking customer size inputs per recent period."""
    t = Tables(spark, folder)
    return O.period_missing_inputs(t.mp_orders, t.mp_lines, settings.as_of, settings.offset_minutes)


def daily_activity(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Daily orders and orders with new returns, claims and issues over the chart range."""
    t = Tables(spark, folder)
    return O.daily_activity(t.mp_orders, t.mp_lines, settings.chart)


def daily_incomplete_lines(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Daily share of real lines with incomplete customer inputs over the chart range."""
    t = Tables(spark, folder)
    return O.daily_incomplete_lines(t.mp_orders, t.mp_lines, settings.chart)


def business_day_risk(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Missing-input risk per 13:30 IST business day, last seven days."""
    t = Tables(spark, folder)
    return O.business_day_risk(t.mp_orders, t.mp_lines, settings.as_of, 7, settings.offset_minutes)


def orders_by_location(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Top seven city / state labels by orders in the chart range, with Others."""
    return O.orders_by_location(Tables(spark, folder).mp_orders, settings.chart)


def lines_by_thickness(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Top seven raw thickness values by real lines in the chart range, with Others."""
    t = Tables(spark, folder)
    return O.lines_by_thickness(t.mp_orders, t.mp_lines, settings.chart)


def units_by_sku(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Top seven SKUs by units in the chart range, with Others."""
    t = Tables(spark, folder)
    return O.units_by_sku(t.mp_orders, t.mp_lines, settings.chart)


def returns_by_location(spark, folder, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Top seven locations by orders with a return flagged in the chart range, with Others."""
    t = Tables(spark, folder)
    return O.returns_by_location(t.mp_orders, t.mp_lines, settings.chart)
