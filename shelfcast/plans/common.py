"""Inputs shared by the jobs: tables of a folder and the clean sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Settings
from shelfcast.operators import policy as pol
from shelfcast.operators import series as ser
from shelfcast.operators.replenishment import on_order
from shelfcast.sources.tables import Tables
from shelfcast.sources.validation import clean_sales, stored_clean_sales


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def clean(t: Tables, settings: Settings = DEFAULT, keep_discount: bool = False,
          since: dt.datetime | None = None) -> DataFrame:
    """Clean sales before as_of (and on or after ``since``).

    A store that holds them gives them by month; otherwise the whole raw feed is validated.
    """
    if t.version is not None and "clean_sales" in t.version.tables and not keep_discount:
        return stored_clean_sales(t.version.read("clean_sales"), settings.as_of, since)
    return clean_sales(t.sales_records, t.products, settings.as_of, keep_discount, since)


def daily(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    return ser.daily_series(clean(t, settings))


def gap_filled(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    return ser.fill_gaps(daily(t, settings))


def demand_stats(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    since = settings.as_of - dt.timedelta(days=settings.days_back)
    return pol.demand_stats(clean(t, settings, since=since), t.products, settings.as_of, settings.days_back,
                            settings.include_zero_days)


def cost_inputs(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    return pol.cost_inputs(t.products, t.suppliers, settings)


def policy(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    return pol.inventory_policy(demand_stats(t, settings), cost_inputs(t, settings), t.products, settings)


def quantity_on_order(t: Tables) -> DataFrame:
    return on_order(t.purchase_orders, t.purchase_order_items, t.products)


def active_products(t: Tables) -> DataFrame:
    return t.products.filter(F.coalesce(F.col("is_active"), F.lit(True)))
