"""Seasonality, anomaly and event jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Settings
from shelfcast.operators import seasonal as se
from shelfcast.plans import common
from shelfcast.plans.loading import VALIDATED_SALES_CTES
from shelfcast.sources.store import TableStore


def seasonal_decomposition_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               settings: Settings = DEFAULT) -> DataFrame:
    """Multiplicative decomposition of each product's daily demand."""
    daily = common.daily(common.tables(spark, data_dir), settings).select("product_id", "ds", "quantity")
    parts = se.decompose(daily)
    if out_dir:
        TableStore(spark, out_dir).save({"seasonal_decomposition": parts.drop("i"),
                                         "decomposition_status": se.decomposition_status(daily)})
    return parts.drop("i")


def _parts(spark, data_dir, settings):
    daily = common.daily(common.tables(spark, data_dir), settings).select("product_id", "ds", "quantity")
    return se.decompose(daily)


def decomposition_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Trend, seasonal and noise summary per decomposed product."""
    return se.decomposition_summary(_parts(spark, data_dir, settings))


def residual_anomalies(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dates whose decomposition residual is beyond three population sds."""
    return se.residual_anomalies(_parts(spark, data_dir, settings))


def sales_anomalies(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Days deviating from the preceding seven sale days."""
    daily = common.daily(common.tables(spark, data_dir), settings)
    return se.detect_anomalies(daily)


def _impacts(t, settings):
    return se.event_impact(t.calendar_events, se.daily_moments(common.clean(t, settings)))


def event_impact_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Per event and product lift against four weeks earlier, with a t-test."""
    t = common.tables(spark, data_dir)
    impacts = _impacts(t, settings)
    if out_dir:
        impacts = impacts.persist()
        TableStore(spark, out_dir).save({"event_impacts": se.event_summary(t.calendar_events, impacts)})
    return impacts


def event_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Totals per event over its measured products."""
    t = common.tables(spark, data_dir)
    return se.event_summary(t.calendar_events, _impacts(t, settings))


def event_history(spark: SparkSession, data_dir: str, event_type: str | None = None, limit: int = 10,
                  settings: Settings = DEFAULT) -> DataFrame:
    """The most recent measured events, optionally of one type."""
    return se.event_history(event_summary(spark, data_dir, settings), event_type, limit)


# Check SQL (DuckDB, tables registered as views under their names).
EVENT_SUMMARY_SQL = VALIDATED_SALES_CTES + """
, pairs AS (
    SELECT DISTINCT event_id, event_date, product_id FROM (
        SELECT event_id, event_date, unnest(affected_products) AS product_id
        FROM calendar_events WHERE affected_products IS NOT NULL)
    WHERE product_id IS NOT NULL
), daily AS (
    SELECT product_id, CAST(sale_date AS DATE) AS ds, SUM(quantity) AS q, SUM(revenue) AS rev FROM clean GROUP BY 1, 2
), windows AS (
    SELECT p.event_id, p.product_id,
           SUM(q) FILTER (WHERE ds BETWEEN event_date - 14 AND event_date + 14) AS actual,
           SUM(q) FILTER (WHERE ds BETWEEN event_date - 42 AND event_date - 14) AS base,
           SUM(rev) FILTER (WHERE ds BETWEEN event_date - 14 AND event_date + 14) AS actual_rev,
           SUM(rev) FILTER (WHERE ds BETWEEN event_date - 42 AND event_date - 14) AS base_rev
    FROM pairs p JOIN daily d USING (product_id) GROUP BY 1, 2
), totals AS (
    SELECT event_id, COUNT(*) AS n, SUM(base) AS base, SUM(actual) AS actual, SUM(actual_rev - base_rev) AS rev
    FROM windows WHERE actual IS NOT NULL AND base IS NOT NULL GROUP BY 1
)
SELECT e.event_id, e.event_name, lower(trim(e.event_type)) AS event_type, e.event_date,
       e.event_date - 14 AS impact_start_date, e.event_date + 14 AS impact_end_date,
       COALESCE(n, 0) AS products_measured, COALESCE(base, 0) AS baseline_sales, COALESCE(actual, 0) AS actual_sales,
       CASE WHEN COALESCE(base, 0) <> 0 THEN (COALESCE(actual, 0) - base) / CAST(base AS DOUBLE) * 100 ELSE 0 END
           AS sales_lift_pct,
       CAST(COALESCE(rev, 0) AS DECIMAL(18,2)) AS revenue_impact
FROM calendar_events e LEFT JOIN totals USING (event_id)
WHERE e.affected_products IS NOT NULL
"""

SALES_ANOMALIES_SQL = VALIDATED_SALES_CTES + """
, daily AS (
    SELECT product_id, CAST(sale_date AS DATE) AS ds, SUM(quantity) AS quantity FROM clean GROUP BY 1, 2
), framed AS (
    SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS n,
           AVG(quantity) OVER w AS expected, STDDEV_SAMP(quantity) OVER w AS s, COUNT(quantity) OVER w AS k
    FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), scored AS (
    SELECT *, CASE WHEN k >= 7 AND s > 0 THEN (quantity - expected) / s END AS z_score FROM framed WHERE n >= 30
), flagged AS (
    SELECT *, COUNT(*) FILTER (WHERE abs(z_score) > 3) OVER (PARTITION BY product_id) AS anomaly_count FROM scored
)
SELECT product_id, ds, quantity, expected, z_score,
       CASE WHEN expected <> 0 THEN (quantity - expected) / expected * 100 END AS deviation_pct,
       anomaly_count, anomaly_count / CAST(n AS DOUBLE) * 100 AS anomaly_rate
FROM flagged WHERE abs(z_score) > 3
"""

EVENT_HISTORY_SQL = """
SELECT event_id, event_name, event_type, event_date, products_measured, baseline_sales, actual_sales,
       sales_lift_pct, revenue_impact
FROM (""" + EVENT_SUMMARY_SQL + """)
ORDER BY event_date DESC, event_id DESC
LIMIT 10
"""
