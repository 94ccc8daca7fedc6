"""Inventory policy and replenishment jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Settings
from shelfcast.operators import catalogue as cat
from shelfcast.operators import policy as pol
from shelfcast.operators import replenishment as rep
from shelfcast.operators.scenarios import stored_blend
from shelfcast.plans import common
from shelfcast.plans.loading import VALIDATED_SALES_CTES
from shelfcast.session import written
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import MONEY


def demand_statistics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily demand mean, spread, annual demand and revenue per product."""
    return common.demand_stats(common.tables(spark, data_dir), settings)


def cost_inputs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Cost, price, holding and stock-out cost and lead time per product."""
    return common.cost_inputs(common.tables(spark, data_dir), settings)


def inventory_policy_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Order quantity, safety stock, reorder point and cost per active product.

    With ``out_dir`` the ok policies are upserted over the stored ones, and
    both they (``optimization_parameters``) and the run counts
    (``policy_run_summary``) are saved in the store there.
    """
    t = common.tables(spark, data_dir)
    result = common.policy(t, settings)
    if out_dir:
        result = written(result, "policy-run")
        merged = pol.upsert_policies(t.optimization_parameters, pol.policy_rows(result, settings.as_of, settings))
        TableStore(spark, out_dir).save({"optimization_parameters": merged, "policy_run_summary": pol.run_summary(result)})
    return result.select(*pol.POLICY_COLUMNS)


def newsvendor_quantities(spark: SparkSession, data_dir: str, salvage: float = 0.0,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Single-period order quantity from the critical ratio."""
    t = common.tables(spark, data_dir)
    df = common.demand_stats(t, settings).join(common.cost_inputs(t, settings), "product_id")
    ratio, qty = pol.newsvendor(F.col("mu"), F.col("sigma"), F.col("cost"), F.col("price"), F.lit(salvage))
    return df.select("product_id", ratio.alias("critical_ratio"), qty.alias("quantity"))


def abc_classification(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """A/B/C classes by cumulative share of last-year revenue."""
    stats = common.demand_stats(common.tables(spark, data_dir), settings)
    return pol.abc_classes(stats.select("product_id", "revenue"))


def budget_allocation(spark: SparkSession, data_dir: str, budget: float = 1_000_000.0,
                      space: float | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Whole EOQ orders picked by margin while they fit the budget."""
    t = common.tables(spark, data_dir)
    policy = common.policy(t, settings).filter(F.col("status") == "ok")
    costs = common.cost_inputs(t, settings)
    items = policy.join(costs.select("product_id", "cost", "price"), "product_id").select(
        "product_id", (F.col("price") - F.col("cost")).alias("margin"),
        F.col("economic_order_quantity").alias("order_quantity"),
        (F.col("economic_order_quantity") * F.col("cost")).alias("order_cost"))
    out = pol.allocate_budget(items, budget, space)
    return out.select("product_id", "margin", "order_quantity", "order_cost", "selected", "spent_after")


def lookup_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored policies of the products named in calendar events."""
    t = common.tables(spark, data_dir)
    ids = (t.calendar_events.select(F.explode("affected_products").alias("product_id"))
           .filter(F.col("product_id").isNotNull()))
    return pol.lookup_policies(t.optimization_parameters, ids).select(
        "product_id", "economic_order_quantity", "reorder_point", "safety_stock", "max_stock_level",
        "service_level", "lead_time_days", "last_calculated_at", "calculation_method")


def quantity_on_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered but not yet received units on open orders per product."""
    return common.quantity_on_order(common.tables(spark, data_dir))


def _candidates(t, policies, settings):
    return rep.reorder_candidates(t.products, t.suppliers, t.inventory_levels, policies,
                                  common.quantity_on_order(t), settings)


def reorder_check(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Products to reorder now with quantity, cost and urgency, most urgent first."""
    t = common.tables(spark, data_dir)
    return (_candidates(t, t.optimization_parameters, settings).select(*rep.CANDIDATE_COLUMNS)
            .orderBy(F.col("urgency").desc(), F.col("product_id").asc()))


def reorder_recommendations(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Priority band and expected stock-out date per reorder candidate."""
    t = common.tables(spark, data_dir)
    return rep.recommendations(_candidates(t, t.optimization_parameters, settings), settings.as_of)


def _alerts(store: TableStore, alerts: DataFrame) -> DataFrame:
    """New alerts in the layout of ``alert_logs``, with those already stored for their type and day."""
    batch = F.concat_ws("-", F.regexp_replace("alert_type", "[^A-Za-z0-9_]", "_"), F.date_format("created_at", "yyyyMMdd"))
    return store.with_stored("alert_logs", alerts.withColumn("alert_batch", batch), ["alert_key"], "alert_batch")


def _place_orders(spark, t, policies, out_dir, settings, also=None):
    """Plan one order per supplier from candidates and save the new state in one step, with the tables in ``also``."""
    done = rep.already_ordered(t.purchase_orders, t.purchase_order_items, settings.as_of)
    cands = _candidates(t, policies, settings).join(done, "product_id", "left_anti")
    lines = rep.plan_orders(cands, t.suppliers, t.purchase_orders, settings.as_of, settings)
    if out_dir:
        store = TableStore(spark, out_dir)
        lines = written(lines, "order-lines")  # all tables come from the same lines
        orders, items = rep.new_order_rows(lines), rep.new_item_rows(lines)
        store.save({**(also or {}),
                    "purchase_orders": t.purchase_orders.unionByName(orders),
                    "purchase_order_items": t.purchase_order_items.unionByName(items),
                    "alert_logs": _alerts(store, rep.reorder_alerts(lines, settings.as_of)),
                    "order_outbox": rep.order_outbox(orders, items, t.products, t.suppliers)},
                   by={"alert_logs": "alert_batch"})
    return lines


def automatic_reorder_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          settings: Settings = DEFAULT) -> DataFrame:
    """One purchase order per supplier from today's reorder candidates.

    A product already placed on an order by this job for the same as_of is
    not ordered again, so a rerun on the written snapshots creates nothing.
    """
    t = common.tables(spark, data_dir)
    lines = _place_orders(spark, t, t.optimization_parameters, out_dir, settings)
    return lines.select("order_number", "supplier_id", "product_id", "quantity_ordered", "unit_price",
                        "line_total", "total_amount", "expected_delivery_date", "status")


def daily_replenishment_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              settings: Settings = DEFAULT) -> DataFrame:
    """Recompute policies from current sales, then decide reorders on them, most urgent first.

    With ``out_dir`` the merged policies, the new orders with their lines,
    alerts and supplier payloads are saved there in one step. A rerun for the
    same day on that store orders nothing new.
    """
    t = common.tables(spark, data_dir)
    fresh = pol.policy_rows(common.policy(t, settings), settings.as_of, settings)
    merged = pol.upsert_policies(t.optimization_parameters, fresh)
    if out_dir:
        merged = written(merged, "policies")
        _place_orders(spark, t, merged, out_dir, settings, {"optimization_parameters": merged})
    return (_candidates(t, merged, settings).select(*rep.CANDIDATE_COLUMNS)
            .orderBy(F.col("urgency").desc(), F.col("product_id").asc()))


def receive_purchase_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Apply goods-in receipts to open orders; per-product stock changes.

    With ``out_dir`` the new orders, lines and inventory are saved there in one
    step; receipts applied once change nothing when they come again.
    """
    t = common.tables(spark, data_dir)
    changes, orders, items, inventory = rep.receive(t.purchase_orders, t.purchase_order_items,
                                                    t.inventory_levels, t.order_receipts, settings.as_of)
    if out_dir:
        TableStore(spark, out_dir).save({"purchase_orders": orders, "purchase_order_items": items,
                                         "inventory_levels": inventory})
    return changes


def apply_supplier_acks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest supplier answer per order: accepted pending orders become sent."""
    t = common.tables(spark, data_dir)
    changes, orders = rep.apply_acks(t.purchase_orders, t.supplier_acks)
    if out_dir:
        TableStore(spark, out_dir).save({"purchase_orders": orders})
    return changes


def order_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payload per pending order whose supplier has an endpoint."""
    t = common.tables(spark, data_dir)
    return rep.order_outbox(t.purchase_orders, t.purchase_order_items, t.products, t.suppliers)


def overdue_order_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         existing_alerts: DataFrame | None = None,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Open orders past expected delivery, most overdue first; with
    ``out_dir`` one delivery_delay alert per order and day is written."""
    t = common.tables(spark, data_dir)
    overdue = rep.overdue_orders(t.purchase_orders, t.suppliers, settings.as_of)
    if out_dir:
        store = TableStore(spark, out_dir)
        store.save({"alert_logs": _alerts(store, rep.delay_alerts(overdue, existing_alerts, settings.as_of))},
                   by={"alert_logs": "alert_batch"})
    return overdue.orderBy(F.col("days_overdue").desc(), F.col("purchase_order_id").asc())


def stock_projection(spark: SparkSession, data_dir: str, days: int = 30, settings: Settings = DEFAULT) -> DataFrame:
    """Each active product's stock over the coming days from forecasts and expected deliveries, with its first stock-out."""
    t = common.tables(spark, data_dir)
    first, end = (F.lit(settings.as_of + dt.timedelta(days=d)).cast("timestamp_ntz") for d in (0, days))
    coming = t.forecast_results.filter((F.col("forecast_date") >= first) & (F.col("forecast_date") < end))
    demand = stored_blend(coming, settings).select("product_id", F.col("forecast_date").alias("day"), F.col("_stored").alias("demand"))
    usual = common.demand_stats(t, settings.with_(include_zero_days=True)).select("product_id", F.col("mu").alias("usual_demand"))
    opening = (common.active_products(t).select("product_id")
               .join(t.inventory_levels.select("product_id", F.greatest(rep.current_stock(), F.lit(0).cast("long")).alias("opening_stock")), "product_id")
               .join(usual, "product_id"))
    deliveries = rep.expected_deliveries(t.purchase_orders, t.purchase_order_items, settings.as_of)
    return rep.project_stock(opening, demand, deliveries, settings.as_of, days)


def reorder_after_delivery(spark: SparkSession, store_dir: str, receipts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Book ``receipts`` into a store and check again the products that today's automatic orders hold.

    Orders, lines and inventory come from the store and go back to it; a
    repeat with the same receipts changes nothing.
    """
    t = common.tables(spark, store_dir)
    today = t.purchase_orders.filter((F.col("created_by") == rep.AUTO_CREATOR)
                                     & (F.to_date("order_date") == F.lit(settings.as_of_date))).select("purchase_order_id")
    ordered = t.purchase_order_items.join(today, "purchase_order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity_ordered").alias("ordered_quantity"))
    _, orders, items, inventory = rep.receive(t.purchase_orders, t.purchase_order_items, t.inventory_levels, receipts,
                                              settings.as_of)
    TableStore(spark, store_dir).save({"purchase_orders": orders, "purchase_order_items": items, "inventory_levels": inventory})
    stock = common.tables(spark, store_dir).inventory_levels.select("product_id", rep.current_stock().alias("stock_after"))
    again = reorder_check(spark, store_dir, settings).select("product_id", "order_quantity")
    return (ordered.join(stock, "product_id", "left").join(again, "product_id", "left")
            .select("product_id", "ordered_quantity", "stock_after", F.col("order_quantity").isNotNull().alias("still_needed"),
                    F.coalesce("order_quantity", F.lit(0).cast("long")).alias("next_quantity")))


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products strictly below their stored safety stock."""
    t = common.tables(spark, data_dir)
    return rep.low_stock(t.products, t.inventory_levels, t.optimization_parameters)


def inventory_health_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue class, stock status, margin, stock value, on order and days of
    cover per active product."""
    t = common.tables(spark, data_dir)
    stats = common.demand_stats(t, settings)
    abc = pol.abc_classes(stats.select("product_id", "revenue")).select("product_id", "abc_class")
    status = cat.stock_status(t.inventory_levels, t.optimization_parameters)
    measures = cat.product_measures(t.products, t.inventory_levels, t.optimization_parameters)
    df = (common.active_products(t).select("product_id")
          .join(abc, "product_id", "left").join(status, "product_id", "left")
          .join(measures.select("product_id", "margin_pct", "stock_value"), "product_id", "left")
          .join(common.quantity_on_order(t), "product_id", "left")
          .join(stats.select("product_id", "mu"), "product_id", "left"))
    cover = F.when((F.col("mu") != 0) & F.col("stock").isNotNull(), F.col("stock") / F.col("mu"))
    return df.select("product_id", "abc_class", "stock_status", "margin_pct", "stock_value",
                     "on_order", cover.alias("days_of_cover"))


def supplier_performance_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rating, delivery record, open and overdue orders per supplier."""
    from shelfcast.operators.reporting import supplier_scorecard
    t = common.tables(spark, data_dir)
    labels = cat.supplier_labels(t.suppliers).select("supplier_id", "rating_label")
    score = supplier_scorecard(t.purchase_orders, t.suppliers).select(
        "supplier_id", "orders", "on_time_pct", "avg_lead_time_days")
    open_o = (t.purchase_orders.filter(rep.is_open(F.col("status"))).groupBy("supplier_id")
              .agg(F.count(F.lit(1)).alias("open_orders"),
                   F.sum("total_amount").alias("open_value")))
    overdue = (rep.overdue_orders(t.purchase_orders, t.suppliers, settings.as_of)
               .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("overdue_orders")))
    return (t.suppliers.select("supplier_id").join(labels, "supplier_id", "left")
            .join(score, "supplier_id", "left").join(open_o, "supplier_id", "left")
            .join(overdue, "supplier_id", "left")
            .select("supplier_id", "rating_label",
                    F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
                    "on_time_pct", "avg_lead_time_days",
                    F.coalesce("open_orders", F.lit(0).cast("long")).alias("open_orders"),
                    F.coalesce("open_value", F.lit(0)).cast(MONEY).alias("open_value"),
                    F.coalesce("overdue_orders", F.lit(0).cast("long")).alias("overdue_orders")))


# Check SQL (DuckDB, tables registered as views under their names).
DEMAND_STATS_CTES = VALIDATED_SALES_CTES + """
, per_day AS (
    SELECT product_id, CAST(sale_date AS DATE) AS ds, CAST(SUM(quantity) AS DOUBLE) AS q, SUM(revenue) AS rev
    FROM clean
    WHERE sale_date >= TIMESTAMP '2024-01-02 00:00:00' AND sale_date < TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY 1, 2
), stats AS (
    SELECT product_id, COUNT(*) AS days, AVG(q) AS mu, STDDEV_POP(q) AS sigma, SUM(rev) AS revenue
    FROM per_day GROUP BY 1
)
"""

DEMAND_STATISTICS_SQL = DEMAND_STATS_CTES + """
SELECT p.product_id, COALESCE(days, 0) AS days, COALESCE(mu, 0) AS mu, COALESCE(sigma, 0) AS sigma,
       365 * COALESCE(mu, 0) AS annual_demand, CAST(COALESCE(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM products p LEFT JOIN stats USING (product_id)
"""

COST_INPUTS_SQL = """
SELECT p.product_id, CAST(p.unit_cost AS DOUBLE) AS cost,
       CASE WHEN p.selling_price IS NULL OR p.selling_price = 0 THEN 1.5 * CAST(p.unit_cost AS DOUBLE)
            ELSE CAST(p.selling_price AS DOUBLE) END AS price,
       0.25 * CAST(p.unit_cost AS DOUBLE) AS holding_cost,
       2 * (CASE WHEN p.selling_price IS NULL OR p.selling_price = 0 THEN 1.5 * CAST(p.unit_cost AS DOUBLE)
                 ELSE CAST(p.selling_price AS DOUBLE) END - CAST(p.unit_cost AS DOUBLE)) AS stockout_cost,
       COALESCE(s.lead_time_days, 7) AS lead_time_days
FROM products p LEFT JOIN suppliers s USING (supplier_id)
"""

OPEN_ORDER_UNITS_CTES = """
WITH open_units AS (
    SELECT i.product_id, SUM(i.quantity_ordered - i.quantity_received) AS units
    FROM purchase_order_items i JOIN purchase_orders o USING (purchase_order_id)
    WHERE o.status IN ('pending', 'sent', 'confirmed')
    GROUP BY 1
), stock AS (
    SELECT product_id,
           COALESCE(quantity_available, GREATEST(0, quantity_on_hand - COALESCE(quantity_reserved, 0))) AS cur
    FROM inventory_levels
)
"""

QUANTITY_ON_ORDER_SQL = OPEN_ORDER_UNITS_CTES + """
SELECT p.product_id, COALESCE(u.units, 0) AS on_order
FROM products p LEFT JOIN open_units u USING (product_id)
"""

REORDER_CANDIDATES_CTES = OPEN_ORDER_UNITS_CTES + """
, base AS (
    SELECT p.product_id, p.supplier_id, p.unit_cost, st.cur, COALESCE(u.units, 0) AS on_order,
           op.reorder_point AS rop, op.economic_order_quantity AS eoq,
           COALESCE(op.max_stock_level, op.reorder_point + op.economic_order_quantity) AS max_stock,
           COALESCE(op.avg_daily_demand, op.demand_std_dev) AS mu, op.lead_time_days AS lead,
           s.minimum_order_quantity AS moq, s.lead_time_days AS supplier_lead
    FROM products p
    JOIN suppliers s ON s.supplier_id = p.supplier_id AND s.is_active
    JOIN stock st ON st.product_id = p.product_id
    JOIN optimization_parameters op ON op.product_id = p.product_id
    LEFT JOIN open_units u ON u.product_id = p.product_id
    WHERE COALESCE(p.is_active, TRUE) AND st.cur + COALESCE(u.units, 0) <= op.reorder_point
), sized AS (
    SELECT *, LEAST(GREATEST(GREATEST(LEAST(eoq, max_stock - cur), COALESCE(moq, 1)), 1), 10000) AS qty
    FROM base
), candidates AS (
    SELECT product_id, supplier_id, cur AS current_stock, on_order, rop AS reorder_point, qty AS order_quantity,
           CAST(qty * unit_cost AS DECIMAL(18,2)) AS estimated_cost,
           round(100 * (0.6 * CASE WHEN mu * lead > 0 THEN LEAST(GREATEST(1 - cur / (mu * lead), 0), 1) ELSE 0 END
                        + 0.4 * CASE WHEN rop > 0 THEN GREATEST((rop - cur) / CAST(rop AS DOUBLE), 0) ELSE 0 END), 2)
               AS urgency,
           unit_cost, supplier_lead, mu
    FROM sized
)
"""

REORDER_CHECK_SQL = REORDER_CANDIDATES_CTES + """
SELECT product_id, supplier_id, current_stock, on_order, reorder_point, order_quantity, estimated_cost, urgency
FROM candidates
ORDER BY urgency DESC, product_id
"""

REORDER_RECOMMENDATIONS_SQL = REORDER_CANDIDATES_CTES + """
SELECT product_id, order_quantity AS recommended_quantity, urgency,
       CASE WHEN urgency >= 75 THEN 'critical' WHEN urgency >= 50 THEN 'high'
            WHEN urgency >= 25 THEN 'medium' ELSE 'low' END AS priority,
       CASE WHEN mu > 0 THEN DATE '2025-01-01' + CAST(floor(current_stock / mu) AS INTEGER) END
           AS expected_stockout_date
FROM candidates
"""

AUTOMATIC_REORDER_RUN_SQL = REORDER_CANDIDATES_CTES + """
, existing AS (
    SELECT COUNT(*) AS n FROM purchase_orders WHERE CAST(order_date AS DATE) = DATE '2025-01-01'
), numbered AS (
    SELECT supplier_id, row_number() OVER (ORDER BY MAX(urgency) DESC, supplier_id) AS rank
    FROM candidates GROUP BY supplier_id
), lines AS (
    SELECT 'PO-20250101-' || printf('%04d', existing.n + numbered.rank) AS order_number, c.supplier_id,
           c.product_id, c.order_quantity AS quantity_ordered, CAST(c.unit_cost AS DECIMAL(18,2)) AS unit_price,
           CAST(c.order_quantity * c.unit_cost AS DECIMAL(18,2)) AS line_total,
           TIMESTAMP '2025-01-01 00:00:00' + to_days(CAST(COALESCE(c.supplier_lead, 7) AS INTEGER))
               AS expected_delivery_date
    FROM candidates c JOIN numbered USING (supplier_id) CROSS JOIN existing
)
SELECT order_number, supplier_id, product_id, quantity_ordered, unit_price, line_total,
       CAST(SUM(line_total) OVER (PARTITION BY order_number) AS DECIMAL(18,2)) AS total_amount,
       expected_delivery_date, 'pending' AS status
FROM lines
"""

RECEIVE_PURCHASE_ORDERS_SQL = """
WITH receipts AS (
    SELECT DISTINCT ON (receipt_id) * FROM order_receipts
), sums AS (
    SELECT purchase_order_id, product_id, SUM(quantity) AS q FROM receipts GROUP BY 1, 2
), applied AS (
    SELECT * FROM sums
    WHERE purchase_order_id IN (SELECT purchase_order_id FROM purchase_orders
                                WHERE status IN ('pending', 'sent', 'confirmed'))
      AND (purchase_order_id, product_id) IN (SELECT purchase_order_id, product_id FROM purchase_order_items)
), per_product AS (
    SELECT product_id, SUM(q) AS received_quantity FROM applied GROUP BY 1
)
SELECT p.product_id, p.received_quantity, i.quantity_on_hand + p.received_quantity AS quantity_on_hand,
       i.quantity_on_hand + p.received_quantity - COALESCE(i.quantity_reserved, 0) AS quantity_available
FROM per_product p LEFT JOIN inventory_levels i USING (product_id)
"""

LOW_STOCK_ALERTS_SQL = OPEN_ORDER_UNITS_CTES + """
SELECT p.product_id, p.sku, p.name, st.cur AS current_stock, op.safety_stock, op.safety_stock - st.cur AS shortage
FROM products p JOIN stock st USING (product_id) JOIN optimization_parameters op USING (product_id)
WHERE COALESCE(p.is_active, TRUE) AND st.cur < op.safety_stock
"""

OVERDUE_ORDER_ALERTS_SQL = """
SELECT o.purchase_order_id, o.order_number, o.supplier_id, s.name AS supplier_name, o.expected_delivery_date,
       CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00' - o.expected_delivery_date) / 86400) AS INTEGER)
           AS days_overdue
FROM purchase_orders o LEFT JOIN suppliers s USING (supplier_id)
WHERE o.status IN ('pending', 'sent', 'confirmed') AND o.expected_delivery_date < TIMESTAMP '2025-01-01 00:00:00'
ORDER BY days_overdue DESC, purchase_order_id
"""

LOOKUP_POLICIES_SQL = """
SELECT product_id, economic_order_quantity, reorder_point, safety_stock, max_stock_level, service_level,
       lead_time_days, last_calculated_at, calculation_method
FROM optimization_parameters
WHERE product_id IN (SELECT DISTINCT unnest(affected_products) FROM calendar_events)
"""

APPLY_SUPPLIER_ACKS_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_order_id ORDER BY acked_at DESC, ack_id DESC) AS r
        FROM supplier_acks) WHERE r = 1
)
SELECT o.purchase_order_id, o.status AS old_status,
       CASE WHEN o.status = 'pending' AND l.accepted THEN 'sent' ELSE o.status END AS new_status,
       l.accepted, l.supplier_reference, l.acked_at
FROM purchase_orders o JOIN latest l USING (purchase_order_id)
"""

ABC_CLASSIFICATION_SQL = DEMAND_STATS_CTES + """
, revenue AS (
    SELECT p.product_id, CAST(COALESCE(stats.revenue, 0) AS DECIMAL(18,2)) AS revenue
    FROM products p LEFT JOIN stats USING (product_id)
), ranked AS (
    SELECT *, SUM(CAST(revenue AS DOUBLE)) OVER (ORDER BY revenue DESC, product_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           SUM(CAST(revenue AS DOUBLE)) OVER () AS total
    FROM revenue
)
SELECT product_id, revenue,
       CASE WHEN total > 0 THEN (cum - CAST(revenue AS DOUBLE)) / total * 100 ELSE 0 END AS share_before,
       CASE WHEN total > 0 THEN cum / total * 100 ELSE 0 END AS cumulative_share,
       CASE WHEN NOT total > 0 THEN 'C'
            WHEN (cum - CAST(revenue AS DOUBLE)) / total * 100 < 80 THEN 'A'
            WHEN (cum - CAST(revenue AS DOUBLE)) / total * 100 < 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

SUPPLIER_PERFORMANCE_REPORT_SQL = """
WITH received AS (
    SELECT * FROM purchase_orders WHERE status = 'received' AND actual_delivery_date IS NOT NULL
), score AS (
    SELECT o.supplier_id, COUNT(*) AS orders,
           (SELECT 100 * AVG(CASE WHEN r.actual_delivery_date <= r.expected_delivery_date THEN 1.0 ELSE 0.0 END)
            FROM received r WHERE r.supplier_id = o.supplier_id) AS on_time_pct,
           (SELECT AVG(epoch(r.actual_delivery_date - r.order_date) / 86400.0)
            FROM received r WHERE r.supplier_id = o.supplier_id) AS avg_lead_time_days
    FROM purchase_orders o GROUP BY 1
), open_orders AS (
    SELECT supplier_id, COUNT(*) AS open_orders, SUM(total_amount) AS open_value,
           COUNT(*) FILTER (WHERE expected_delivery_date < TIMESTAMP '2025-01-01 00:00:00') AS overdue_orders
    FROM purchase_orders WHERE status IN ('pending', 'sent', 'confirmed') GROUP BY 1
)
SELECT s.supplier_id,
       CASE WHEN s.reliability_score IS NULL OR s.reliability_score = 0 THEN 'unrated'
            WHEN s.reliability_score * 100 >= 90 THEN 'excellent' WHEN s.reliability_score * 100 >= 75 THEN 'good'
            WHEN s.reliability_score * 100 >= 60 THEN 'fair' ELSE 'poor' END AS rating_label,
       COALESCE(sc.orders, 0) AS orders, sc.on_time_pct, sc.avg_lead_time_days,
       COALESCE(oo.open_orders, 0) AS open_orders, CAST(COALESCE(oo.open_value, 0) AS DECIMAL(18,2)) AS open_value,
       COALESCE(oo.overdue_orders, 0) AS overdue_orders
FROM suppliers s LEFT JOIN score sc USING (supplier_id) LEFT JOIN open_orders oo USING (supplier_id)
"""

INVENTORY_HEALTH_REPORT_SQL = DEMAND_STATS_CTES + """
, revenue AS (
    SELECT p.product_id, CAST(CAST(COALESCE(stats.revenue, 0) AS DECIMAL(18,2)) AS DOUBLE) AS rev,
           COALESCE(stats.mu, 0) AS mu
    FROM products p LEFT JOIN stats USING (product_id)
), ranked AS (
    SELECT *, SUM(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - rev
               AS before, SUM(rev) OVER () AS total
    FROM revenue
), abc AS (
    SELECT product_id, mu,
           CASE WHEN NOT total > 0 THEN 'C' WHEN before / total * 100 < 80 THEN 'A'
                WHEN before / total * 100 < 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
), open_units AS (
    SELECT i.product_id, SUM(i.quantity_ordered - i.quantity_received) AS units
    FROM purchase_order_items i JOIN purchase_orders o USING (purchase_order_id)
    WHERE o.status IN ('pending', 'sent', 'confirmed') GROUP BY 1
), status AS (
    SELECT i.product_id, s.stock,
           CASE WHEN s.stock <= 0 THEN 'out_of_stock'
                WHEN op.safety_stock IS NOT NULL AND s.stock <= op.safety_stock THEN 'critical'
                WHEN op.reorder_point IS NOT NULL AND s.stock <= op.reorder_point THEN 'low'
                WHEN op.max_stock_level IS NOT NULL AND op.max_stock_level > 0
                     AND s.stock >= 0.9 * op.max_stock_level THEN 'overstocked'
                ELSE 'normal' END AS stock_status
    FROM inventory_levels i
    CROSS JOIN LATERAL (SELECT COALESCE(i.quantity_available,
                                        GREATEST(0, i.quantity_on_hand - COALESCE(i.quantity_reserved, 0))) AS stock) s
    LEFT JOIN optimization_parameters op ON op.product_id = i.product_id
)
SELECT p.product_id, abc.abc_class, st.stock_status,
       CASE WHEN p.selling_price IS NULL THEN NULL WHEN p.selling_price = 0 THEN 0.0
            ELSE (CAST(p.selling_price AS DOUBLE) - CAST(p.unit_cost AS DOUBLE)) / CAST(p.selling_price AS DOUBLE) * 100
       END AS margin_pct,
       CAST(i.quantity_on_hand * p.unit_cost AS DECIMAL(18,2)) AS stock_value,
       COALESCE(u.units, 0) AS on_order,
       CASE WHEN abc.mu <> 0 AND st.stock IS NOT NULL THEN st.stock / abc.mu END AS days_of_cover
FROM products p
LEFT JOIN abc USING (product_id)
LEFT JOIN status st ON st.product_id = p.product_id
LEFT JOIN inventory_levels i ON i.product_id = p.product_id
LEFT JOIN open_units u ON u.product_id = p.product_id
WHERE COALESCE(p.is_active, TRUE)
"""
