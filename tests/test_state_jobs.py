"""State-changing jobs on one store: each reads what the one before it saved, and a rerun changes nothing."""

import pytest
from pyspark.sql import functions as F

from helpers import duck
from shelfcast.plans import inventory
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SCHEMAS, new_store


@pytest.fixture()
def store(spark, sf001, workdir):
    return new_store(spark, f"{workdir}/store", sf001)


def _content(store, *names):
    return [sorted(map(str, store.read(n).collect())) for n in names]


def test_receipts_apply_once(spark, store):
    assert inventory.receive_purchase_orders(spark, store, store).count() > 0
    before = _content(TableStore(spark, store), "inventory_levels", "purchase_orders")
    assert inventory.receive_purchase_orders(spark, store, store).count() == 0
    assert _content(TableStore(spark, store), "inventory_levels", "purchase_orders") == before


def test_automatic_reorder_rerun_orders_nothing(spark, store):
    lines = inventory.automatic_reorder_run(spark, store, store)
    assert lines.count() > 0
    assert lines.select("order_number").distinct().count() == lines.select("supplier_id").distinct().count()
    saved = TableStore(spark, store)
    alerts = saved.read("alert_logs").count()
    assert alerts == lines.select("order_number").distinct().count()
    assert inventory.automatic_reorder_run(spark, store, store).count() == 0
    assert saved.read("alert_logs").count() == alerts
    inventory.overdue_order_alerts(spark, store, store)
    assert saved.read("alert_logs").groupBy("alert_type").count().count() == 2


def test_policy_upsert_keeps_uncomputed_rows(spark, sf001, store):
    result = inventory.inventory_policy_run(spark, store, store)
    stored = spark.read.parquet(f"{sf001}/optimization_parameters.parquet")
    merged = TableStore(spark, store).read("optimization_parameters")
    ok = result.filter(F.col("status") == "ok").select("product_id")
    assert merged.count() == stored.join(ok, "product_id", "left_anti").count() + ok.count()
    assert merged.groupBy("product_id").count().filter("count > 1").count() == 0
    assert TableStore(spark, store).read("policy_run_summary").first()["total"] == result.count()


def test_reorders_follow_fresh_policies(spark, sf001, store):
    """Decided on policies of today's sales, ordered by urgency, and placed as orders in one step."""
    found = inventory.daily_replenishment_cycle(spark, sf001).collect()
    assert found == sorted(found, key=lambda r: (-r.urgency, r.product_id)) and found
    inventory.inventory_policy_run(spark, store, store)
    assert inventory.reorder_check(spark, store).collect() == found
    version = TableStore(spark, store).current().number
    inventory.daily_replenishment_cycle(spark, store, store)
    saved = TableStore(spark, store)
    assert saved.current().number == version + 1
    ordered = saved.read("purchase_order_items").count() - spark.read.parquet(f"{sf001}/purchase_order_items.parquet").count()
    assert ordered == len(found)


def test_round_trip_of_orders_and_goods(spark, sf001, store):
    inventory.daily_replenishment_cycle(spark, store, store)
    new = TableStore(spark, store).read("purchase_orders").filter("created_by = 'automatic_reorder' and order_date >= '2025-01-01'")
    # made-up receipts: everything ordered today arrives
    receipts = (TableStore(spark, store).read("purchase_order_items").join(new.select("purchase_order_id"), "purchase_order_id", "left_semi")
                .selectExpr("xxhash64(purchase_order_id, product_id) receipt_id", "purchase_order_id", "product_id",
                            "quantity_ordered quantity", "timestamp_ntz'2025-01-01' received_at"))
    rows = inventory.reorder_after_delivery(spark, store, receipts).collect()
    stock = {r.product_id: r for r in spark.read.parquet(f"{sf001}/inventory_levels.parquet").collect()}
    check = {r.product_id: r.order_quantity for r in inventory.reorder_check(spark, store).collect()}
    assert rows
    for row in rows:
        old = stock[row.product_id]
        assert row.stock_after == old.quantity_on_hand + row.ordered_quantity - (old.quantity_reserved or 0)
        assert (row.still_needed, row.next_quantity) == (row.product_id in check, check.get(row.product_id, 0))
    tables = ("purchase_orders", "purchase_order_items", "inventory_levels", "alert_logs", "optimization_parameters")
    before = _content(TableStore(spark, store), *tables)
    inventory.daily_replenishment_cycle(spark, store, store)
    again = inventory.reorder_after_delivery(spark, store, receipts).collect()
    assert _content(TableStore(spark, store), *tables) == before and sorted(again) == sorted(rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stock_projection_equals_a_daily_loop(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = inventory.stock_projection(spark, data_dir).collect()
    demand = duck(data_dir, """
        WITH latest AS (
            SELECT *, row_number() OVER (PARTITION BY product_id, forecast_date, model_used ORDER BY created_at DESC, forecast_id DESC) r
            FROM forecast_results
        ), weighted AS (
            SELECT *, CASE model_used WHEN 'additive' THEN 0.4 WHEN 'sequence' THEN 0.3 WHEN 'forest' THEN 0.3 END AS w
            FROM latest WHERE r = 1
        )
        SELECT product_id, CAST(forecast_date AS DATE) AS day, SUM(w * predicted_demand) / SUM(w) AS demand
        FROM weighted WHERE w IS NOT NULL GROUP BY 1, 2""")
    forecast = {(r.product_id, str(r.day)[:10]): r.demand for r in demand.itertuples()}
    due = duck(data_dir, """
        SELECT i.product_id, CAST(GREATEST(o.expected_delivery_date, TIMESTAMP '2025-01-01') AS DATE) AS day,
               SUM(GREATEST(0, i.quantity_ordered - i.quantity_received)) AS units
        FROM purchase_order_items i JOIN purchase_orders o USING (purchase_order_id)
        WHERE o.status IN ('pending', 'sent', 'confirmed') GROUP BY 1, 2""")
    arrivals = {(r.product_id, str(r.day)[:10]): int(r.units) for r in due.itertuples()}
    usual = {r.product_id: r.mu for r in inventory.demand_statistics(
        spark, data_dir, inventory.DEFAULT.with_(include_zero_days=True)).collect()}
    assert rows and any(r.stockout_date for r in rows)
    for row in rows:
        stock, incoming, total, unmet, first = float(row.opening_stock), 0, 0.0, 0.0, None
        for d in range(1, 31):
            day = f"2025-01-{d:02}"
            stock += arrivals.get((row.product_id, day), 0)
            incoming += arrivals.get((row.product_id, day), 0)
            want = max(0.0, forecast.get((row.product_id, day), usual[row.product_id]))
            total += want
            missing = want - stock if want - stock >= 1e-6 else 0.0
            stock = max(0.0, stock - want)
            unmet += missing
            first = first or (day if missing else None)
        assert (row.incoming, str(row.stockout_date or None)) == (incoming, str(first))
        assert (row.total_demand, row.unmet_demand, row.closing_stock) == pytest.approx((total, unmet, stock), abs=1e-5)


def test_every_table_of_a_new_store_is_readable(spark, sf001, store):
    for name in SCHEMAS:
        assert TableStore(spark, store).read(name).count() == spark.read.parquet(f"{sf001}/{name}.parquet").count()
