"""Replenishment: reorder candidates, purchase orders, receipts and alerts.

State changes (new orders, received goods, acknowledged orders) are
expressed as "old snapshot + changes -> new snapshot".  Order numbers and
alert keys are deterministic functions of the inputs and ``as_of`` so a
replay produces the same rows and an idempotency check can skip them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, OPEN_ORDER_STATUSES, Settings
from shelfcast.sources.tables import MONEY

AUTO_CREATOR = "automatic_reorder"


def current_stock() -> Column:
    """Available stock: quantity_available, else max(0, on hand - reserved)."""
    return F.coalesce(
        F.col("quantity_available"),
        F.greatest(F.lit(0).cast("long"),
                   F.col("quantity_on_hand") - F.coalesce(F.col("quantity_reserved"), F.lit(0).cast("long"))))


def is_open(status: Column) -> Column:
    return status.isin(*OPEN_ORDER_STATUSES)


def on_order(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered minus received units on open orders, per product (0 if none)."""
    open_ids = orders.filter(is_open(F.col("status"))).select("purchase_order_id")
    pending = (items.join(open_ids, "purchase_order_id", "left_semi")
               .groupBy("product_id")
               .agg(F.sum(F.col("quantity_ordered") - F.col("quantity_received")).alias("on_order")))
    return (products.select("product_id").join(pending, "product_id", "left")
            .select("product_id", F.coalesce("on_order", F.lit(0).cast("long")).alias("on_order")))


def urgency(stock: Column, rop: Column, mu: Column, lead: Column) -> Column:
    """100 x (0.6 a + 0.4 b), 2 places.

    a = clamp01(1 - stock / (mu L)), 0 when mu L <= 0;
    b = max(0, (rop - stock) / rop), 0 when rop <= 0.
    """
    cover = mu * lead.cast("double")
    a = F.when(cover > 0, F.least(F.greatest(F.lit(1.0) - stock / cover, F.lit(0.0)), F.lit(1.0))
               ).otherwise(F.lit(0.0))
    b = F.when(rop > 0, F.greatest((rop - stock).cast("double") / rop, F.lit(0.0))).otherwise(F.lit(0.0))
    return F.round(F.lit(100.0) * (F.lit(0.6) * a + F.lit(0.4) * b), 2)


def order_quantity(stock: Column, q: Column, max_stock: Column, moq: Column,
                   settings: Settings = DEFAULT) -> Column:
    """min(eoq, max stock - stock), raised to the supplier minimum (null = 1),
    then clamped to the allowed order range."""
    base = F.least(q, max_stock - stock)
    raised = F.greatest(base, F.coalesce(moq, F.lit(1).cast("long")))
    return F.least(F.greatest(raised, F.lit(settings.min_order_quantity).cast("long")),
                   F.lit(settings.max_order_quantity).cast("long")).cast("long")


def reorder_candidates(products: DataFrame, suppliers: DataFrame, inventory: DataFrame,
                       policies: DataFrame, pending: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Active products of active suppliers whose stock plus on-order units is
    at or below the reorder point, with quantity, cost and urgency."""
    prod = products.filter(F.coalesce(F.col("is_active"), F.lit(True))).select(
        "product_id", "supplier_id", "unit_cost")
    sup = suppliers.filter(F.col("is_active") == F.lit(True)).select(
        "supplier_id", "minimum_order_quantity", F.col("lead_time_days").alias("supplier_lead_time"))
    inv = inventory.select("product_id", current_stock().alias("current_stock"))
    pol = policies.select("product_id", "reorder_point", "economic_order_quantity", "max_stock_level",
                          F.coalesce("avg_daily_demand", "demand_std_dev").alias("mu"),
                          F.col("lead_time_days").alias("policy_lead_time"))
    df = (prod.join(sup, "supplier_id").join(inv, "product_id").join(pol, "product_id")
          .join(pending, "product_id", "left")
          .withColumn("on_order", F.coalesce("on_order", F.lit(0).cast("long")))
          .filter(F.col("current_stock") + F.col("on_order") <= F.col("reorder_point")))
    max_stock = F.coalesce("max_stock_level", F.col("reorder_point") + F.col("economic_order_quantity"))
    qty = order_quantity(F.col("current_stock"), F.col("economic_order_quantity"), max_stock,
                         F.col("minimum_order_quantity"), settings)
    return df.select(
        "product_id", "supplier_id", "current_stock", "on_order", "reorder_point",
        qty.alias("order_quantity"),
        (qty * F.col("unit_cost")).cast(MONEY).alias("estimated_cost"),
        urgency(F.col("current_stock"), F.col("reorder_point"), F.col("mu"),
                F.col("policy_lead_time")).alias("urgency"),
        "unit_cost", "mu", "supplier_lead_time")


CANDIDATE_COLUMNS = ["product_id", "supplier_id", "current_stock", "on_order", "reorder_point",
                     "order_quantity", "estimated_cost", "urgency"]


def recommendations(candidates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Priority band and expected stock-out date of each candidate."""
    u = F.col("urgency")
    priority = (F.when(u >= 75, F.lit("critical")).when(u >= 50, F.lit("high"))
                .when(u >= 25, F.lit("medium")).otherwise(F.lit("low")))
    days = F.floor(F.col("current_stock") / F.col("mu")).cast("int")
    stockout = F.when(F.col("mu") > 0, F.date_add(F.lit(as_of.date()), days))
    return candidates.select("product_id", F.col("order_quantity").alias("recommended_quantity"),
                             "urgency", priority.alias("priority"),
                             stockout.alias("expected_stockout_date"))


def order_number(as_of: dt.datetime, counter: Column) -> Column:
    """PO-YYYYMMDD-NNNN; the counter is zero-padded to at least four digits
    and never truncated."""
    return F.concat(F.lit(f"PO-{as_of:%Y%m%d}-"), F.format_string("%04d", counter))


def plan_orders(candidates: DataFrame, suppliers: DataFrame, orders: DataFrame,
                as_of: dt.datetime, settings: Settings = DEFAULT,
                creator: str = AUTO_CREATOR) -> DataFrame:
    """One new pending order per supplier holding all its candidates.

    Suppliers are numbered by their most urgent candidate (descending, ties
    by supplier_id), continuing after the orders already dated ``as_of``.
    One row per order line.  The numbering window runs over one row per
    supplier with candidates, a set bounded by the supplier dimension.
    """
    candidates = candidates.where(F.lit(settings.auto_reorder))  # switched off: no orders, same columns
    day_start = F.lit(dt.datetime.combine(as_of.date(), dt.time())).cast("timestamp_ntz")
    existing = orders.filter((F.col("order_date") >= day_start)
                             & (F.col("order_date") < F.timestamp_add("DAY", F.lit(1), day_start))
                             ).agg(F.count(F.lit(1)).alias("_existing"))
    max_id = orders.agg(F.coalesce(F.max("purchase_order_id"), F.lit(0)).alias("_max_id"))
    per_supplier = candidates.groupBy("supplier_id").agg(F.max("urgency").alias("_top"))
    ranked = per_supplier.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("_top").desc(), F.col("supplier_id").asc())))
    numbered = (ranked.crossJoin(F.broadcast(existing)).crossJoin(F.broadcast(max_id))
                .select("supplier_id",
                        order_number(as_of, F.col("_existing") + F.col("_rank")).alias("order_number"),
                        (F.col("_max_id") + F.col("_rank")).alias("purchase_order_id")))
    lead = suppliers.select("supplier_id", F.col("lead_time_days").alias("_lead"))
    lines = (candidates.join(numbered, "supplier_id").join(lead, "supplier_id", "left")
             .select("order_number", "purchase_order_id", "supplier_id", "product_id",
                     F.col("order_quantity").alias("quantity_ordered"),
                     F.col("unit_cost").cast(MONEY).alias("unit_price"),
                     (F.col("order_quantity") * F.col("unit_cost")).cast(MONEY).alias("line_total"),
                     F.timestamp_add("DAY", F.coalesce("_lead", F.lit(settings.default_lead_time)),
                                     F.lit(as_of).cast("timestamp_ntz")).alias("expected_delivery_date"),
                     "urgency"))
    total = F.sum("line_total").over(Window.partitionBy("order_number")).cast(MONEY)
    return lines.select("order_number", "purchase_order_id", "supplier_id", "product_id",
                        "quantity_ordered", "unit_price", "line_total", total.alias("total_amount"),
                        "expected_delivery_date", F.lit("pending").alias("status"),
                        F.lit(as_of).cast("timestamp_ntz").alias("order_date"),
                        F.lit(creator).alias("created_by"), "urgency")


def already_ordered(orders: DataFrame, items: DataFrame, as_of: dt.datetime,
                    creator: str = AUTO_CREATOR) -> DataFrame:
    """Products on orders this job already created for the same as_of date."""
    same_day = orders.filter((F.col("created_by") == creator)
                             & (F.to_date("order_date") == F.lit(as_of.date())))
    return items.join(same_day.select("purchase_order_id"), "purchase_order_id", "left_semi").select(
        "product_id").distinct()


def new_order_rows(lines: DataFrame) -> DataFrame:
    """Order header rows of planned lines, in the purchase_orders layout."""
    return lines.groupBy("purchase_order_id", "order_number", "supplier_id").agg(
        F.first("order_date").alias("order_date"),
        F.first("expected_delivery_date").alias("expected_delivery_date"),
        F.lit(None).cast("timestamp_ntz").alias("actual_delivery_date"),
        F.first("status").alias("status"),
        F.first("total_amount").alias("total_amount"),
        F.first("created_by").alias("created_by"))


def new_item_rows(lines: DataFrame) -> DataFrame:
    return lines.select("purchase_order_id", "product_id", "quantity_ordered",
                        F.lit(0).cast("long").alias("quantity_received"), "unit_price", "line_total")


def alert_frame(alert_type: str, severity: str, key: Column, message: Column, details: Column,
                as_of: dt.datetime, product_id: Column | None = None) -> list[Column]:
    return [F.lit(alert_type).alias("alert_type"), F.lit(severity).alias("severity"),
            (product_id if product_id is not None else F.lit(None).cast("long")).alias("product_id"),
            message.alias("message"), details.alias("additional_data"),
            F.lit(False).alias("acknowledged"),
            F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
            F.concat_ws(":", F.lit(alert_type), key.cast("string"),
                        F.lit(f"{as_of:%Y-%m-%d}")).alias("alert_key")]


def reorder_alerts(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One reorder_triggered (info) alert per new order."""
    per_order = lines.groupBy("order_number", "supplier_id").agg(
        F.count(F.lit(1)).alias("lines"), F.first("total_amount").alias("total_amount"))
    msg = F.format_string("Restocking %d product(s) from supplier %d: see %s",
                          F.col("lines"), F.col("supplier_id"), F.col("order_number"))
    details = F.to_json(F.struct("order_number", "supplier_id", "lines",
                                 F.col("total_amount").cast("string").alias("total_amount")))
    return per_order.select(*alert_frame("reorder_triggered", "info", F.col("order_number"), msg,
                                         details, as_of))


def overdue_orders(orders: DataFrame, suppliers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open orders expected before as_of, with whole days overdue."""
    now = F.lit(as_of).cast("timestamp_ntz")
    late = orders.filter(is_open(F.col("status")) & (F.col("expected_delivery_date") < now))
    names = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    return (late.join(names, "supplier_id", "left")
            .select("purchase_order_id", "order_number", "supplier_id", "supplier_name",
                    "expected_delivery_date",
                    F.timestamp_diff("DAY", F.col("expected_delivery_date"), now).cast("int").alias("days_overdue")))


def delay_alerts(overdue: DataFrame, existing_alerts: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """One delivery_delay (warning) alert per overdue order and day; alerts
    already raised for the same order and day are not repeated."""
    msg = F.format_string("Nothing received for %s yet; promised %d day(s) ago", F.col("order_number"),
                          F.col("days_overdue"))
    details = F.to_json(F.struct("purchase_order_id", "order_number", "supplier_id", "days_overdue",
                                 F.date_format("expected_delivery_date", "yyyy-MM-dd'T'HH:mm:ss").alias(
                                     "expected_delivery_date")))
    alerts = overdue.select(*alert_frame("delivery_delay", "warning", F.col("purchase_order_id"),
                                         msg, details, as_of))
    if existing_alerts is not None:
        alerts = alerts.join(existing_alerts.select("alert_key"), "alert_key", "left_anti")
    return alerts


def low_stock(products: DataFrame, inventory: DataFrame, policies: DataFrame) -> DataFrame:
    """Active products whose stock is strictly below the stored safety stock."""
    prod = products.filter(F.coalesce(F.col("is_active"), F.lit(True))).select("product_id", "sku", "name")
    df = (prod.join(inventory.select("product_id", current_stock().alias("current_stock")), "product_id")
          .join(policies.select("product_id", "safety_stock"), "product_id")
          .filter(F.col("current_stock") < F.col("safety_stock")))
    return df.select("product_id", "sku", "name", "current_stock", "safety_stock",
                     (F.col("safety_stock") - F.col("current_stock")).alias("shortage"))


def expected_deliveries(orders: DataFrame, items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Units still to come on open orders, per product and day; overdue ones are expected on the day of ``as_of``."""
    due = orders.filter(is_open(F.col("status"))).select("purchase_order_id", F.greatest(
        F.to_date("expected_delivery_date"), F.lit(as_of.date())).alias("day"))
    units = F.greatest(F.lit(0).cast("long"), F.col("quantity_ordered") - F.col("quantity_received"))
    return items.join(due, "purchase_order_id").groupBy("product_id", "day").agg(F.sum(units).alias("delivered"))


def project_stock(opening: DataFrame, demand: DataFrame, deliveries: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Stock of each product over the coming days, and the first day that demand is not met.

    ``opening`` has (product_id, opening_stock, usual_demand); ``demand``
    (product_id, day, demand) replaces the usual demand of a day. Deliveries arrive before a
    day's sales, and unmet demand is not made up for later. Stock with a floor
    at zero needs no loop: what was unmet up to a day is how far the running
    balance has ever been below zero.
    """
    calendar = opening.select("*", F.explode(F.sequence(F.lit(as_of.date()), F.lit(as_of.date() + dt.timedelta(days=days - 1)))).alias("day"))
    keys = ["product_id", "day"]
    moves = calendar.join(demand, keys, "left").join(deliveries, keys, "left").select(
        *keys, "opening_stock", F.coalesce("delivered", F.lit(0).cast("long")).alias("delivered"),
        F.greatest(F.coalesce("demand", "usual_demand"), F.lit(0.0)).alias("demand"))
    so_far = Window.partitionBy("product_id").orderBy("day")
    steps = (moves.withColumn("_balance", F.col("opening_stock") + F.sum(F.col("delivered") - F.col("demand")).over(so_far))
             .withColumn("_unmet", F.greatest(F.lit(0.0), -F.min("_balance").over(so_far)))
             .withColumn("_new", F.col("_unmet") - F.coalesce(F.lag("_unmet").over(so_far), F.lit(0.0))))
    tiny = lambda x: F.when(x < 1e-6, F.lit(0.0)).otherwise(x)
    return steps.groupBy("product_id").agg(
        F.max("opening_stock").alias("opening_stock"), F.sum("delivered").alias("incoming"), F.sum("demand").alias("total_demand"),
        tiny(F.max("_unmet")).alias("unmet_demand"), F.min(F.when(F.col("_new") >= 1e-6, F.col("day"))).alias("stockout_date"),
        tiny(F.max_by("_balance", "day") + F.max("_unmet")).alias("closing_stock"))


def receive(orders: DataFrame, items: DataFrame, inventory: DataFrame, receipts: DataFrame,
            as_of: dt.datetime, close_partial: bool = True):
    """Apply goods-in receipts to open orders.

    Returns (changes, new_orders, new_items, new_inventory).  Receipts are
    reduced to one row per receipt_id and summed per (order, product); a sum
    applies only to an open order with a line for that product.  Applied
    orders become received (also when partial, unless ``close_partial`` is
    off).  Because applied orders are no longer open, replaying the same
    receipts on the new snapshots changes nothing.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    sums = (receipts.dropDuplicates(["receipt_id"])
            .groupBy("purchase_order_id", "product_id").agg(F.sum("quantity").alias("_received")))
    open_orders = orders.filter(is_open(F.col("status"))).select("purchase_order_id")
    lines = items.select("purchase_order_id", "product_id").distinct()
    applied = sums.join(open_orders, "purchase_order_id", "left_semi").join(
        lines, ["purchase_order_id", "product_id"], "left_semi")
    per_product = applied.groupBy("product_id").agg(F.sum("_received").alias("received_quantity"))
    inv = inventory.select("product_id", "quantity_on_hand", "quantity_reserved")
    changes = (per_product.join(inv, "product_id", "left")
               .select("product_id", "received_quantity",
                       (F.col("quantity_on_hand") + F.col("received_quantity")).alias("quantity_on_hand"),
                       (F.col("quantity_on_hand") + F.col("received_quantity")
                        - F.coalesce("quantity_reserved", F.lit(0).cast("long"))).alias("quantity_available")))
    new_items = (items.join(applied, ["purchase_order_id", "product_id"], "left")
                 .withColumn("quantity_received", F.coalesce("_received", "quantity_received"))
                 .select(*items.columns))
    touched = applied.select("purchase_order_id").distinct().withColumn("_touched", F.lit(True))
    if not close_partial:
        complete = (new_items.join(touched, "purchase_order_id", "left_semi")
                    .groupBy("purchase_order_id")
                    .agg(F.min(F.col("quantity_received") >= F.col("quantity_ordered")).alias("_full")))
        touched = touched.join(complete, "purchase_order_id").filter("_full").drop("_full")
    new_orders = (orders.join(touched, "purchase_order_id", "left")
                  .withColumn("status", F.when(F.col("_touched"), F.lit("received")).otherwise(F.col("status")))
                  .withColumn("actual_delivery_date",
                              F.when(F.col("_touched"), now).otherwise(F.col("actual_delivery_date")))
                  .select(*orders.columns))
    upd = changes.filter(F.col("quantity_on_hand").isNotNull()).select(
        "product_id", F.col("quantity_on_hand").alias("_oh"), F.col("quantity_available").alias("_av"))
    new_inventory = (inventory.join(upd, "product_id", "left")
                     .withColumn("quantity_on_hand", F.coalesce("_oh", "quantity_on_hand"))
                     .withColumn("quantity_available",
                                 F.when(F.col("_oh").isNotNull(), F.col("_av")).otherwise(F.col("quantity_available")))
                     .withColumn("last_counted_at",
                                 F.when(F.col("_oh").isNotNull(), now).otherwise(F.col("last_counted_at")))
                     .select(*inventory.columns))
    return changes, new_orders, new_items, new_inventory


def apply_acks(orders: DataFrame, acks: DataFrame):
    """Apply the latest supplier answer per order.

    Returns (changes, new_orders): an accepted answer moves a pending order
    to sent; anything else keeps the status.  Answers for unknown orders are
    ignored.
    """
    w = Window.partitionBy("purchase_order_id").orderBy(F.col("acked_at").desc(), F.col("ack_id").desc())
    latest = (acks.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
              .select("purchase_order_id", "accepted", "supplier_reference", "acked_at"))
    changes = (orders.select("purchase_order_id", F.col("status").alias("old_status"))
               .join(latest, "purchase_order_id")
               .withColumn("new_status",
                           F.when((F.col("old_status") == "pending") & F.col("accepted"), F.lit("sent"))
                           .otherwise(F.col("old_status")))
               .select("purchase_order_id", "old_status", "new_status", "accepted",
                       "supplier_reference", "acked_at"))
    new_orders = (orders.join(changes.select("purchase_order_id", "new_status"), "purchase_order_id", "left")
                  .withColumn("status", F.coalesce("new_status", "status")).select(*orders.columns))
    return changes, new_orders


def order_outbox(orders: DataFrame, items: DataFrame, products: DataFrame,
                 suppliers: DataFrame) -> DataFrame:
    """A JSON payload per pending order whose supplier has an order endpoint."""
    pending = orders.filter(F.col("status") == "pending")
    sup = suppliers.filter(F.col("api_endpoint").isNotNull()).select(
        "supplier_id", F.col("api_endpoint").alias("endpoint"))
    targets = pending.join(sup, "supplier_id")
    lines = (items.join(targets.select("purchase_order_id"), "purchase_order_id", "left_semi")
             .join(products.select("product_id", "sku"), "product_id", "left")
             .groupBy("purchase_order_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "product_id", F.col("quantity_ordered").alias("quantity"), "sku",
                 F.col("unit_price").cast("string").alias("unit_price")))).alias("_items")))
    payload = F.to_json(F.struct(
        "order_number",
        F.date_format("order_date", "yyyy-MM-dd'T'HH:mm:ss").alias("order_date"),
        F.date_format("expected_delivery_date", "yyyy-MM-dd'T'HH:mm:ss").alias("expected_delivery_date"),
        F.col("total_amount").cast("string").alias("total_amount"),
        F.transform(F.coalesce("_items", F.array()), lambda x: F.struct(
            x["product_id"].alias("product_id"), x["sku"].alias("sku"),
            x["quantity"].alias("quantity"), x["unit_price"].alias("unit_price"))).alias("items")),
        {"ignoreNullFields": "false"})
    return (targets.join(lines, "purchase_order_id", "left")
            .select("purchase_order_id", "supplier_id", "endpoint", payload.alias("payload")))
