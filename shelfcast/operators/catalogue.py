"""Per-row measures of products, sales, suppliers and orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.replenishment import current_stock
from shelfcast.sources.tables import MONEY


def product_measures(products: DataFrame, inventory: DataFrame, policies: DataFrame) -> DataFrame:
    """Margin %, stock value at cost, available stock and reorder flag."""
    sp = F.col("selling_price").cast("double")
    cost = F.col("unit_cost").cast("double")
    margin = F.when(sp.isNull(), F.lit(None).cast("double")).when(sp == 0, F.lit(0.0)).otherwise(
        (sp - cost) / sp * 100)
    inv = inventory.select("product_id", "quantity_on_hand", "quantity_reserved", F.lit(True).alias("_inv"))
    pol = policies.select("product_id", "reorder_point")
    available = F.greatest(F.lit(0).cast("long"), F.col("quantity_on_hand")
                           - F.coalesce("quantity_reserved", F.lit(0).cast("long")))
    return (products.select("product_id", "unit_cost", "selling_price")
            .join(inv, "product_id", "left").join(pol, "product_id", "left")
            .select("product_id", margin.alias("margin_pct"),
                    F.when(F.col("_inv"), (F.col("quantity_on_hand") * F.col("unit_cost")).cast(MONEY)
                           ).alias("stock_value"),
                    F.when(F.col("_inv"), available).alias("available"),
                    F.when(F.col("_inv") & F.col("reorder_point").isNotNull(),
                           available <= F.col("reorder_point")).alias("needs_reorder")))


def stock_status(inventory: DataFrame, policies: DataFrame) -> DataFrame:
    """out_of_stock, critical, low, overstocked or normal; the first match wins
    and rules whose policy value is missing are skipped."""
    s = F.col("stock")
    label = (F.when(s <= 0, F.lit("out_of_stock"))
             .when(F.col("safety_stock").isNotNull() & (s <= F.col("safety_stock")), F.lit("critical"))
             .when(F.col("reorder_point").isNotNull() & (s <= F.col("reorder_point")), F.lit("low"))
             .when(F.col("max_stock_level").isNotNull() & (F.col("max_stock_level") > 0)
                   & (s >= F.lit(0.9) * F.col("max_stock_level")), F.lit("overstocked"))
             .otherwise(F.lit("normal")))
    return (inventory.select("product_id", current_stock().alias("stock"))
            .join(policies.select("product_id", "safety_stock", "reorder_point", "max_stock_level"),
                  "product_id", "left")
            .select("product_id", "stock", label.alias("stock_status")))


def sale_measures(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost, profit, margin % and effective unit price per sale.

    ``clean`` must carry discount_amount.
    """
    df = clean.join(products.select("product_id", "unit_cost"), "product_id")
    cost = (F.col("quantity") * F.col("unit_cost")).cast(MONEY)
    profit = (F.col("revenue") - cost).cast(MONEY)
    rev = F.col("revenue").cast("double")
    margin = F.when(rev == 0, F.lit(0.0)).otherwise(profit.cast("double") / rev * 100)
    eff = F.when(F.col("unit_price").isNotNull(),
                 F.col("unit_price").cast("double")
                 - F.coalesce(F.col("discount_amount").cast("double"), F.lit(0.0)) / F.col("quantity"))
    return df.select("sale_id", "product_id", "revenue", cost.alias("cost"), profit.alias("profit"),
                     margin.alias("margin_pct"), eff.alias("effective_price"))


def supplier_labels(suppliers: DataFrame) -> DataFrame:
    """Rating label from the 0-1 reliability score and a one-line address."""
    rating = F.col("reliability_score") * 100
    label = (F.when(F.col("reliability_score").isNull() | (F.col("reliability_score") == 0), F.lit("unrated"))
             .when(rating >= 90, F.lit("excellent")).when(rating >= 75, F.lit("good"))
             .when(rating >= 60, F.lit("fair")).otherwise(F.lit("poor")))

    def part(c):
        return F.when(F.trim(F.col(c)) == "", F.lit(None).cast("string")).otherwise(F.col(c))

    address = F.concat_ws(", ", *[part(c) for c in ("street", "city", "postal_code", "country")])
    return suppliers.select("supplier_id", rating.alias("rating"), label.alias("rating_label"),
                            F.when(address == "", F.lit(None).cast("string")).otherwise(address).alias("address"))


def delivery_status(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Delayed flag and whole days until expected delivery (floored at 0)."""
    now = F.lit(as_of).cast("timestamp_ntz")
    delivered = F.col("status") == "received"
    closed = delivered | (F.col("status") == "cancelled") | F.col("expected_delivery_date").isNull()
    days = F.greatest(F.lit(0), F.floor(
        (F.unix_micros(F.col("expected_delivery_date").cast("timestamp"))
         - F.unix_micros(now.cast("timestamp"))) / F.lit(86_400_000_000)).cast("int"))
    return orders.select(
        "purchase_order_id", delivered.alias("delivered"),
        F.when(closed, F.lit(False)).otherwise(F.col("expected_delivery_date") < now).alias("is_delayed"),
        F.when(closed, F.lit(None).cast("int")).otherwise(days).alias("days_until_delivery"))
