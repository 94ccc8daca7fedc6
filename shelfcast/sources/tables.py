"""Explicit schemas of the domain tables and a reader for a table folder.

Tables are read with their declared schema rather than an inferred one, so a
malformed file fails at the scan instead of producing a silently different
type downstream.  Parquet readers prune columns and push filters down on
their own; callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.sources.store import TableStore

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _schema(
        ("supplier_id", T.LongType()), ("name", T.StringType()),
        ("lead_time_days", T.IntegerType()), ("minimum_order_quantity", T.LongType()),
        ("api_endpoint", T.StringType()), ("reliability_score", T.DoubleType()),
        ("is_active", T.BooleanType()), ("street", T.StringType()), ("city", T.StringType()),
        ("postal_code", T.StringType()), ("country", T.StringType())),
    "products": _schema(
        ("product_id", T.LongType()), ("sku", T.StringType()), ("name", T.StringType()),
        ("description", T.StringType()), ("category", T.StringType()),
        ("supplier_id", T.LongType()), ("unit_cost", MONEY), ("selling_price", MONEY),
        ("weight", T.DoubleType()),
        ("dimensions", _schema(("length", T.DoubleType()), ("width", T.DoubleType()),
                               ("height", T.DoubleType()))),
        ("is_active", T.BooleanType()), ("launch_date", T.DateType()), ("created_at", TS)),
    "inventory_levels": _schema(
        ("product_id", T.LongType()), ("quantity_on_hand", T.LongType()),
        ("quantity_reserved", T.LongType()), ("quantity_available", T.LongType()),
        ("warehouse_location", T.StringType()), ("last_counted_at", TS),
        ("last_reorder_at", TS)),
    "optimization_parameters": _schema(
        ("product_id", T.LongType()), ("economic_order_quantity", T.LongType()),
        ("reorder_point", T.LongType()), ("safety_stock", T.LongType()),
        ("max_stock_level", T.LongType()), ("holding_cost_per_unit", MONEY),
        ("ordering_cost", MONEY), ("stockout_cost", MONEY), ("service_level", T.DoubleType()),
        ("lead_time_days", T.IntegerType()), ("demand_std_dev", T.DoubleType()),
        ("avg_daily_demand", T.DoubleType()), ("last_calculated_at", TS),
        ("calculation_method", T.StringType())),
    "sales_records": _schema(
        ("sale_id", T.LongType()), ("product_id", T.LongType()), ("sale_date", TS),
        ("quantity", T.LongType()), ("unit_price", MONEY), ("discount_amount", MONEY),
        ("revenue", MONEY), ("customer_segment", T.StringType()),
        ("sales_channel", T.StringType()), ("promotion_active", T.BooleanType()),
        ("ingested_at", TS)),
    "purchase_orders": _schema(
        ("purchase_order_id", T.LongType()), ("order_number", T.StringType()),
        ("supplier_id", T.LongType()), ("order_date", TS), ("expected_delivery_date", TS),
        ("actual_delivery_date", TS), ("status", T.StringType()), ("total_amount", MONEY),
        ("created_by", T.StringType())),
    "purchase_order_items": _schema(
        ("purchase_order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity_ordered", T.LongType()), ("quantity_received", T.LongType()),
        ("unit_price", MONEY), ("line_total", MONEY)),
    "order_receipts": _schema(
        ("receipt_id", T.LongType()), ("purchase_order_id", T.LongType()),
        ("product_id", T.LongType()), ("quantity", T.LongType()), ("received_at", TS)),
    "supplier_acks": _schema(
        ("ack_id", T.LongType()), ("purchase_order_id", T.LongType()),
        ("accepted", T.BooleanType()), ("supplier_reference", T.StringType()),
        ("acked_at", TS)),
    "forecast_results": _schema(
        ("forecast_id", T.LongType()), ("product_id", T.LongType()), ("forecast_date", TS),
        ("predicted_demand", T.DoubleType()), ("lower_bound", T.DoubleType()),
        ("upper_bound", T.DoubleType()), ("confidence", T.DoubleType()),
        ("model_used", T.StringType()), ("model_version", T.StringType()),
        ("created_at", TS)),
    "calendar_events": _schema(
        ("event_id", T.LongType()), ("event_name", T.StringType()),
        ("event_type", T.StringType()), ("event_date", T.DateType()),
        ("affected_products", T.ArrayType(T.LongType()))),
    "forecast_scenarios": _schema(
        ("scenario_id", T.LongType()), ("name", T.StringType()),
        ("scenario_type", T.StringType()), ("start_date", T.DateType()),
        ("end_date", T.DateType()), ("parameters", T.StringType()),
        ("is_active", T.BooleanType()), ("created_at", TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def new_store(spark: SparkSession, path: str, data_dir: str) -> str:
    """Start a store at ``path`` from the tables of a folder or another store, which stay where they are; returns ``path``."""
    store, other = TableStore(spark, path), TableStore(spark, data_dir).current()
    if other is None:
        store.adopt({name: (table_path(data_dir, name), schema) for name, schema in SCHEMAS.items()})
    else:
        store.branch(other)
    return path


class Tables:
    """Lazy access to the tables of one folder or store: ``Tables(spark, d).products``.

    All tables of a store come from the version that was current when this object was made.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.version = TableStore(spark, data_dir).current()
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = (read_table(self.spark, self.data_dir, name) if self.version is None
                                 else self.version.read(name).select(*SCHEMAS[name].names))
        return self._cache[name]
