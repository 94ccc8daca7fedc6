"""Cases that once went wrong: many partitions, switched-off ordering, empty batches, zero prices."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfcast.config import DEFAULT
from shelfcast.operators import replenishment as rep
from shelfcast.plans import inventory
from shelfcast.sources.validation import _stripped
from shelfcast.streaming import jobs


def test_no_orders_but_all_columns_when_reordering_is_off(spark, sf0001):
    off = inventory.automatic_reorder_run(spark, sf0001, settings=DEFAULT.with_(auto_reorder=False))
    on = inventory.automatic_reorder_run(spark, sf0001)
    assert off.columns == on.columns and off.count() == 0


def test_unknown_sku_stays_in_the_payload_as_null(spark):
    day = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([(1, "PO-20250101-0001", 5, day, day, "pending", None)],
                                   "purchase_order_id long, order_number string, supplier_id long, order_date timestamp_ntz, "
                                   "expected_delivery_date timestamp_ntz, status string, total_amount decimal(18,2)")
    items = spark.createDataFrame([(1, 99, 3)], "purchase_order_id long, product_id long, quantity_ordered long"
                                  ).withColumn("unit_price", F.lit("2.50").cast("decimal(18,2)"))
    products = spark.createDataFrame([], "product_id long, sku string")
    suppliers = spark.createDataFrame([(5, "https://supplier.example/orders")], "supplier_id long, api_endpoint string")
    line, = json.loads(rep.order_outbox(orders, items, products, suppliers).first()["payload"])["items"]
    assert line == {"product_id": 99, "sku": None, "quantity": 3, "unit_price": "2.50"}


def test_white_space_of_any_kind_is_trimmed(spark):
    assert spark.createDataFrame([("\t Blue  mug \n",)], "name string").select(_stripped("name")).first()[0] == "Blue  mug"


def test_first_batch_without_orders(spark, sf0001, workdir):
    stock = spark.read.parquet(f"{sf0001}/inventory_levels.parquet")
    jobs.reorder_batch(stock.limit(0), 0, sf0001, workdir, DEFAULT)
    jobs.reorder_batch(stock, 1, sf0001, workdir, DEFAULT)
    assert spark.read.schema(jobs.ORDER_LINES).parquet(f"{workdir}/lines").count() > 0
