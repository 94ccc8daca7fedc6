"""Streaming jobs over the sales feed and inventory updates.

Each job reads its source as a stream with an explicit schema, keeps its
progress in a checkpoint folder and writes to tables next to it, so a
restart with the same ``work_dir`` resumes where it stopped.  Jobs run with
``trigger(availableNow=True)`` here (process what has arrived, then stop);
a deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Settings
from shelfcast.operators import replenishment as rep
from shelfcast.session import scratch_dir
from shelfcast.sources.tables import SCHEMAS, read_table, table_path
from shelfcast.sources.validation import SALE_COLUMNS, normalise_sales, sale_status


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(data_dir, name).replace(".parquet", "*.parquet"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_batch(batch: DataFrame, batch_id: int, products: DataFrame, out: str, as_of: dt.datetime,
                 copy_gap_days: int = 2) -> None:
    """Validate one micro-batch and append it to the clean and quarantine
    tables.

    Copies inside the batch keep the earliest arrival; a sale already
    written by an earlier batch is dropped.  Copies arrive at most
    ``copy_gap_days`` apart, so only that recent slice of the output is
    consulted.  The batch writes into its own ``batch_id`` partition with
    overwrite, so replaying a batch id replaces its rows instead of adding
    them again.
    """
    spark = batch.sparkSession
    w = Window.partitionBy("sale_id").orderBy(F.col("ingested_at").asc())
    first = batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    if _exists(spark, f"{out}/sales"):
        bounds = batch.agg(F.min("ingested_at").alias("lo")).first()
        seen = spark.read.parquet(f"{out}/sales").filter(F.col("batch_id") != batch_id)
        if bounds["lo"] is not None:
            seen = seen.filter(F.col("ingested_at") >= F.lit(bounds["lo"] - dt.timedelta(days=copy_gap_days)))
        first = first.join(seen.select("sale_id"), "sale_id", "left_anti")
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    validated = (normalise_sales(first).join(known, "product_id", "left")
                 .select(*SALE_COLUMNS, sale_status(as_of, F.col("_known").isNotNull()).alias("status")))
    (validated.withColumn("batch_id", F.lit(batch_id))
     .withColumn("table", F.when(F.col("status") == "ok", "clean").otherwise("quarantine"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table", "batch_id").parquet(f"{out}/sales"))


def stream_sales_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        max_files: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Continuously validate and de-duplicate the sales feed.

    Returns every ingested sale with its status; ``table`` partitions hold
    the clean rows and the quarantine.
    """
    work = work_dir or scratch_dir(spark, "sales_ingest")
    products = read_table(spark, data_dir, "products")
    src = _stream(spark, data_dir, "sales_records", max_files)
    q = (src.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, products, work, settings.as_of))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{work}/sales").select(*SALE_COLUMNS, "status")


def stream_daily_demand(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        delay: str = "21 days", max_files: int | None = None,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Per-product daily demand, each day closed once the event-time
    watermark passes its end.

    Duplicate sale ids are dropped within the watermark; rows behind it are
    left for the batch job.
    """
    work = work_dir or scratch_dir(spark, "daily_demand")
    products = read_table(spark, data_dir, "products")
    src = _stream(spark, data_dir, "sales_records", max_files)
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    clean = (normalise_sales(src).join(known, "product_id", "left")
             .withColumn("status", sale_status(settings.as_of, F.col("_known").isNotNull()))
             .filter(F.col("status") == "ok")
             .withColumn("event_time", F.col("sale_date").cast("timestamp"))
             .withWatermark("event_time", delay)
             .dropDuplicatesWithinWatermark(["sale_id"]))
    daily = (clean.groupBy("product_id", F.window("event_time", "1 day").alias("day"))
             .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
                  F.count(F.lit(1)).alias("sale_count")))
    q = (daily.writeStream.outputMode("append").format("parquet")
         .option("path", f"{work}/daily").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{work}/daily").select(
        "product_id", F.to_date(F.col("day.start")).alias("ds"), "quantity", "revenue", "sale_count")


LOW_STOCK_STATE = "times array<long>, sale_ids array<long>, quantities array<long>, revision int"
LOW_STOCK_OUT = "product_id long, alert_time timestamp_ntz, stock_after long, safety_stock long, revision int"


def _low_stock_update(key, pdfs, state):
    """Per product: the first sale, in date order, that takes the stock below
    its safety stock.

    The state holds the sales up to that one. Later sales cannot change it, so
    they are let go; as each sale takes a unit at least, the state never
    outgrows the stock. A sale that arrives late can move the alert to an
    earlier one, which is then sent as its next revision.
    """
    import pandas as pd
    columns = ["time", "sale_id", "quantity"]
    times, sale_ids, quantities, revision = state.get if state.exists else ([], [], [], 0)
    held = pd.DataFrame({"time": times, "sale_id": sale_ids, "quantity": quantities}, dtype="int64")
    before, alert = None, None
    for pdf in pdfs:
        opening, safety = int(pdf["opening"].iloc[0]), int(pdf["safety_stock"].iloc[0])
        if before is None:
            before = _crossing(held, opening, safety)
        new = pdf.sort_values("ingested_at").assign(time=pdf["sale_date"].astype("datetime64[us]").astype("int64"))
        held = (pd.concat([held, new[columns]]).drop_duplicates("sale_id").sort_values(["time", "sale_id"])
                .reset_index(drop=True))
        alert = _crossing(held, opening, safety)
        if alert:
            held = held.iloc[:alert[0] + 1]
    rows = []
    if alert and alert[1:] != before[1:]:
        revision += 1
        rows.append((int(key[0]), pd.Timestamp(alert[1], unit="us"), alert[2], safety, revision))
    state.update((*(held[c].tolist() for c in columns), revision))
    yield pd.DataFrame(rows, columns=["product_id", "alert_time", "stock_after", "safety_stock", "revision"])


def _crossing(sales, opening: int, safety: int) -> tuple:
    """Place, time and stock left of the first of the ordered sales that ends below ``safety``; empty if none does."""
    left = opening - sales["quantity"].cumsum()
    below = (left < safety).to_numpy().nonzero()[0]
    return (int(below[0]), int(sales["time"].iloc[below[0]]), int(left.iloc[below[0]])) if len(below) else ()


def stream_low_stock(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     opening_at: dt.datetime = dt.datetime(2024, 12, 1), max_files: int | None = None,
                     delay: str = "35 days",
                     settings: Settings = DEFAULT) -> DataFrame:
    """Running stock from the sales stream with one low-stock alert per
    product, kept as keyed state across micro-batches.

    Sales are applied in sale_date order (ties by sale_id), in whatever order
    and batches they arrive, up to ``delay`` behind the newest one. Copies of a
    sale count once, also where they name another product.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout
    work = work_dir or scratch_dir(spark, "low_stock")
    products = read_table(spark, data_dir, "products")
    inv = read_table(spark, data_dir, "inventory_levels").select("product_id", rep.current_stock().alias("opening"))
    pol = read_table(spark, data_dir, "optimization_parameters").select("product_id", "safety_stock")
    dims = inv.join(pol, "product_id")
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    src = _stream(spark, data_dir, "sales_records", max_files)
    clean = (normalise_sales(src).join(known, "product_id", "left")
             .withColumn("status", sale_status(settings.as_of, F.col("_known").isNotNull()))
             .filter((F.col("status") == "ok") & (F.col("sale_date") >= F.lit(opening_at).cast("timestamp_ntz")))
             .withColumn("event_time", F.col("sale_date").cast("timestamp"))
             .withWatermark("event_time", delay)
             .dropDuplicatesWithinWatermark(["sale_id"])
             .join(dims, "product_id")
             .select("product_id", "sale_id", "sale_date", "quantity", "ingested_at", "opening", "safety_stock"))
    alerts = clean.groupBy("product_id").applyInPandasWithState(
        _low_stock_update, LOW_STOCK_OUT, LOW_STOCK_STATE, "append", GroupStateTimeout.NoTimeout)
    q = (alerts.writeStream.outputMode("append").format("parquet")
         .option("path", f"{work}/alerts").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    sent = spark.read.schema(LOW_STOCK_OUT).parquet(f"{work}/alerts")
    latest = F.max_by(F.struct("alert_time", "stock_after", "safety_stock"), "revision").alias("latest")
    return sent.groupBy("product_id").agg(latest).select("product_id", "latest.*")


ORDER_LINES = ("order_number string, purchase_order_id long, supplier_id long, product_id long, quantity_ordered long, "
               "unit_price decimal(18,2), line_total decimal(18,2), total_amount decimal(18,2), "
               "expected_delivery_date timestamp_ntz, status string, order_date timestamp_ntz, created_by string, "
               "urgency double, batch_id long")
"""Stated, not inferred: a batch that orders nothing leaves a folder without files."""


def reorder_batch(batch: DataFrame, batch_id: int, data_dir: str, out: str, settings: Settings) -> None:
    """Reorder check on one micro-batch of inventory rows.

    Lines written by earlier batches count as open orders (on order), and
    their products are not ordered again; numbering continues after them.
    The batch writes its own ``batch_id`` partition with overwrite, so a
    replay of the same batch id adds nothing.
    """
    spark = batch.sparkSession
    products = read_table(spark, data_dir, "products")
    suppliers = read_table(spark, data_dir, "suppliers")
    policies = read_table(spark, data_dir, "optimization_parameters")
    orders = read_table(spark, data_dir, "purchase_orders")
    items = read_table(spark, data_dir, "purchase_order_items")
    if _exists(spark, f"{out}/lines"):
        prior = spark.read.schema(ORDER_LINES).parquet(f"{out}/lines").filter(F.col("batch_id") != batch_id).drop("batch_id")
        orders = orders.unionByName(rep.new_order_rows(prior))
        items = items.unionByName(rep.new_item_rows(prior))
    pending = rep.on_order(orders, items, products)
    done = rep.already_ordered(orders, items, settings.as_of)
    cands = rep.reorder_candidates(products, suppliers, batch, policies, pending, settings).join(
        done, "product_id", "left_anti")
    lines = rep.plan_orders(cands, suppliers, orders, settings.as_of, settings)
    (lines.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(f"{out}/lines"))
    (rep.reorder_alerts(lines, settings.as_of).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(f"{out}/alerts"))


def stream_reorders(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    max_files: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Reorder check on each micro-batch of inventory updates."""
    work = work_dir or scratch_dir(spark, "reorders")
    src = _stream(spark, data_dir, "inventory_levels", max_files)
    q = (src.writeStream.foreachBatch(lambda df, bid: reorder_batch(df, bid, data_dir, work, settings))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    if not _exists(spark, f"{work}/lines"):
        return spark.createDataFrame([], "product_id long, supplier_id long, quantity_ordered long, "
                                         "unit_price decimal(18,2), line_total decimal(18,2), order_number string")
    return spark.read.schema(ORDER_LINES).parquet(f"{work}/lines").select(
        "product_id", "supplier_id", "quantity_ordered", "unit_price", "line_total", "order_number")
