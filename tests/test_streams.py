"""Streaming jobs against their batch twins, including restarts."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from shelfcast.plans import inventory
from shelfcast.streaming import jobs


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_low_stock_stream_over_files_newest_first(spark, sf0001, workdir):
    names = ("products", "inventory_levels", "optimization_parameters")
    for name in names:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{workdir}/in/{name}.parquet")
    sales = spark.read.parquet(f"{sf0001}/sales_records.parquet").where("sale_date >= '2024-12-01'")
    for part in range(4):  # the stream reads files in the order of their modification times
        sales.where(F.floor(F.dayofmonth("sale_date") / 8) == 3 - part).coalesce(1).write.mode("append").parquet(
            f"{workdir}/in/sales_records.parquet")
        if part == 2:
            jobs.stream_low_stock(spark, f"{workdir}/in", work_dir=f"{workdir}/out", max_files=1)
    got = rows_by(jobs.stream_low_stock(spark, f"{workdir}/in", work_dir=f"{workdir}/out", max_files=1), "product_id")
    assert got == rows_by(jobs.stream_low_stock(spark, sf0001), "product_id")


def test_stream_reorders_match_batch_and_replay(spark, sf0001, workdir):
    got = jobs.stream_reorders(spark, sf0001, work_dir=workdir)
    batch = inventory.automatic_reorder_run(spark, sf0001)
    cols = ["product_id", "supplier_id", "quantity_ordered", "unit_price", "line_total"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    again = jobs.stream_reorders(spark, sf0001, work_dir=workdir)
    assert again.count() == got.count()
