"""Validation of the raw sales feed and the product catalogue.

The sales feed is redelivered and dirty: copies of a sale arrive twice,
channel and segment spellings vary, prices and revenue are missing, some
quantities are returns and some sales are dated in the future.  Validation
keeps one row per sale, normalises the text and money fields and assigns a
status; rows with status ``ok`` are the clean sales that every demand job
reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import MONEY

SALE_COLUMNS = ["sale_id", "product_id", "sale_date", "quantity", "unit_price", "revenue",
                "customer_segment", "sales_channel", "promotion_active", "ingested_at"]


def normalise_label(c: Column) -> Column:
    """Trim and lower-case a label; empty text becomes null."""
    t = F.lower(F.trim(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def earliest_copy(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, per key, the copy that arrived first.

    The shuffle is on the sale id, which is uniformly spread, so a hot
    product does not concentrate the work in one task.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).asc())
    return (df.withColumn("_copy", F.row_number().over(w))
            .filter(F.col("_copy") == 1).drop("_copy"))


def sale_status(as_of: dt.datetime, known_product: Column) -> Column:
    return (F.when(~known_product, F.lit("unknown_product"))
            .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
            .when(F.col("sale_date") >= F.lit(as_of).cast("timestamp_ntz"), F.lit("future_date"))
            .otherwise(F.lit("ok")))


def normalise_sales(sales: DataFrame) -> DataFrame:
    """Normalised money and label columns of a sales frame (copies kept)."""
    derived_price = F.round(F.try_divide(F.col("revenue"), F.col("quantity")), 2).cast(MONEY)
    return sales.select(
        "sale_id", "product_id", "sale_date", "quantity",
        F.coalesce(F.col("unit_price"), derived_price).alias("unit_price"),
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).alias("revenue"),
        normalise_label(F.col("customer_segment")).alias("customer_segment"),
        normalise_label(F.col("sales_channel")).alias("sales_channel"),
        "promotion_active", "ingested_at", "discount_amount")


def validate_sales(sales: DataFrame, products: DataFrame, as_of: dt.datetime,
                   keep_discount: bool = False) -> DataFrame:
    """One row per sale_id with normalised values and a status.

    status is the first failing check of: unknown_product, bad_quantity,
    future_date; else ok.
    """
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    deduped = earliest_copy(sales, "sale_id", "ingested_at")
    df = normalise_sales(deduped).join(known, "product_id", "left")
    cols = SALE_COLUMNS + (["discount_amount"] if keep_discount else [])
    return df.select(*cols, sale_status(as_of, F.col("_known").isNotNull()).alias("status"))


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Add ``sale_month`` (yyyy-MM), by which stored sales are divided."""
    return sales.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))


def stored_clean_sales(clean: DataFrame, as_of: dt.datetime, since: dt.datetime | None = None) -> DataFrame:
    """Sales dated in [since, as_of) of a stored clean table; only the folders of their months are read."""
    df = clean.filter((F.col("sale_month") <= f"{as_of:%Y-%m}") & (F.col("sale_date") < F.lit(as_of).cast("timestamp_ntz")))
    if since is not None:
        df = df.filter((F.col("sale_month") >= f"{since:%Y-%m}") & (F.col("sale_date") >= F.lit(since).cast("timestamp_ntz")))
    return df.drop("sale_month")


def clean_sales(sales: DataFrame, products: DataFrame, as_of: dt.datetime,
                keep_discount: bool = False, since: dt.datetime | None = None) -> DataFrame:
    """Validated sales with status ok, without the status column.

    With ``since`` only clean sales on or after it are kept.  The date window
    is applied after de-duplication: a sale id may be reused for a different
    sale, and the earliest copy decides, wherever its date lies.
    """
    df = validate_sales(sales, products, as_of, keep_discount).filter(F.col("status") == "ok").drop("status")
    if since is not None:
        df = df.filter(F.col("sale_date") >= F.lit(since).cast("timestamp_ntz"))
    return df


def _stripped(column: str) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def validate_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per product with a status.

    status is the first failing check of: duplicate_sku (every product
    sharing a trimmed sku fails), unknown_supplier, bad_cost; else ok.
    """
    sku_key = F.trim(F.col("sku"))
    sku_count = F.count(F.lit(1)).over(Window.partitionBy(sku_key))
    known = suppliers.select("supplier_id").distinct().withColumn("_known", F.lit(True))
    df = products.withColumn("_sku_count", sku_count).join(known, "supplier_id", "left")
    status = (F.when(F.col("_sku_count") > 1, F.lit("duplicate_sku"))
              .when(F.col("_known").isNull(), F.lit("unknown_supplier"))
              .when(F.col("unit_cost").isNull() | (F.col("unit_cost") < 0), F.lit("bad_cost"))
              .otherwise(F.lit("ok")))
    return df.select(
        "product_id", "sku", _stripped("name").alias("name"),
        _stripped("category").alias("category"), "supplier_id", "unit_cost",
        "selling_price", F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        status.alias("status"))
