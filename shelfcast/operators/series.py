"""Daily demand series and their preparation.

Raw sales are first reduced to one row per product and calendar day.  That
aggregate is partitioned on (product_id, ds), so a product holding a large
share of the sales is spread over its days instead of landing in one task;
later per-product windows run on the small daily table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import MONEY

# Intraday demand profile: relative weights of the 24 hours 0..23 of a day,
# which sum to 111.
HOURLY_PROFILE = (1, 1, 1, 1, 1, 1, 2, 3, 4, 6, 8, 9, 9, 8, 7, 8, 9, 10, 8, 6, 4, 2, 1, 1)

# Minimum history rows per forecasting method.
METHOD_MINIMUMS = (("basic", 100), ("horizon", 30), ("boosted", 60), ("sequence", 90),
                   ("decomposition", 60), ("anomalies", 30))


def by_product(keys=("product_id",), order: str = "ds") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def daily_series(sales: DataFrame, keys=("product_id",)) -> DataFrame:
    """Quantity, revenue, mean price and sale count per key and sale date.

    Dates without sales are absent.  The mean price is unweighted over the
    rows that have a price.
    """
    return (sales.groupBy(*keys, F.to_date("sale_date").alias("ds"))
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.avg(F.col("unit_price").cast("double")).alias("unit_price"),
                 F.count(F.lit(1)).alias("sale_count")))


def fill_gaps(daily: DataFrame, keys=("product_id",)) -> DataFrame:
    """Every date from each product's first to last sale; gaps get zero demand.

    A price that is 0 or null is then replaced by the product's mean price
    over all its rows, counting filled and null prices as 0.
    """
    span = daily.groupBy(*keys).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    calendar = span.select(*keys, F.explode(F.sequence("_first", "_last")).alias("ds"))
    joined = calendar.join(daily.select(*keys, "ds", "quantity", "unit_price"), [*keys, "ds"], "left")
    w = Window.partitionBy(*keys)
    filled = joined.select(
        *keys, "ds",
        F.coalesce(F.col("quantity"), F.lit(0).cast("long")).alias("quantity"),
        F.when(F.col("quantity").isNull(), F.lit(0.0)).otherwise(F.col("unit_price")).alias("unit_price"),
        F.col("quantity").isNull().alias("filled"))
    mean_price = F.avg(F.coalesce(F.col("unit_price"), F.lit(0.0))).over(w)
    return filled.withColumn(
        "unit_price",
        F.when(F.col("unit_price").isNull() | (F.col("unit_price") == 0), mean_price)
        .otherwise(F.col("unit_price")))


def period_end(ds: Column, freq: str) -> Column:
    """Label of the period holding a date: the date, the Sunday ending its
    Monday-Sunday week, or the month's last day."""
    if freq == "day":
        return ds
    if freq == "week":
        return F.date_add(ds, 6 - F.weekday(ds))
    if freq == "month":
        return F.last_day(ds)
    raise ValueError(f"unknown frequency {freq!r}")


def _period_step(freq: str) -> Column:
    return {"day": F.expr("INTERVAL 1 DAY"), "week": F.expr("INTERVAL 7 DAYS"),
            "month": F.expr("INTERVAL 1 MONTH")}[freq]


def resample(sales: DataFrame, freq: str, keys=("product_id",)) -> DataFrame:
    """Quantity and revenue per key and period, empty periods as zero.

    revenue is quantity times unit price, a row without a price adding 0.
    Periods run from the key's first to its last period with sales.
    """
    per = (sales.groupBy(*keys, period_end(F.to_date("sale_date"), freq).alias("period_end"))
           .agg(F.sum("quantity").alias("quantity"),
                F.sum(F.coalesce(F.col("quantity") * F.col("unit_price").cast("double"),
                                 F.lit(0.0))).alias("revenue")))
    span = per.groupBy(*keys).agg(F.min("period_end").alias("_first"),
                                  F.max("period_end").alias("_last"))
    if freq == "month":
        months = F.sequence(F.lit(0), F.months_between("_last", "_first").cast("int"))
        calendar = span.select(*keys, F.explode(
            F.transform(months, lambda m: F.last_day(F.add_months("_first", m)))).alias("period_end"))
    else:
        calendar = span.select(*keys, F.explode(
            F.sequence("_first", "_last", _period_step(freq))).alias("period_end"))
    return (calendar.join(per, [*keys, "period_end"], "left")
            .select(*keys, F.lit(freq).alias("freq"), "period_end",
                    F.coalesce("quantity", F.lit(0).cast("long")).alias("quantity"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def resample_all(sales: DataFrame, keys=("product_id",), freqs=("day", "week", "month")) -> DataFrame:
    out = None
    for f in freqs:
        part = resample(sales, f, keys)
        out = part if out is None else out.unionByName(part)
    return out


def to_hourly(daily: DataFrame, value_col: str = "quantity", date_col: str = "period_end",
              keys=("product_id",)) -> DataFrame:
    """Split each day over 24 hours with the fixed intraday profile."""
    total = float(sum(HOURLY_PROFILE))
    weights = F.array(*[F.lit(w / total) for w in HOURLY_PROFILE])
    # the hours are counted up once for each day; adding to a timestamp row by row takes longer than all the rest
    start = F.col(date_col).cast("timestamp_ntz")
    hours = F.sequence(start, F.timestamp_add("HOUR", F.lit(len(HOURLY_PROFILE) - 1), start), F.expr("INTERVAL 1 HOUR"))
    return (daily.select(*keys, value_col, F.posexplode(hours).alias("hour", "ts"))
            .select(*keys, "ts", (F.col(value_col) * F.get(weights, F.col("hour"))).alias(value_col)))


def scale(series: DataFrame, value_col: str = "quantity", keys=("product_id",)) -> DataFrame:
    """Per-series standard score (population sd) and min-max score.

    A zero sd or zero range divides by 1.
    """
    w = Window.partitionBy(*keys)
    x = F.col(value_col).cast("double")
    sd = F.stddev_pop(x).over(w)
    lo, hi = F.min(x).over(w), F.max(x).over(w)
    return series.select(
        "*",
        ((x - F.avg(x).over(w)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)).alias("standard_score"),
        ((x - lo) / F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)).alias("minmax_score"))


def sequence_windows(scaled: DataFrame, lookback: int = 30, value_col: str = "minmax_score",
                     keys=("product_id",)) -> DataFrame:
    """The previous ``lookback`` values (oldest first) paired with the next one."""
    w = by_product(keys)
    frame = w.rowsBetween(-lookback, -1)
    return (scaled.select(*keys, "ds", F.collect_list(value_col).over(frame).alias("window"),
                          F.col(value_col).alias("target"))
            .filter(F.size("window") == lookback))


def time_split(series: DataFrame, train_frac: float = 0.8, test_days: int | None = None,
               keys=("product_id",)) -> DataFrame:
    """Mark each row train or test by time: the first floor(frac*n) rows train,
    or the last ``test_days`` rows test."""
    rn = F.row_number().over(by_product(keys)) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = (n - F.lit(test_days)) if test_days is not None else F.floor(n * F.lit(train_frac))
    return series.select(*keys, "ds", F.when(rn < cut, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def expanding_folds(series: DataFrame, n_splits: int = 3, keys=("product_id",)) -> DataFrame:
    """Expanding-window folds: block b = n // (splits + 1); fold k tests rows
    [n - (splits + 1 - k) b, n - (splits - k) b) and trains on all rows before."""
    rn = F.row_number().over(by_product(keys)) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    indexed = series.select(*keys, "ds", rn.alias("i"), n.alias("n")).withColumn(
        "b", F.floor(F.col("n") / (n_splits + 1)))
    folds = indexed.filter(F.col("b") > 0).withColumn(
        "fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    test_start = F.col("n") - (F.lit(n_splits + 1) - F.col("fold")) * F.col("b")
    test_end = F.col("n") - (F.lit(n_splits) - F.col("fold")) * F.col("b")
    role = (F.when(F.col("i") < test_start, F.lit("train"))
            .when(F.col("i") < test_end, F.lit("test")))
    return (folds.select(*keys, F.col("fold").cast("int").alias("fold"), "ds", role.alias("role"), "i")
            .filter(F.col("role").isNotNull()))


def eligibility(products: DataFrame, counts: dict[str, DataFrame]) -> DataFrame:
    """Rows of history per product and method against each method's minimum.

    ``counts`` maps a method to a frame of (product_id, rows).
    """
    out = None
    for method, minimum in METHOD_MINIMUMS:
        c = counts[method]
        part = (products.select("product_id").join(c, "product_id", "left")
                .select("product_id", F.lit(method).alias("method"),
                        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
                        F.lit(minimum).cast("int").alias("minimum")))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("eligible", F.col("rows") >= F.col("minimum"))


def window_filter(sales: DataFrame, as_of: dt.datetime, days_back: int | None) -> DataFrame:
    """Sales in [as_of - days_back, as_of); filters the raw timestamp so the
    predicate reaches the Parquet scan."""
    upper = F.lit(as_of).cast("timestamp_ntz")
    cond = F.col("sale_date") < upper
    if days_back is not None:
        cond = cond & (F.col("sale_date") >= F.lit(as_of - dt.timedelta(days=days_back)).cast("timestamp_ntz"))
    return sales.filter(cond)
