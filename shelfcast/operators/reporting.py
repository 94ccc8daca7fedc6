"""Reporting tables: sales aggregates, sales trends and supplier scorecards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.tables import MONEY


def sales_aggregates(clean: DataFrame, levels=("day", "week", "month")) -> DataFrame:
    """Totals, averages, channel breakdown and promotion figures per product
    and day, Monday-Sunday week or month.

    Sales are first reduced to (product, date, channel), which removes the
    bulk of the rows before any period is formed; every measure is a sum or
    count, so coarser levels are rolled up from that daily table.
    """
    channel = F.coalesce(F.col("sales_channel"), F.lit("unknown"))
    promo = F.col("promotion_active") == F.lit(True)
    daily = (clean.groupBy("product_id", F.to_date("sale_date").alias("ds"), channel.alias("channel"))
             .agg(F.sum("quantity").alias("q"), F.sum("revenue").alias("rev"),
                  F.count(F.lit(1)).alias("n"), F.sum(F.col("unit_price").cast("double")).alias("ps"),
                  F.count("unit_price").alias("pn"), F.count_if(promo).alias("pc"),
                  F.sum(F.when(promo, F.col("revenue")).otherwise(F.lit(0))).alias("pr")))
    periods = []
    for level in levels:
        if level == "day":
            periods.append(F.struct(F.lit("day").alias("level"), F.col("ds").alias("start"), F.col("ds").alias("end")))
        elif level == "week":
            start = F.date_sub(F.col("ds"), F.weekday("ds"))
            periods.append(F.struct(F.lit("week").alias("level"), start.alias("start"),
                                    F.date_add(start, 6).alias("end")))
        elif level == "month":
            periods.append(F.struct(F.lit("month").alias("level"), F.trunc("ds", "month").alias("start"),
                                    F.last_day("ds").alias("end")))
    exploded = daily.select("*", F.explode(F.array(*periods)).alias("p"))
    keys = ["product_id", F.col("p.level").alias("level"), F.col("p.start").alias("period_start"),
            F.col("p.end").alias("period_end")]
    per_channel = exploded.groupBy(*keys, "channel").agg(
        *[F.sum(c).alias(c) for c in ("q", "rev", "n", "ps", "pn", "pc", "pr")])
    out = per_channel.groupBy("product_id", "level", "period_start", "period_end").agg(
        F.sum("q").alias("total_quantity"), F.sum("rev").cast(MONEY).alias("total_revenue"),
        F.sum("n").alias("transactions"), F.sum("ps").alias("_ps"), F.sum("pn").alias("_pn"),
        F.map_from_entries(F.collect_list(F.struct("channel", "q"))).alias("channel_breakdown"),
        F.sum("pc").alias("promotion_count"), F.sum("pr").cast(MONEY).alias("promotion_revenue"))
    days = (F.datediff("period_end", "period_start") + 1).cast("int")
    return out.select(
        "product_id", "level", "period_start", "period_end", "total_quantity", "total_revenue",
        "transactions", (F.col("total_quantity") / F.col("transactions")).alias("avg_quantity"),
        F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")).alias("avg_unit_price"),
        "channel_breakdown", "promotion_count", "promotion_revenue", days.alias("days_in_period"),
        (F.col("total_revenue").cast("double") / days).alias("revenue_per_day"))


def sales_trends(clean: DataFrame, as_of: dt.datetime, days: int = 90,
                 r2_threshold: float = 0.1) -> DataFrame:
    """Recent revenue trend per product and for all products together.

    Daily revenue over the ``days`` dates before as_of, zero on dates without
    sales.  Every statistic is a sum over the dates (growth, moving means,
    sample sd, least-squares slope and R2 on the day index, weekday means),
    so only dates with sales need to be stored; zeros contribute nothing.
    The all-products row (product_id null) is the same computation over the
    per-date totals of all products.
    """
    end = as_of.date()
    start = end - dt.timedelta(days=days)
    n = float(days)
    daily = (clean.filter((F.col("sale_date") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
                          & (F.col("sale_date") < F.lit(as_of).cast("timestamp_ntz")))
             .groupBy("product_id", F.to_date("sale_date").alias("ds"))
             .agg(F.sum(F.col("revenue").cast("double")).alias("r")))
    t = F.datediff("ds", F.lit(start))           # 0 .. days-1
    age = F.lit(days - 1) - t                     # 0 for the last date
    wd = F.weekday("ds")
    overall = daily.groupBy("ds").agg(F.sum("r").alias("r")).select(
        F.lit(None).cast("long").alias("product_id"), "ds", "r")
    rolled = daily.unionByName(overall)
    weekday_counts = {}
    for i in range(days):
        d = start + dt.timedelta(days=i)
        weekday_counts[d.weekday()] = weekday_counts.get(d.weekday(), 0) + 1
    per_wd = (rolled.groupBy("product_id", wd.alias("wd")).agg(F.sum("r").alias("wr"))
              .withColumn("wmean", F.col("wr") / F.element_at(
                  F.create_map(*[x for k, v in sorted(weekday_counts.items()) for x in (F.lit(k), F.lit(float(v)))]),
                  F.col("wd")))
              .groupBy(F.col("product_id").alias("_pid")).agg(F.max("wmean").alias("_wmax")))
    sums = rolled.groupBy("product_id").agg(
        F.sum("r").alias("s"), F.sum(F.col("r") * F.col("r")).alias("ss"),
        F.sum(F.col("r") * t).alias("st"),
        F.sum(F.when(age < 7, F.col("r")).otherwise(0.0)).alias("s7"),
        F.sum(F.when(age < 30, F.col("r")).otherwise(0.0)).alias("s30"),
        F.sum(F.when((age >= 30) & (age < 60), F.col("r")).otherwise(0.0)).alias("s30p"))
    # the all-products row carries a null product_id; clean sales never have
    # a null product, so the marker is unambiguous.
    df = sums.join(per_wd, F.col("product_id").eqNullSafe(F.col("_pid"))).drop("_pid")
    st_, stt = sum(range(days)), sum(i * i for i in range(days))
    sxx = n * stt - st_ * st_
    sxy = F.lit(n) * F.col("st") - F.lit(float(st_)) * F.col("s")
    syy = F.lit(n) * F.col("ss") - F.col("s") * F.col("s")
    slope = sxy / F.lit(float(sxx))
    r2 = F.when(syy <= 1e-12 * F.greatest(F.lit(1.0), F.col("ss")), F.lit(0.0)).otherwise(
        sxy * sxy / (F.lit(float(sxx)) * syy))
    mean90 = F.col("s") / n
    sd = F.sqrt(F.greatest((F.col("ss") - F.col("s") * F.col("s") / n) / (n - 1), F.lit(0.0)))
    direction = (F.when((slope > 0) & (r2 >= r2_threshold), F.lit("up"))
                 .when((slope < 0) & (r2 >= r2_threshold), F.lit("down")).otherwise(F.lit("flat")))
    return df.select(
        "product_id",
        F.when(F.col("s30p") != 0, (F.col("s30") - F.col("s30p")) / F.col("s30p") * 100).alias("growth_pct"),
        (F.col("s7") / 7.0).alias("mean_7"), (F.col("s30") / 30.0).alias("mean_30"),
        mean90.alias("mean_90"), sd.alias("sd_90"),
        F.when(mean90 != 0, sd / mean90).alias("cv_90"),
        slope.alias("slope"), r2.alias("r2"), direction.alias("direction"), r2.alias("strength"),
        F.when(mean90 != 0, F.col("_wmax") / mean90).alias("seasonality_index"))


def supplier_scorecard(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Mean actual lead time, on-time share and last order date per supplier."""
    received = (F.col("status") == "received") & F.col("actual_delivery_date").isNotNull()
    lead_days = (F.unix_micros(F.col("actual_delivery_date").cast("timestamp"))
                 - F.unix_micros(F.col("order_date").cast("timestamp"))) / F.lit(86_400_000_000.0)
    on_time = (F.col("actual_delivery_date") <= F.col("expected_delivery_date")).cast("double")
    agg = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(received).alias("received"),
        F.avg(F.when(received, lead_days)).alias("avg_lead_time_days"),
        (F.avg(F.when(received, on_time)) * 100).alias("on_time_pct"),
        F.max("order_date").alias("last_order_date"))
    return (agg.join(suppliers.select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id", "left")
            .select("supplier_id", "supplier_name", "orders", "received", "avg_lead_time_days",
                    "on_time_pct", "last_order_date"))
