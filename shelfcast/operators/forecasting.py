"""Forecast post-processing: stored runs, blends, intervals and accuracy.

Stored forecasts come in runs (the calendar date of created_at).  A run may
be repeated, so every reader first keeps, per (product, date, model) and
run, the latest row.  Blends weight the models present and renormalise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Settings

Z95 = 1.959964


def weight_map(settings: Settings = DEFAULT) -> Column:
    return F.create_map(*[x for m, w in settings.model_weights for x in (F.lit(m), F.lit(float(w)))])


def dedup_runs(forecasts: DataFrame) -> DataFrame:
    """Latest row per (product, forecast_date, model) within each run."""
    run = F.to_date("created_at")
    w = Window.partitionBy("product_id", "forecast_date", "model_used", run).orderBy(
        F.col("created_at").desc(), F.col("forecast_id").desc())
    return (forecasts.withColumn("run_date", run)
            .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn"))


def latest_rows(forecasts: DataFrame) -> DataFrame:
    """Latest row per (product, forecast_date, model) over all runs."""
    w = Window.partitionBy("product_id", "forecast_date", "model_used").orderBy(
        F.col("created_at").desc(), F.col("forecast_id").desc())
    return forecasts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def forecast_window(forecasts: DataFrame, as_of: dt.datetime, days_ahead: int = 30) -> DataFrame:
    """Latest-run forecasts dated in [as_of, as_of + days_ahead]."""
    lo = F.lit(as_of).cast("timestamp_ntz")
    hi = F.lit(as_of + dt.timedelta(days=days_ahead)).cast("timestamp_ntz")
    return (latest_rows(forecasts)
            .filter((F.col("forecast_date") >= lo) & (F.col("forecast_date") <= hi))
            .select("product_id", "forecast_date", "model_used", "predicted_demand", "lower_bound",
                    "upper_bound", "created_at"))


def expire(forecasts: DataFrame, as_of: dt.datetime, days_old: int = 90):
    """(kept rows, removed count frame): rows created before as_of - days_old go."""
    cutoff = F.lit(as_of - dt.timedelta(days=days_old)).cast("timestamp_ntz")
    kept = forecasts.filter(F.col("created_at") >= cutoff)
    removed = forecasts.agg(F.count_if(F.col("created_at") < cutoff).alias("removed"))
    return kept, removed


def blend(runs: DataFrame, settings: Settings = DEFAULT, keys=("product_id", "run_date")) -> DataFrame:
    """Weighted ensemble per product, run and date.

    Bounds are the additive model's when it has both; otherwise the blend
    -/+ 1.96 x population sd of the blended path of that product and run.
    """
    w = F.element_at(weight_map(settings), F.col("model_used"))
    add = F.col("model_used") == "additive"
    per_date = (runs.filter(w.isNotNull())
                .groupBy(*keys, "forecast_date")
                .agg((F.sum(w * F.col("predicted_demand")) / F.sum(w)).alias("predicted_demand"),
                     F.max(F.when(add & F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull(),
                                  F.col("lower_bound"))).alias("_al"),
                     F.max(F.when(add & F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull(),
                                  F.col("upper_bound"))).alias("_au")))
    sd = F.stddev_pop("predicted_demand").over(Window.partitionBy(*keys))
    with_sd = per_date.withColumn("_sd", sd)
    return with_sd.select(
        *keys, "forecast_date", "predicted_demand",
        F.coalesce("_al", F.col("predicted_demand") - F.lit(1.96) * F.col("_sd")).alias("lower_bound"),
        F.coalesce("_au", F.col("predicted_demand") + F.lit(1.96) * F.col("_sd")).alias("upper_bound"))


def blend_with_variance(runs: DataFrame, prices: DataFrame | None, confidence: float = 0.95,
                        settings: Settings = DEFAULT, keys=("product_id", "run_date"),
                        date_col: str = "forecast_date") -> DataFrame:
    """Weights renormalised over present models; sd = sqrt(sum w sd_m^2) with
    sd_m = (upper - lower) / 3.92; bounds +- z sd around the raw blend;
    prediction and lower bound floored at 0; revenue = prediction x price."""
    from shelfcast.functions.stats import z_for_confidence
    z = z_for_confidence(confidence)
    w = F.element_at(weight_map(settings), F.col("model_used"))
    sd_m = (F.col("upper_bound") - F.col("lower_bound")) / F.lit(3.92)
    agg = (runs.filter(w.isNotNull()).groupBy(*keys, date_col)
           .agg(F.sum(w * F.col("predicted_demand")).alias("_wp"), F.sum(w).alias("_w"),
                F.sum(F.coalesce(w * sd_m * sd_m, F.lit(0.0))).alias("_wv")))
    raw = F.col("_wp") / F.col("_w")
    std = F.sqrt(F.col("_wv") / F.col("_w"))
    out = agg.select(*keys, date_col, raw.alias("_raw"), std.alias("std"))
    pred = F.greatest(F.col("_raw"), F.lit(0.0))
    if prices is not None:
        out = out.join(prices.select("product_id", F.col("selling_price").cast("double").alias("_price")),
                       "product_id", "left")
        revenue = pred * F.col("_price")
    else:
        revenue = F.lit(None).cast("double")
    return out.select(*keys, date_col, pred.alias("predicted_sales"), revenue.alias("predicted_revenue"),
                      F.greatest(F.col("_raw") - F.lit(z) * F.col("std"), F.lit(0.0)).alias("lower_bound"),
                      (F.col("_raw") + F.lit(z) * F.col("std")).alias("upper_bound"), "std")


def forecast_summary(blended: DataFrame, keys=("product_id", "run_date"), horizon: str = "daily") -> DataFrame:
    return blended.groupBy(*keys).agg(
        F.lit(horizon).alias("horizon"), F.sum("predicted_sales").alias("total_sales"),
        F.sum("predicted_revenue").alias("total_revenue"),
        (F.sum("predicted_sales") / F.count(F.lit(1))).alias("mean_sales"),
        F.count(F.lit(1)).alias("periods"))


def actuals(clean: DataFrame) -> DataFrame:
    """Clean-sale quantity per product and date, as a timestamp at midnight."""
    return (clean.groupBy("product_id", F.to_date("sale_date").alias("_d"))
            .agg(F.sum("quantity").alias("actual"))
            .select("product_id", F.col("_d").cast("timestamp_ntz").alias("forecast_date"), "actual"))


def with_actuals(runs: DataFrame, clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    past = runs.filter(F.col("forecast_date") < F.lit(as_of).cast("timestamp_ntz"))
    return (past.join(actuals(clean), ["product_id", "forecast_date"], "left")
            .withColumn("actual", F.coalesce(F.col("actual").cast("double"), F.lit(0.0)))
            .withColumn("e", F.col("predicted_demand") - F.col("actual")))


def error_metrics(df: DataFrame, keys, pred: str = "predicted_demand", actual: str = "actual",
                  order: str = "forecast_date") -> DataFrame:
    """n, MAE, RMSE, MAPE, bias and direction accuracy per group.

    Direction compares consecutive rows in ``order``: a pair matches when
    prediction and actual change with the same strict sign.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    dp = F.col(pred) - F.lag(pred).over(w)
    da = F.col(actual) - F.lag(actual).over(w)
    e = F.col(pred) - F.col(actual)
    staged = df.select(*keys, e.alias("_e"), F.col(actual).alias("_a"),
                       F.when(dp.isNotNull(), (F.signum(dp) == F.signum(da)) & (F.signum(dp) != 0)).alias("_dir"))
    agg = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        (F.avg(F.abs("_e") / (F.col("_a") + F.lit(1e-6))) * 100).alias("mape"),
        F.avg("_e").alias("bias"),
        F.avg(F.col("_dir").cast("double")).alias("_dirshare"))
    return agg.select(*keys, "n", "mae", "rmse", "mape", "bias",
                      F.when(F.col("n") >= 2, F.col("_dirshare") * 100).alias("direction_pct"))


def pooled_accuracy(errors: DataFrame, group_keys, product_key: str = "product_id") -> DataFrame:
    """Per-product rows plus all-product rows pooled over every error."""
    def metrics(df, keys):
        return df.groupBy(*keys).agg(
            F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
            (F.avg(F.abs("e") / (F.col("actual") + F.lit(1e-6))) * 100).alias("mape"),
            F.avg("e").alias("bias"), F.count(F.lit(1)).alias("forecast_count"))
    per = metrics(errors, [product_key, *group_keys])
    pooled = metrics(errors, list(group_keys)).withColumn(product_key, F.lit(None).cast("long"))
    return per.unionByName(pooled)


def moving_average(series: DataFrame, periods: int = 30, window: int = 30,
                   keys=("product_id",), date_col: str = "ds") -> DataFrame:
    """Flat forecast at the mean of the last ``window`` values; sd is their
    population sd."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    tail = series.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= window)
    stats = tail.groupBy(*keys).agg(
        F.avg(F.col("quantity").cast("double")).alias("predicted"),
        F.stddev_pop(F.col("quantity").cast("double")).alias("std"),
        F.max(date_col).alias("_last"))
    return stats.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"),
                        "_last", "predicted", "std").select(
        *keys, F.date_add("_last", F.col("step")).alias("forecast_date"),
        F.col("step").cast("int").alias("step"), "predicted", "std")


def backtest_moving_average(series: DataFrame, test_days: int = 30, window: int = 30,
                            keys=("product_id",)) -> DataFrame:
    """Hold out the last ``test_days`` rows and score the moving average."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    ranked = series.select(*keys, "ds", F.col("quantity").cast("double").alias("q"),
                           F.row_number().over(w).alias("_back"), n.alias("_n")).filter(F.col("_n") > test_days)
    train_tail = ranked.filter((F.col("_back") > test_days) & (F.col("_back") <= test_days + window))
    fc = train_tail.groupBy(*keys).agg(F.avg("q").alias("forecast"))
    test = ranked.filter(F.col("_back") <= test_days).join(fc, list(keys))
    m = error_metrics(test, list(keys), pred="forecast", actual="q", order="ds")
    return m.join(fc, list(keys)).select(*keys, "forecast", "mae", "rmse", "mape", "bias", "direction_pct")


def volatility(series: DataFrame, keys=("product_id",)) -> DataFrame:
    """Population sd of day-over-day relative changes; null under 2 rows."""
    w = Window.partitionBy(*keys).orderBy("ds")
    prev = F.lag(F.col("quantity").cast("double")).over(w)
    rel = (F.col("quantity") - prev) / (prev + F.lit(1e-6))
    return (series.select(*keys, rel.alias("_r"))
            .groupBy(*keys).agg(F.stddev_pop("_r").alias("volatility"), F.count("_r").alias("_k"))
            .select(*keys, F.when(F.col("_k") >= 1, F.col("volatility")).alias("volatility")))


def volatility_intervals(forecast: DataFrame, vol: DataFrame, z: float = Z95, keys=("product_id",)) -> DataFrame:
    """Bounds p -/+ z v p sqrt(step); lower floored at 0."""
    width = F.lit(z) * F.col("volatility") * F.col("predicted_demand") * F.sqrt(F.col("step").cast("double"))
    return (forecast.join(vol, list(keys))
            .select(*keys, "forecast_date", "step", "predicted_demand", "volatility",
                    F.greatest(F.col("predicted_demand") - width, F.lit(0.0)).alias("lower_bound"),
                    (F.col("predicted_demand") + width).alias("upper_bound")))


def residual_intervals(runs: DataFrame, clean: DataFrame, as_of: dt.datetime, z: float = Z95) -> DataFrame:
    """Intervals on the latest run's future rows from the population sd of
    each product and model's past forecast errors."""
    past = with_actuals(runs, clean, as_of)
    sd = past.groupBy("product_id", "model_used").agg(F.stddev_pop(F.col("actual") - F.col("predicted_demand"))
                                                      .alias("residual_sd"))
    latest = runs.withColumn("_last", F.max("run_date").over(Window.partitionBy("product_id", "model_used")))
    future = latest.filter((F.col("run_date") == F.col("_last"))
                           & (F.col("forecast_date") >= F.lit(as_of).cast("timestamp_ntz")))
    out = future.join(sd, ["product_id", "model_used"])
    return out.select("product_id", "model_used", "forecast_date", "predicted_demand", "residual_sd",
                      F.greatest(F.col("predicted_demand") - F.lit(z) * F.col("residual_sd"), F.lit(0.0)).alias("lower_bound"),
                      (F.col("predicted_demand") + F.lit(z) * F.col("residual_sd")).alias("upper_bound"))


def summarize_paths(paths: DataFrame, prices: DataFrame, keys=("product_id", "forecast_date")) -> DataFrame:
    """Mean, revenue, exact 2.5 / 97.5 percentiles and population sd per date
    over a table of sample paths (keys..., path, value)."""
    agg = paths.groupBy(*keys).agg(
        F.avg("value").alias("mean"), F.percentile("value", 0.025).alias("p2_5"),
        F.percentile("value", 0.975).alias("p97_5"), F.stddev_pop("value").alias("std"),
        F.count(F.lit(1)).alias("paths"))
    return (agg.join(prices.select("product_id", F.col("selling_price").cast("double").alias("_price")),
                     "product_id", "left")
            .select(*keys, "mean", (F.col("mean") * F.col("_price")).alias("revenue"), "p2_5", "p97_5",
                    "std", "paths"))


def bootstrap_paths(forecast: DataFrame, errors: DataFrame, n_paths: int = 200) -> DataFrame:
    """Sample paths: each forecast value plus a resampled past error of the
    same product (chosen by a hash of product, date and path, so reruns give
    the same paths), floored at 0.

    A product's error list is bounded by its stored forecast rows, so the
    arrays stay small however many sales there are.
    """
    pool = errors.groupBy("product_id").agg(F.collect_list("e").alias("_errs"))
    base = forecast.join(pool, "product_id")
    paths = base.select("product_id", "forecast_date", "predicted_demand", "_errs",
                        F.explode(F.sequence(F.lit(0), F.lit(n_paths - 1))).alias("path"))
    idx = F.pmod(F.xxhash64("product_id", "forecast_date", "path"), F.size("_errs")) + 1
    return paths.select("product_id", "forecast_date", "path",
                        F.greatest(F.col("predicted_demand") - F.element_at("_errs", idx.cast("int")),
                                   F.lit(0.0)).alias("value"))
