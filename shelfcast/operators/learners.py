"""Learned forecasters.

Per-series models are fitted with NumPy inside a grouped map (one group =
one product's daily history, bounded by calendar days) and come back as a
model table: one row per series holding coefficients and scaling state.
Forecasting is then a Spark projection over that table: the future design
rows are built with array expressions and multiplied by the coefficients,
and recursive models feed their predictions back with ``aggregate``.

* additive: piecewise-linear trend with change points plus weekly and
  yearly Fourier terms, fitted by ridge least squares (a penalised form of
  Taylor and Letham's 2018 model);
* sequence: linear autoregression on a min-max scaled look-back window,
  ridge-fitted, with the scaler frozen from the training rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "1970-01-01"
MODEL_SCHEMA_ADDITIVE = ("product_id long, n long, first_day int, span double, last_ds date, "
                         "changepoints array<double>, coef array<double>, resid_sd double, "
                         "cycles array<struct<period:double,order:int>>")
WEEK_AND_YEAR = ((7.0, 3), (365.25, 10))
"""Length in days of each seasonal cycle, and the number of its sine and cosine pairs."""
MODEL_SCHEMA_SEQUENCE = ("product_id long, n long, lookback int, lo double, hi double, last_ds date, "
                         "coef array<double>, last_window array<double>, tail_sd double")


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows spread by product (or ``keys``) over all cores, however small they are.

    A product's rows are few bytes but long to fit, so Spark would put all products
    in few tasks by their size. It also leaves out a repartition into as many parts as there
    already are; one part more keeps it.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return rows.repartition(parts + 1, *(keys or ["product_id"]))


def _day_number(ds: Column) -> Column:
    return F.datediff(ds, F.lit(EPOCH))


def fit_additive(series: DataFrame, min_rows: int = 30, n_changepoints: int = 25,
                 changepoint_range: float = 0.8, cycles: tuple[tuple[float, int], ...] = WEEK_AND_YEAR,
                 changepoint_penalty: float = 10.0, seasonal_penalty: float = 0.1) -> DataFrame:
    """One model row per series with at least ``min_rows`` rows."""

    def fit(pdf):
        import numpy as np
        import pandas as pd
        pdf = pdf.sort_values("day")
        day = pdf["day"].to_numpy(dtype="float64")
        y = pdf["quantity"].to_numpy(dtype="float64")
        n = len(y)
        first, span = day[0], max(day[-1] - day[0], 1.0)
        t = (day - first) / span
        k = min(n_changepoints, max(n - 2, 0))
        cps = np.quantile(t[: max(int(np.floor(n * changepoint_range)), 1)], np.linspace(0, 1, k + 2)[1:-1]) \
            if k > 0 else np.array([])
        cols = [np.ones(n), t] + [np.maximum(t - c, 0.0) for c in cps]
        for period, order in cycles:
            for j in range(1, order + 1):
                cols += [np.sin(2 * math.pi * j * day / period), np.cos(2 * math.pi * j * day / period)]
        X = np.column_stack(cols)
        pen = np.array([0.0, 0.0] + [changepoint_penalty] * len(cps) + [seasonal_penalty] * (2 * sum(order for _, order in cycles)))
        scale = max(float(np.std(y)), 1e-9)
        beta = np.linalg.solve(X.T @ X + np.diag(pen) * n / 100.0, X.T @ (y / scale)) * scale
        resid = y - X @ beta
        return pd.DataFrame([{
            "product_id": int(pdf["product_id"].iloc[0]), "n": n, "first_day": int(first), "span": float(span),
            "last_ds": pdf["ds"].iloc[-1], "changepoints": [float(c) for c in cps],
            "coef": [float(b) for b in beta], "resid_sd": float(np.std(resid)),
            "cycles": [{"period": float(period), "order": order} for period, order in cycles]}])

    counted = series.select("product_id", "ds", "quantity", _day_number(F.col("ds")).alias("day")).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
    return (dealt(counted.filter(F.col("_n") >= min_rows).drop("_n"))
            .groupBy("product_id").applyInPandas(fit, MODEL_SCHEMA_ADDITIVE))


def additive_design(day: Column, models_prefix: str = "") -> Column:
    """Design vector of a future day for an additive model row."""
    t = (day.cast("double") - F.col("first_day")) / F.col("span")
    trend = F.array(F.lit(1.0), t)
    hinge = F.transform("changepoints", lambda c: F.greatest(t - c, F.lit(0.0)))

    def fourier(cycle: Column) -> Column:
        angle = lambda j: F.lit(2 * math.pi) * j * day / cycle["period"]
        return F.flatten(F.transform(F.sequence(F.lit(1), cycle["order"]), lambda j: F.array(F.sin(angle(j)), F.cos(angle(j)))))

    return F.concat(trend, hinge, F.flatten(F.transform("cycles", fourier)))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict_additive(models: DataFrame, periods: int = 30, z: float = 1.959964) -> DataFrame:
    """Forecast rows for steps 1..periods after each model's last date."""
    steps = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
    ds = F.date_add("last_ds", F.col("step"))
    pred = dot(additive_design(_day_number(ds)), F.col("coef"))
    width = F.lit(z) * F.col("resid_sd")
    return steps.select("product_id", ds.alias("forecast_date"), F.col("step").cast("int").alias("step"),
                        pred.alias("predicted"), (pred - width).alias("lower_bound"),
                        (pred + width).alias("upper_bound"), (F.lit(2.0) * width / F.lit(3.92)).alias("std"),
                        F.lit("additive").alias("model"))


def fit_sequence(series: DataFrame, lookback: int = 30, min_windows: int = 100, penalty: float = 1.0,
                 tail: int = 30) -> DataFrame:
    """Linear autoregression on min-max scaled values, one model per series.

    The scaler (min, max) is taken from the training rows and stored with
    the model; ``last_window`` holds the scaled values the forecast starts
    from.
    """
    L = lookback

    def fit(pdf):
        import numpy as np
        import pandas as pd
        pdf = pdf.sort_values("ds")
        x = pdf["quantity"].to_numpy(dtype="float64")
        n = len(x)
        lo, hi = float(x.min()), float(x.max())
        rng = hi - lo if hi > lo else 1.0
        s = (x - lo) / rng
        windows = np.lib.stride_tricks.sliding_window_view(s[:-1], L)
        target = s[L:]
        X = np.column_stack([np.ones(len(target)), windows])
        pen = np.full(L + 1, penalty)
        pen[0] = 0.0
        beta = np.linalg.solve(X.T @ X + np.diag(pen), X.T @ target)
        return pd.DataFrame([{
            "product_id": int(pdf["product_id"].iloc[0]), "n": n, "lookback": L, "lo": lo, "hi": hi,
            "last_ds": pdf["ds"].iloc[-1], "coef": [float(b) for b in beta],
            "last_window": [float(v) for v in s[-L:]],
            "tail_sd": float(np.std(x[-tail:], ddof=1)) if min(n, tail) > 1 else 0.0}])

    counted = series.select("product_id", "ds", "quantity").withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
    return (dealt(counted.filter(F.col("_n") - L >= min_windows).drop("_n"))
            .groupBy("product_id").applyInPandas(fit, MODEL_SCHEMA_SEQUENCE))


def predict_sequence(models: DataFrame, periods: int = 30, sd_factor: float = 1.5) -> DataFrame:
    """Recursive forecast: each scaled prediction is appended to the window
    and the oldest value dropped; outputs are unscaled and floored at 0
    (the fed-back values are not floored)."""
    init = F.struct(F.col("last_window").alias("w"), F.array().cast("array<double>").alias("out"))

    def step(acc, _):
        nxt = F.element_at(F.col("coef"), 1) + dot(F.slice(F.col("coef"), 2, F.size("coef") - 1), acc["w"])
        return F.struct(F.concat(F.slice(acc["w"], 2, F.size(acc["w"]) - 1), F.array(nxt)).alias("w"),
                        F.concat(acc["out"], F.array(nxt)).alias("out"))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(periods)), init, step)["out"]
    rng = F.when(F.col("hi") > F.col("lo"), F.col("hi") - F.col("lo")).otherwise(F.lit(1.0))
    exploded = models.select("product_id", "last_ds", "lo", "tail_sd", rng.alias("_rng"),
                             F.posexplode(path).alias("_pos", "_scaled"))
    return exploded.select("product_id", F.date_add("last_ds", F.col("_pos") + 1).alias("forecast_date"),
                           (F.col("_pos") + 1).cast("int").alias("step"),
                           F.greatest(F.col("_scaled") * F.col("_rng") + F.col("lo"), F.lit(0.0)).alias("predicted"),
                           (F.lit(sd_factor) * F.col("tail_sd")).alias("std"), F.lit("sequence").alias("model"))


def continued(models: DataFrame, series: DataFrame) -> DataFrame:
    """Stored sequence models, set to go on from the newest values of ``series``.

    Coefficients and scaler stay as fitted; the newest values are scaled with
    the stored minimum and maximum, so they may leave the range 0 to 1.
    Models without a full look-back window in ``series`` are left out.
    """
    newest = Window.partitionBy("product_id").orderBy(F.col("ds").desc())
    stored = models.drop("last_ds", "last_window")
    scaled = (F.col("quantity") - F.col("lo")) / F.when(F.col("hi") > F.col("lo"), F.col("hi") - F.col("lo")).otherwise(1.0)
    recent = (series.select("product_id", "ds", "quantity").join(stored.select("product_id", "lookback", "lo", "hi"), "product_id")
              .withColumn("_back", F.row_number().over(newest)).filter(F.col("_back") <= F.col("lookback"))
              .groupBy("product_id").agg(F.max("ds").alias("last_ds"),
                                         F.array_sort(F.collect_list(F.struct("ds", scaled.alias("x")))).alias("_w")))
    return (stored.join(recent, "product_id").filter(F.size("_w") == F.col("lookback"))
            .withColumn("last_window", F.transform("_w", lambda v: v["x"])).drop("_w"))


def update_sequence(models: DataFrame, series: DataFrame, new_days: int = 7, penalty: float = 1.0) -> DataFrame:
    """Refit each stored sequence model on its newest ``new_days`` windows.

    The scaler stays frozen: new values are scaled with the stored min and
    max.  The update solves the ridge problem anchored at the stored
    coefficients (penalised distance to them), so a few new windows adjust
    the model rather than replace it.
    """
    schema = MODEL_SCHEMA_SEQUENCE

    def refit(key, mdf, sdf):
        import numpy as np
        import pandas as pd
        if mdf.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])
        m = mdf.iloc[0]
        L = int(m["lookback"])
        sdf = sdf.sort_values("ds")
        x = sdf["quantity"].to_numpy(dtype="float64")
        lo, hi = float(m["lo"]), float(m["hi"])
        rng = hi - lo if hi > lo else 1.0
        s = (x - lo) / rng
        beta0 = np.asarray(m["coef"], dtype="float64")
        if len(s) <= L:
            beta, last = beta0, np.asarray(m["last_window"], dtype="float64")
        else:
            windows = np.lib.stride_tricks.sliding_window_view(s[:-1], L)[-new_days:]
            target = s[L:][-new_days:]
            X = np.column_stack([np.ones(len(target)), windows])
            lam = np.full(L + 1, penalty)
            beta = np.linalg.solve(X.T @ X + np.diag(lam), X.T @ target + lam * beta0)
            last = s[-L:]
        return pd.DataFrame([{
            "product_id": int(m["product_id"]), "n": int(m["n"]), "lookback": L,
            "lo": lo, "hi": hi, "last_ds": sdf["ds"].iloc[-1] if len(sdf) else m["last_ds"],
            "coef": [float(b) for b in beta], "last_window": [float(v) for v in last],
            "tail_sd": float(np.std(x[-30:], ddof=1)) if len(x) > 1 else float(m["tail_sd"])}])

    recent = series.select("product_id", "ds", "quantity")
    return (dealt(models).groupBy("product_id").cogroup(dealt(recent).groupBy("product_id"))
            .applyInPandas(refit, schema))
