"""Laws of the learned forecasters on small planted series built here."""

import datetime as dt
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfcast.operators import forecasting as fc
from shelfcast.operators import learners as lr


def planted(spark, n=420, products=3, seed=5):
    """Made-up daily demand with a strong weekly pattern and a slow trend."""
    rnd = np.random.default_rng(seed)
    start = dt.date(2023, 1, 2)
    rows = []
    for p in range(1, products + 1):
        for i in range(n):
            weekly = [30, 12, 10, 11, 14, 25, 40][i % 7]
            rows.append((p, start + dt.timedelta(days=i), int(round(weekly * p + 0.02 * i + rnd.normal(0, 1)))))
    return spark.createDataFrame(rows, "product_id long, ds date, quantity long")


def _mae(pred, actual):
    j = pred.join(actual, ["product_id", "forecast_date"])
    return j.select(F.avg(F.abs(F.col("predicted") - F.col("q")))).first()[0]


def test_additive_beats_moving_average_on_weekly_pattern(spark):
    s = planted(spark)
    cut = dt.date(2023, 1, 2) + dt.timedelta(days=390)
    train, test = s.filter(F.col("ds") < F.lit(cut)), s.filter(F.col("ds") >= F.lit(cut))
    actual = test.select("product_id", F.col("ds").alias("forecast_date"), F.col("quantity").alias("q"))
    add = lr.predict_additive(lr.fit_additive(train), 30)
    ma = fc.moving_average(train, 30, 30)
    assert add.count() == 90
    assert add.filter(~(F.col("lower_bound") <= F.col("predicted")) | ~(F.col("predicted") <= F.col("upper_bound"))).count() == 0
    assert _mae(add, actual) < _mae(ma, actual)


def test_sequence_forecast_is_non_negative_and_complete(spark):
    s = planted(spark)
    models = lr.fit_sequence(s)
    out = lr.predict_sequence(models, 30)
    assert out.count() == 90 and out.filter(F.col("predicted") < 0).count() == 0
    updated = lr.update_sequence(models, s.filter(F.col("ds") >= F.lit(dt.date(2024, 1, 1))), 7)
    assert updated.count() == 3
    frozen = models.select("product_id", "lo", "hi").join(updated.select("product_id", "lo", "hi"),
                                                          ["product_id", "lo", "hi"])
    assert frozen.count() == 3
