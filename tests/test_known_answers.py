"""Known answers computed by hand from the formulas.

All inputs are small series and items made up for these tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.config import Settings
from shelfcast.operators import replenishment as rep


def weekly_series(spark):
    """731 daily values from 2023-01-01: 10, or 15 on every seventh day."""
    start = dt.date(2023, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), 15 if i % 7 == 0 else 10) for i in range(731)]
    return spark.createDataFrame(rows, "product_id long, ds date, quantity long")


def test_order_quantity_and_urgency(spark):
    df = spark.range(1)
    q10 = rep.order_quantity(F.lit(150), F.lit(100), F.lit(200), F.lit(10))
    q100 = rep.order_quantity(F.lit(150), F.lit(100), F.lit(200), F.lit(100))
    u = rep.urgency(F.lit(20), F.lit(50), F.lit(10.0), F.lit(7))
    r = df.select(q10.alias("a"), q100.alias("b"), u.alias("u")).first()
    assert (r["a"], r["b"]) == (50, 100)
    assert r["u"] == 66.86
