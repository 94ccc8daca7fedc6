"""Features of long series: right across the borders of batches, and without moving or revisiting rows needlessly."""

import datetime as dt
import statistics

import pytest
from shelfcast.operators import series as ser


def _series(spark, sizes):
    return spark.createDataFrame([(p, dt.date(2024, 1, 1) + dt.timedelta(days=i), (i * 7 + p * 3) % 11)
                                  for p, n in enumerate(sizes) for i in range(n)], "product_id long, ds date, quantity long")


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _by_series(rows):
    found = {}
    for r in rows.orderBy("product_id", "ds").collect():
        found.setdefault(r["product_id"], []).append(r)
    return found


def _plan_above(df, word):
    """The steps of a plan that work on what the first step named ``word`` returns."""
    lines, above = df._jdf.queryExecution().sparkPlan().toString().splitlines(), []
    at = next(i for i, line in enumerate(lines) if word in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    inner = depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < inner:
            inner = depth(line)
            above.append(line.strip(" :+-"))
    return above


def test_hours_are_counted_up_once_a_day(spark):
    days = spark.createDataFrame([(1, dt.date(2024, 2, 29), 111)], "product_id long, period_end date, quantity long")
    hours = ser.to_hourly(days)
    rows = hours.orderBy("ts").collect()
    assert [r["ts"] for r in rows] == [dt.datetime(2024, 2, 29, h) for h in range(24)]
    assert [round(r["quantity"], 9) for r in rows] == list(ser.HOURLY_PROFILE)
    assert not any("timestampadd" in step.lower() for step in _plan_above(hours, "Generate"))
