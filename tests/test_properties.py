"""Properties checked against brute-force versions.

Random items and series here are made up for the tests; the rest reads the test tables.
"""

import datetime as dt
import math
import random

import numpy as np

from helpers import duck
from shelfcast.plans import inventory


def greedy(items, budget):
    spent, out = 0.0, {}
    for pid, margin, cost in sorted(items, key=lambda r: (-r[1], r[0])):
        ok = spent + cost <= budget
        if ok:
            spent += cost
        out[pid] = (ok, spent)
    return out


def test_abc_classes_match_pandas(spark, sf001):
    got = {r["product_id"]: r["abc_class"] for r in inventory.abc_classification(spark, sf001).collect()}
    stats = inventory.demand_statistics(spark, sf001).toPandas()
    stats["revenue"] = stats["revenue"].astype(float)
    stats = stats.sort_values(["revenue", "product_id"], ascending=[False, True])
    total = stats["revenue"].sum()
    before = (stats["revenue"].cumsum() - stats["revenue"]) / total * 100
    expected = np.where(before < 80, "A", np.where(before < 95, "B", "C"))
    assert dict(zip(stats["product_id"], expected)) == got


def classical_multiplicative(x, p):
    """Plain NumPy classical decomposition (for comparison)."""
    n = len(x)
    h = p // 2
    t = np.full(n, np.nan)
    if p % 2:
        for i in range(h, n - h):
            t[i] = x[i - h:i + h + 1].mean()
    else:
        w = np.r_[0.5, np.ones(p - 1), 0.5] / p
        for i in range(h, n - h):
            t[i] = (x[i - h:i + h + 1] * w).sum()
    front, back = h, n - 1 - h
    idx = np.arange(front, front + p)
    k, c = np.polyfit(idx, t[idx], 1)
    t[:front] = k * np.arange(front) + c
    idx = np.arange(max(front, back - p), back)  # the last defined value is left out
    k, c = np.polyfit(idx, t[idx], 1)
    t[back + 1:] = k * np.arange(back + 1, n) + c
    ratio = x / t
    s = np.array([ratio[i::p].mean() for i in range(p)])
    s = s / s.mean()
    seas = s[np.arange(n) % p]
    return t, seas, x / (t * seas)


def test_event_ttest_matches_rows(spark, sf001):
    from shelfcast.plans import seasonal
    got = {(r["event_id"], r["product_id"]): r for r in seasonal.event_impact_run(spark, sf001).collect()}
    sql = """
    WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at) r
                              FROM sales_records) WHERE r = 1 AND quantity > 0
               AND sale_date < TIMESTAMP '2025-01-01' AND product_id IN (SELECT product_id FROM products)),
         p AS (SELECT DISTINCT event_id, event_date, unnest(affected_products) AS product_id
               FROM calendar_events WHERE affected_products IS NOT NULL)
    SELECT p.event_id, p.product_id,
      SUM(quantity) FILTER (WHERE CAST(sale_date AS DATE) BETWEEN event_date - 14 AND event_date + 14) AS a,
      SUM(quantity) FILTER (WHERE CAST(sale_date AS DATE) BETWEEN event_date - 42 AND event_date - 14) AS b
    FROM p JOIN c USING (product_id) GROUP BY 1, 2 HAVING a IS NOT NULL AND b IS NOT NULL
    """
    exp = duck(sf001, sql)
    assert len(exp) == len(got)
    for r in exp.to_dict("records"):
        g = got[(r["event_id"], r["product_id"])]
        assert g["actual_sales"] == r["a"] and g["baseline_sales"] == r["b"]
