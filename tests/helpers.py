import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["suppliers", "products", "inventory_levels", "optimization_parameters", "sales_records",
          "purchase_orders", "purchase_order_items", "order_receipts", "supplier_acks", "forecast_results",
          "calendar_events", "forecast_scenarios"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-6):
    """Compare a Spark result with a pandas frame, matching rows by key."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = {tuple(_norm(r[k]) for k in keys): r for r in got.to_dict("records")}
    assert len(g) == len(got), "duplicate keys in result"
    for row in expected.to_dict("records"):
        key = tuple(_norm(row[k]) for k in keys)
        assert key in g, f"missing key {key}"
        other = g[key]
        for c in cols:
            a, b = _norm(other[c]), _norm(row[c])
            if a is None or b is None:
                assert a is None and b is None, (key, c, a, b)
            elif isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (key, c, a, b)
            else:
                assert str(a) == str(b) or a == b, (key, c, a, b)
