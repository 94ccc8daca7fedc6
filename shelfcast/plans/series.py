"""Series preparation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Settings
from shelfcast.operators import series as ser
from shelfcast.operators.series import HOURLY_PROFILE
from shelfcast.plans import common
from shelfcast.plans.loading import VALIDATED_SALES_CTES


def daily_demand_series(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Quantity, revenue, mean price and sale count per product and day."""
    return common.daily(common.tables(spark, data_dir), settings)


def gap_filled_series(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily series with every calendar day and repaired prices."""
    return common.gap_filled(common.tables(spark, data_dir), settings)


def resampled_sales(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Quantity and revenue per product by day, week and month."""
    return ser.resample_all(common.clean(common.tables(spark, data_dir), settings))


def hourly_demand(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily demand spread over 24 hours with the intraday profile."""
    days = ser.resample(common.clean(common.tables(spark, data_dir), settings), "day")
    return ser.to_hourly(days, "quantity", "period_end")


def scaled_series(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Standard and min-max scores of each product's gap-filled demand."""
    filled = common.gap_filled(common.tables(spark, data_dir), settings)
    return ser.scale(filled.select("product_id", "ds", "quantity"))


def sequence_windows(spark: SparkSession, data_dir: str, lookback: int = 30,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Look-back windows of min-max scaled demand paired with the next value."""
    scaled = scaled_series(spark, data_dir, settings)
    return ser.sequence_windows(scaled, lookback)


def train_test_split(spark: SparkSession, data_dir: str, train_frac: float = 0.8,
                     test_days: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Train or test mark per series row, by time."""
    return ser.time_split(common.gap_filled(common.tables(spark, data_dir), settings), train_frac, test_days)


def expanding_folds(spark: SparkSession, data_dir: str, n_splits: int = 3,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Expanding-window validation folds per product."""
    folds = ser.expanding_folds(common.gap_filled(common.tables(spark, data_dir), settings), n_splits)
    return folds.drop("i")


def forecast_eligibility(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """History rows per product and method against each method's minimum."""
    t = common.tables(spark, data_dir)
    clean = common.clean(t, settings)
    daily = ser.daily_series(clean)
    filled = ser.fill_gaps(daily)
    basic = (ser.window_filter(clean, settings.as_of, settings.days_back)
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("rows")))
    horizon = ser.resample(clean, "day").groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    gap_rows = filled.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    day_rows = daily.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    counts = {"basic": basic, "horizon": horizon, "boosted": gap_rows, "sequence": gap_rows,
              "decomposition": day_rows, "anomalies": day_rows}
    return ser.eligibility(t.products, counts)


# Check SQL (DuckDB) for the daily demand series.
DAILY_DEMAND_SERIES_SQL = VALIDATED_SALES_CTES + """
SELECT product_id, CAST(sale_date AS DATE) AS ds, SUM(quantity) AS quantity,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue, AVG(CAST(unit_price AS DOUBLE)) AS unit_price,
       COUNT(*) AS sale_count
FROM clean GROUP BY 1, 2
"""

GAP_FILLED_CTES = VALIDATED_SALES_CTES + """
, daily AS (
    SELECT product_id, CAST(sale_date AS DATE) AS ds, SUM(quantity) AS q, AVG(CAST(unit_price AS DOUBLE)) AS price
    FROM clean GROUP BY 1, 2
), span AS (
    SELECT product_id, MIN(ds) AS first_ds, MAX(ds) AS last_ds FROM daily GROUP BY 1
), calendar AS (
    SELECT product_id, CAST(unnest(generate_series(first_ds, last_ds, INTERVAL 1 DAY)) AS DATE) AS ds FROM span
), joined AS (
    SELECT c.product_id, c.ds, COALESCE(d.q, 0) AS quantity,
           CASE WHEN d.q IS NULL THEN 0.0 ELSE d.price END AS price, d.q IS NULL AS filled
    FROM calendar c LEFT JOIN daily d USING (product_id, ds)
), filled AS (
    SELECT product_id, ds, quantity,
           CASE WHEN price IS NULL OR price = 0 THEN AVG(COALESCE(price, 0)) OVER (PARTITION BY product_id)
                ELSE price END AS unit_price,
           filled
    FROM joined
)
"""

GAP_FILLED_SERIES_SQL = GAP_FILLED_CTES + """
SELECT product_id, ds, quantity, unit_price, filled FROM filled
"""

SCALED_SERIES_SQL = GAP_FILLED_CTES + """
SELECT product_id, ds, quantity,
       (quantity - AVG(quantity) OVER w) / CASE WHEN STDDEV_POP(quantity) OVER w = 0 THEN 1
                                                ELSE STDDEV_POP(quantity) OVER w END AS standard_score,
       (quantity - MIN(quantity) OVER w) / CAST(CASE WHEN MAX(quantity) OVER w - MIN(quantity) OVER w = 0 THEN 1
                                                ELSE MAX(quantity) OVER w - MIN(quantity) OVER w END AS DOUBLE)
           AS minmax_score
FROM filled WINDOW w AS (PARTITION BY product_id)
"""

TRAIN_TEST_SPLIT_SQL = GAP_FILLED_CTES + """
SELECT product_id, ds,
       CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY ds) - 1
                 < floor(0.8 * COUNT(*) OVER (PARTITION BY product_id)) THEN 'train' ELSE 'test' END AS split
FROM filled
"""

LAG_FEATURES_SQL = GAP_FILLED_CTES + """
SELECT product_id, ds, quantity,
       lag(quantity, 1) OVER w AS lag_1, lag(quantity, 2) OVER w AS lag_2, lag(quantity, 3) OVER w AS lag_3,
       lag(quantity, 7) OVER w AS lag_7, lag(quantity, 14) OVER w AS lag_14, lag(quantity, 21) OVER w AS lag_21,
       lag(quantity, 28) OVER w AS lag_28, lag(quantity, 30) OVER w AS lag_30
FROM filled WINDOW w AS (PARTITION BY product_id ORDER BY ds)
"""

CHANGE_FEATURES_SQL = GAP_FILLED_CTES + """
SELECT product_id, ds,
       quantity - lag(quantity, 1) OVER w AS diff_1, quantity - lag(quantity, 7) OVER w AS diff_7,
       quantity - lag(quantity, 28) OVER w AS diff_28,
       CASE WHEN lag(quantity, 1) OVER w <> 0
            THEN (quantity - lag(quantity, 1) OVER w) / CAST(lag(quantity, 1) OVER w AS DOUBLE) END AS pct_change_1,
       CASE WHEN lag(quantity, 7) OVER w <> 0
            THEN (quantity - lag(quantity, 7) OVER w) / CAST(lag(quantity, 7) OVER w AS DOUBLE) END AS pct_change_7
FROM filled WINDOW w AS (PARTITION BY product_id ORDER BY ds)
"""

CALENDAR_FEATURES_SQL = GAP_FILLED_CTES + """
SELECT product_id, ds, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
       CAST(day(ds) AS INTEGER) AS day, CAST(isodow(ds) - 1 AS INTEGER) AS day_of_week,
       CAST(dayofyear(ds) AS INTEGER) AS day_of_year, CAST(weekofyear(ds) AS INTEGER) AS week_of_year,
       CAST(quarter(ds) AS INTEGER) AS quarter, CAST(isodow(ds) >= 6 AS INTEGER) AS is_weekend,
       CAST(isodow(ds) = 1 AS INTEGER) AS is_monday, CAST(isodow(ds) = 5 AS INTEGER) AS is_friday,
       CAST(day(ds) = 1 AS INTEGER) AS is_month_start, CAST(ds = last_day(ds) AS INTEGER) AS is_month_end,
       CAST(day(last_day(ds)) AS INTEGER) AS days_in_month,
       CAST(CASE WHEN month(ds) IN (12, 1, 2) THEN 1 WHEN month(ds) IN (3, 4, 5) THEN 2
                 WHEN month(ds) IN (6, 7, 8) THEN 3 ELSE 4 END AS INTEGER) AS season,
       CAST((isodow(ds) - 1) * month(ds) AS INTEGER) AS day_of_week_x_month,
       CAST((isodow(ds) >= 6) AS INTEGER) * CAST(month(ds) AS INTEGER) AS weekend_x_month
FROM filled
"""


def _rolling_select(windows) -> str:
    cols = []
    for k in windows:
        frame = f"OVER (PARTITION BY product_id ORDER BY ds ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
        full = f"row_number() OVER (PARTITION BY product_id ORDER BY ds) >= {k}"
        for name, fn in (("mean", "AVG"), ("std", "STDDEV_SAMP"), ("min", "MIN"), ("max", "MAX")):
            cols.append(f"CASE WHEN {full} THEN CAST({fn}(quantity) {frame} AS DOUBLE) END AS rolling_{name}_{k}")
    return ",\n       ".join(cols)


ROLLING_FEATURES_SQL = GAP_FILLED_CTES + f"""
SELECT product_id, ds,
       {_rolling_select((3, 7, 14, 21, 28, 30))}
FROM filled
"""

DISPERSION_FEATURES_SQL = GAP_FILLED_CTES + f"""
, rolled AS (
    SELECT product_id, ds, quantity,
           {_rolling_select((7, 30))}
    FROM filled
)
SELECT product_id, ds,
       (quantity - rolling_mean_7) / (rolling_std_7 + 1e-6) AS zscore_7,
       (quantity - rolling_mean_30) / (rolling_std_30 + 1e-6) AS zscore_30,
       rolling_std_7 / (rolling_mean_7 + 1e-6) AS cv_7,
       rolling_std_30 / (rolling_mean_30 + 1e-6) AS cv_30
FROM rolled
"""

RESAMPLED_SALES_SQL = VALIDATED_SALES_CTES + """
, labelled AS (
    SELECT product_id, quantity, COALESCE(quantity * CAST(unit_price AS DOUBLE), 0) AS rev,
           CAST(sale_date AS DATE) AS d_day,
           CAST(CAST(sale_date AS DATE) + CAST(7 - isodow(CAST(sale_date AS DATE)) AS INTEGER) AS DATE) AS d_week,
           last_day(CAST(sale_date AS DATE)) AS d_month
    FROM clean
), per AS (
    SELECT product_id, 'day' AS freq, d_day AS period_end, SUM(quantity) AS q, SUM(rev) AS r FROM labelled GROUP BY 1, 3
    UNION ALL
    SELECT product_id, 'week', d_week, SUM(quantity), SUM(rev) FROM labelled GROUP BY 1, 3
    UNION ALL
    SELECT product_id, 'month', d_month, SUM(quantity), SUM(rev) FROM labelled GROUP BY 1, 3
), span AS (
    SELECT product_id, freq, MIN(period_end) AS f, MAX(period_end) AS l FROM per GROUP BY 1, 2
), calendar AS (
    SELECT product_id, freq, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS period_end
    FROM span WHERE freq = 'day'
    UNION ALL
    SELECT product_id, freq, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) FROM span WHERE freq = 'week'
    UNION ALL
    SELECT product_id, freq, last_day(CAST(unnest(generate_series(date_trunc('month', f), date_trunc('month', l),
                                                              INTERVAL 1 MONTH)) AS DATE))
    FROM span WHERE freq = 'month'
)
SELECT c.product_id, c.freq, c.period_end, COALESCE(p.q, 0) AS quantity, COALESCE(p.r, 0) AS revenue
FROM calendar c LEFT JOIN per p USING (product_id, freq, period_end)
"""

EXPANDING_FOLDS_SQL = GAP_FILLED_CTES + """
, indexed AS (
    SELECT product_id, ds, row_number() OVER (PARTITION BY product_id ORDER BY ds) - 1 AS i,
           COUNT(*) OVER (PARTITION BY product_id) AS n,
           COUNT(*) OVER (PARTITION BY product_id) // 4 AS b
    FROM filled
)
SELECT product_id, CAST(k AS INTEGER) AS fold, ds,
       CASE WHEN i < n - (4 - k) * b THEN 'train' ELSE 'test' END AS role
FROM indexed, range(1, 4) t(k)
WHERE b > 0 AND i < n - (3 - k) * b
"""

FORECAST_ELIGIBILITY_SQL = GAP_FILLED_CTES + """
, counts AS (
    SELECT p.product_id,
           (SELECT COUNT(*) FROM clean c WHERE c.product_id = p.product_id
                AND c.sale_date >= TIMESTAMP '2024-01-02 00:00:00') AS basic,
           (SELECT COUNT(*) FROM filled f WHERE f.product_id = p.product_id) AS gap_rows,
           (SELECT COUNT(*) FROM daily d WHERE d.product_id = p.product_id) AS day_rows
    FROM products p
)
SELECT product_id, method, rows, CAST(minimum AS INTEGER) AS minimum, rows >= minimum AS eligible
FROM (
    SELECT product_id, 'basic' AS method, basic AS rows, 100 AS minimum FROM counts
    UNION ALL SELECT product_id, 'horizon', gap_rows, 30 FROM counts
    UNION ALL SELECT product_id, 'boosted', gap_rows, 60 FROM counts
    UNION ALL SELECT product_id, 'sequence', gap_rows, 90 FROM counts
    UNION ALL SELECT product_id, 'decomposition', day_rows, 60 FROM counts
    UNION ALL SELECT product_id, 'anomalies', day_rows, 30 FROM counts
)
"""

HOURLY_DEMAND_SQL = GAP_FILLED_CTES + f"""
SELECT product_id, CAST(ds AS TIMESTAMP) + to_hours(CAST(h AS INTEGER)) AS ts,
       quantity * list_extract({list(HOURLY_PROFILE)}, CAST(h + 1 AS INTEGER)) / {float(sum(HOURLY_PROFILE))}
           AS quantity
FROM filled, range(0, 24) t(h)
"""

BACKTEST_MOVING_AVERAGE_SQL = GAP_FILLED_CTES + """
, ranked AS (
    SELECT product_id, ds, CAST(quantity AS DOUBLE) AS q,
           row_number() OVER (PARTITION BY product_id ORDER BY ds DESC) AS back,
           COUNT(*) OVER (PARTITION BY product_id) AS n
    FROM filled
), fc AS (
    SELECT product_id, AVG(q) AS forecast FROM ranked WHERE n > 30 AND back > 30 AND back <= 60 GROUP BY 1
), test AS (
    SELECT r.product_id, r.ds, r.q AS a, fc.forecast AS p FROM ranked r JOIN fc USING (product_id) WHERE r.back <= 30
), steps AS (
    SELECT *, p - lag(p) OVER w AS dp, a - lag(a) OVER w AS da
    FROM test WINDOW w AS (PARTITION BY product_id ORDER BY ds)
)
SELECT product_id, MAX(p) AS forecast, AVG(abs(p - a)) AS mae, sqrt(AVG((p - a) * (p - a))) AS rmse,
       100 * AVG(abs(p - a) / (a + 1e-6)) AS mape, AVG(p - a) AS bias,
       CASE WHEN COUNT(*) >= 2 THEN 100 * AVG(CASE WHEN dp IS NULL THEN NULL
                                                 WHEN sign(dp) = sign(da) AND sign(dp) <> 0 THEN 1.0 ELSE 0.0 END)
       END AS direction_pct
FROM steps GROUP BY 1
"""

VOLATILITY_INTERVALS_SQL = GAP_FILLED_CTES + """
, rel AS (
    SELECT product_id,
           (quantity - lag(quantity) OVER w) / (lag(quantity) OVER w + 1e-6) AS change
    FROM filled WINDOW w AS (PARTITION BY product_id ORDER BY ds)
), vol AS (
    SELECT product_id, STDDEV_POP(change) AS volatility FROM rel GROUP BY 1
), runs AS (
    SELECT * FROM (
        SELECT *, CAST(created_at AS DATE) AS run_date,
               row_number() OVER (PARTITION BY product_id, forecast_date, model_used, CAST(created_at AS DATE)
                                  ORDER BY created_at DESC, forecast_id DESC) AS r
        FROM forecast_results) WHERE r = 1
), blended AS (
    SELECT product_id, run_date, forecast_date,
           SUM(w * predicted_demand) / SUM(w) AS p
    FROM (SELECT *, CASE model_used WHEN 'additive' THEN 0.4 WHEN 'sequence' THEN 0.3
                                    WHEN 'forest' THEN 0.3 END AS w FROM runs)
    WHERE w IS NOT NULL GROUP BY 1, 2, 3
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY forecast_date) AS step
    FROM (SELECT *, MAX(run_date) OVER (PARTITION BY product_id) AS last_run FROM blended)
    WHERE run_date = last_run
)
SELECT l.product_id, l.forecast_date, CAST(l.step AS INTEGER) AS step, l.p AS predicted_demand, v.volatility,
       GREATEST(l.p - 1.959964 * v.volatility * l.p * sqrt(l.step), 0) AS lower_bound,
       l.p + 1.959964 * v.volatility * l.p * sqrt(l.step) AS upper_bound
FROM latest l JOIN vol v USING (product_id)
"""
