"""Reference SQL (DuckDB dialect) for the panel and report jobs.

Each statement reads the raw tables as views named after them and states
what the matching Spark job returns, written independently of it: range
joins instead of expanded calendars, ``IGNORE NULLS`` windows instead of the
descending fill, direct averages instead of partial sums. The tests compare
the two.
"""

# The shared chain of the feature panel, ending in the CTE ``panel``.
PANEL_CTES = r"""
usage_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(period_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN
            CASE WHEN CAST(split_part(period_text, '.', 2) AS INT) BETWEEN 1 AND 12
                  AND CAST(split_part(period_text, '.', 3) AS INT) BETWEEN 1 AND day(last_day(make_date(
                      CAST(split_part(period_text, '.', 1) AS INT), CAST(split_part(period_text, '.', 2) AS INT), 1)))
                 THEN make_date(CAST(split_part(period_text, '.', 1) AS INT),
                                CAST(split_part(period_text, '.', 2) AS INT), 1)
            END
        END AS month
    FROM usage_monthly
),
usage_months AS (
    SELECT district_id, month, line_no, CAST(current_demand AS DOUBLE) AS current_demand,
           avg_fee, price_delta_pct, price_level
    FROM (SELECT *, row_number() OVER (PARTITION BY district_id, month ORDER BY line_no) AS rn
          FROM usage_parsed WHERE month IS NOT NULL)
    WHERE rn = 1
),
population_months AS (
    SELECT district_id, month, line_no, population FROM (
        SELECT *, row_number() OVER (PARTITION BY district_id, month ORDER BY line_no) AS rn FROM (
            SELECT p.*, make_date(CAST(floor(CAST(period_value AS DECIMAL(12,2))) AS INT),
                   CAST((CAST(period_value AS DECIMAL(12,2)) - floor(CAST(period_value AS DECIMAL(12,2)))) * 100 AS INT),
                   1) AS month
            FROM population_monthly p))
    WHERE rn = 1
),
weather_current AS (
    SELECT station_id, obs_ts, zone_id, temperature, precipitation, loaded_at, n_copies FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, obs_ts
                                     ORDER BY loaded_at DESC, temperature DESC NULLS LAST,
                                              precipitation DESC NULLS LAST, zone_id DESC) AS rn,
               count(*) OVER (PARTITION BY station_id, obs_ts) AS n_copies
        FROM (SELECT station_id, zone_id, obs_ts,
                     CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
                     precipitation, loaded_at FROM weather_obs))
    WHERE rn = 1
),
months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)
),
zone_months AS (SELECT zone_id, month FROM zones, months),
station_month_precip AS (
    SELECT zone_id, station_id, date_trunc('month', obs_ts)::DATE AS month, sum(precipitation) AS p
    FROM weather_current GROUP BY ALL HAVING count(precipitation) > 0
),
zone_weather AS (
    SELECT zm.zone_id, zm.month,
           (SELECT avg(temperature) FROM weather_current w
             WHERE w.zone_id = zm.zone_id AND date_trunc('month', w.obs_ts)::DATE = zm.month) AS temperature,
           coalesce((SELECT avg(p) FROM station_month_precip s
                      WHERE s.zone_id = zm.zone_id AND s.month = zm.month), 0.0) AS precipitation,
           (SELECT count(*) FROM weather_current w
             WHERE w.zone_id = zm.zone_id AND date_trunc('month', w.obs_ts)::DATE = zm.month) AS n_obs
    FROM zone_months zm
),
relief AS (
    SELECT zm.zone_id, zm.month, w.window_id, coalesce(w.rate * w.share, 0.0) AS discount
    FROM zone_months zm
    LEFT JOIN policy_windows w
      ON (w.zone_id = zm.zone_id OR w.zone_id IS NULL) AND zm.month BETWEEN w.start_date AND w.end_date
),
joined AS (
    SELECT u.district_id, u.month AS date, u.current_demand AS demand, u.avg_fee, u.price_delta_pct,
           u.price_level, zw.temperature, zw.precipitation, p.population,
           coalesce(r.discount, 0.0) AS discount
    FROM usage_months u
    LEFT JOIN districts d USING (district_id)
    LEFT JOIN population_months p ON p.district_id = u.district_id AND p.month = u.month
    LEFT JOIN zone_weather zw ON zw.zone_id = d.zone_id AND zw.month = u.month
    LEFT JOIN relief r ON r.zone_id = d.zone_id AND r.month = u.month
),
derived AS (
    SELECT *,
        CAST(month(date) AS INT) AS month,
        CAST(year(date) AS INT) AS year,
        lag(demand) OVER (PARTITION BY district_id ORDER BY date) AS prev_demand,
        avg_fee / nullif(avg(avg_fee) OVER (PARTITION BY district_id), 0) AS effective_fee,
        population / nullif(first_value(population) OVER (PARTITION BY district_id ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS population_norm,
        sin(2 * pi() * month(date) / 12) AS month_sin,
        cos(2 * pi() * month(date) / 12) AS month_cos
    FROM joined
),
priced AS (SELECT *, effective_fee * (1 - discount) AS price FROM derived),
panel AS (
    SELECT district_id, date,
        {fill_demand}, {fill_avg_fee}, {fill_price_delta_pct}, {fill_price_level}, {fill_temperature},
        {fill_precipitation}, {fill_population}, {fill_month}, {fill_year}, {fill_prev_demand},
        {fill_effective_fee}, {fill_population_norm}, {fill_month_sin}, {fill_month_cos}, {fill_discount},
        {fill_price}
    FROM priced
)
"""

_FILLED = ("demand", "avg_fee", "price_delta_pct", "price_level", "temperature", "precipitation", "population",
           "month", "year", "prev_demand", "effective_fee", "population_norm", "month_sin", "month_cos",
           "discount", "price")


def _fill(c: str) -> str:
    return (
        f"coalesce({c}, first_value({c} IGNORE NULLS) OVER (PARTITION BY district_id ORDER BY date "
        f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), last_value({c} IGNORE NULLS) OVER "
        f"(PARTITION BY district_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}"
    )


def _with_panel() -> str:
    text = PANEL_CTES
    for c in _FILLED:
        text = text.replace("{fill_" + c + "}", _fill(c))
    return "WITH " + text


WITH_PANEL = _with_panel()

CLEAN_CTES = """,
clean AS (
    SELECT *, CASE WHEN date <= DATE '2022-12-01' THEN 'train' ELSE 'test' END AS split
    FROM panel
    WHERE demand IS NOT NULL AND temperature IS NOT NULL AND precipitation IS NOT NULL
      AND prev_demand IS NOT NULL AND population_norm IS NOT NULL AND month_sin IS NOT NULL
      AND month_cos IS NOT NULL AND price IS NOT NULL
)
"""

INGEST_USAGE_EXPORT_SQL = WITH_PANEL + "SELECT * FROM usage_months"
INGEST_POPULATION_WORKBOOK_SQL = WITH_PANEL + "SELECT * FROM population_months"
INGEST_WEATHER_FEED_SQL = WITH_PANEL + "SELECT * FROM weather_current"
MONTHLY_ZONE_WEATHER_SQL = WITH_PANEL + "SELECT zone_id, month, temperature, precipitation, n_obs FROM zone_weather"
RELIEF_CALENDAR_SQL = WITH_PANEL + "SELECT zone_id, month, window_id, discount FROM relief"
FEATURE_PANEL_SQL = WITH_PANEL + "SELECT * FROM panel"

STATION_ACTIVITY_SQL = WITH_PANEL + """
SELECT zm.zone_id, zm.month,
       count(DISTINCT w.station_id) AS n_stations, count(w.station_id) AS n_obs,
       count(w.temperature) AS n_temperature
FROM zone_months zm
LEFT JOIN weather_current w ON w.zone_id = zm.zone_id AND date_trunc('month', w.obs_ts)::DATE = zm.month
GROUP BY zm.zone_id, zm.month
"""

LATE_WEATHER_REPORT_SQL = """
WITH g AS (
    SELECT zone_id, date_trunc('month', obs_ts)::DATE AS month, loaded_at - obs_ts AS delay,
           row_number() OVER (PARTITION BY station_id, zone_id, obs_ts, temperature, precipitation, loaded_at) AS copy_no
    FROM weather_obs
)
SELECT zone_id, month, count(*) AS n_rows,
       count(*) FILTER (WHERE delay >= INTERVAL 1 DAY) AS n_late,
       max(epoch(delay) / 3600.0) AS max_delay_hours,
       count(*) FILTER (WHERE copy_no > 1) AS n_resends
FROM g GROUP BY zone_id, month
"""

USAGE_GAP_REPORT_SQL = WITH_PANEL + """
, bounds AS (SELECT district_id, min(month) AS lo, max(month) AS hi FROM usage_months GROUP BY district_id)
SELECT b.district_id, m.month
FROM bounds b JOIN months m ON m.month > b.lo AND m.month < b.hi
WHERE NOT EXISTS (SELECT 1 FROM usage_months u WHERE u.district_id = b.district_id AND u.month = m.month)
"""

PRICE_INDEX_CHECK_SQL = WITH_PANEL + """
SELECT district_id, month, price_level AS published_level, rebuilt_level,
       abs(price_level - rebuilt_level) AS abs_gap
FROM (SELECT *, 100 * product(1 + price_delta_pct / 100) OVER (PARTITION BY district_id ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rebuilt_level
      FROM usage_months)
"""

DATA_QUALITY_REPORT_SQL = WITH_PANEL + """
, u AS (SELECT * FROM usage_parsed)
SELECT 'usage_monthly' AS table_name, 'rows' AS "check", count(*) AS n FROM usage_monthly
UNION ALL SELECT 'usage_monthly', 'null_district_id', count(*) FILTER (WHERE district_id IS NULL) FROM usage_monthly
UNION ALL SELECT 'usage_monthly', 'null_period_text', count(*) FILTER (WHERE period_text IS NULL) FROM usage_monthly
UNION ALL SELECT 'usage_monthly', 'null_current_demand', count(*) FILTER (WHERE current_demand IS NULL) FROM usage_monthly
UNION ALL SELECT 'usage_monthly', 'null_avg_fee', count(*) FILTER (WHERE avg_fee IS NULL) FROM usage_monthly
UNION ALL SELECT 'usage_monthly', 'null_price_delta_pct', count(*) FILTER (WHERE price_delta_pct IS NULL) FROM usage_monthly
UNION ALL SELECT 'usage_monthly', 'null_price_level', count(*) FILTER (WHERE price_level IS NULL) FROM usage_monthly
UNION ALL SELECT 'usage_monthly', 'invalid_period', count(*) FILTER (WHERE month IS NULL) FROM u
UNION ALL SELECT 'usage_monthly', 'repeat_month', count(*) - count(DISTINCT (district_id, month)) FROM u WHERE month IS NOT NULL
UNION ALL SELECT 'population_monthly', 'rows', count(*) FROM population_monthly
UNION ALL SELECT 'population_monthly', 'null_district_id', count(*) FILTER (WHERE district_id IS NULL) FROM population_monthly
UNION ALL SELECT 'population_monthly', 'null_period_value', count(*) FILTER (WHERE period_value IS NULL) FROM population_monthly
UNION ALL SELECT 'population_monthly', 'null_population', count(*) FILTER (WHERE population IS NULL) FROM population_monthly
UNION ALL SELECT 'population_monthly', 'repeat_month', count(*) - count(DISTINCT (district_id, CAST(period_value AS DECIMAL(12,2)))) FROM population_monthly
UNION ALL SELECT 'weather_obs', 'rows', count(*) FROM weather_obs
UNION ALL SELECT 'weather_obs', 'null_zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM weather_obs
UNION ALL SELECT 'weather_obs', 'null_obs_ts', count(*) FILTER (WHERE obs_ts IS NULL) FROM weather_obs
UNION ALL SELECT 'weather_obs', 'null_temperature', count(*) FILTER (WHERE temperature IS NULL) FROM weather_obs
UNION ALL SELECT 'weather_obs', 'null_precipitation', count(*) FILTER (WHERE precipitation IS NULL) FROM weather_obs
UNION ALL SELECT 'weather_obs', 'null_loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM weather_obs
UNION ALL SELECT 'weather_obs', 'nan_temperature', count(*) FILTER (WHERE isnan(temperature)) FROM weather_obs
UNION ALL SELECT 'weather_obs', 'exact_resend', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_obs)) FROM weather_obs
UNION ALL SELECT 'districts', 'rows', count(*) FROM districts
UNION ALL SELECT 'districts', 'null_zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM districts
UNION ALL SELECT 'districts', 'null_district_name', count(*) FILTER (WHERE district_name IS NULL) FROM districts
UNION ALL SELECT 'districts', 'null_service_class', count(*) FILTER (WHERE service_class IS NULL) FROM districts
UNION ALL SELECT 'districts', 'null_opened_on', count(*) FILTER (WHERE opened_on IS NULL) FROM districts
UNION ALL SELECT 'districts', 'null_meters', count(*) FILTER (WHERE meters IS NULL) FROM districts
UNION ALL SELECT 'districts', 'class_not_canonical', count(*) FILTER (WHERE service_class IS NOT NULL
        AND service_class NOT IN ('residential', 'commercial', 'industrial', 'mixed')) FROM districts
"""

PANEL_COVERAGE_SUMMARY_SQL = WITH_PANEL + CLEAN_CTES + """
SELECT district_id, coalesce(split, 'all') AS split, count(*) AS n_months,
       min(date) AS first_month, max(date) AS last_month
FROM clean GROUP BY GROUPING SETS ((district_id, split), (district_id))
"""

PANEL_PREVIEW_SQL = WITH_PANEL + """
SELECT district_id, row_number, date, demand, prev_demand, temperature, precipitation, population, price
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY district_id ORDER BY date) AS INT) AS row_number FROM panel)
WHERE row_number <= 10
"""

LATEST_DISTRICT_SNAPSHOT_SQL = WITH_PANEL + """
SELECT district_id, date, demand, prev_demand, price, temperature, precipitation, population_norm,
       month_sin, month_cos
FROM panel QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY date DESC) = 1
"""

POLICY_COHORT_POINTS_SQL = WITH_PANEL + """
SELECT district_id, date, CASE WHEN discount > 0 THEN 'discounted' ELSE 'normal' END AS cohort, discount, demand
FROM panel
"""

POLICY_WINDOW_SUMMARY_SQL = WITH_PANEL + """
SELECT district_id,
       min(date) FILTER (WHERE discount > 0) AS first_discount_month,
       max(date) FILTER (WHERE discount > 0) AS last_discount_month,
       count(*) FILTER (WHERE discount > 0) AS n_discount_months,
       coalesce(sum(discount) FILTER (WHERE discount > 0), 0.0) AS total_discount
FROM panel GROUP BY district_id
"""

PERIOD_CONTRAST_SQL = WITH_PANEL + """
SELECT *, CASE WHEN mean_outside IS NULL OR mean_outside = 0 OR mean_inside IS NULL THEN NULL
               ELSE 100 * (mean_inside - mean_outside) / mean_outside END AS gap_pct
FROM (SELECT district_id,
             avg(demand) FILTER (WHERE discount > 0) AS mean_inside,
             avg(demand) FILTER (WHERE NOT discount > 0) AS mean_outside,
             count(*) FILTER (WHERE discount > 0) AS n_inside,
             count(*) FILTER (WHERE NOT discount > 0) AS n_outside
      FROM panel GROUP BY district_id)
"""

SEASONAL_PROFILE_SQL = WITH_PANEL + """
, s AS (
    SELECT district_id,
           CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
                WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
           avg(demand) AS mean_demand, count(*) AS n_months
    FROM panel GROUP BY ALL
), o AS (
    SELECT *, CASE season WHEN 'winter' THEN 0 WHEN 'spring' THEN 1 WHEN 'summer' THEN 2 ELSE 3 END AS pos FROM s
)
SELECT district_id, season, mean_demand, n_months,
       row_number() OVER (PARTITION BY district_id ORDER BY mean_demand DESC NULLS LAST, pos) = 1 AS is_peak,
       row_number() OVER (PARTITION BY district_id ORDER BY mean_demand ASC NULLS LAST, pos) = 1 AS is_low
FROM o
"""

PRICE_CHANGE_EVENTS_SQL = WITH_PANEL + """
SELECT district_id, date, price_delta_pct, mean_before, mean_after,
       CASE WHEN mean_before IS NULL OR mean_before = 0 THEN NULL
            ELSE 100 * (mean_after - mean_before) / mean_before END AS change_pct,
       n_before, n_after
FROM (SELECT *,
        avg(demand) OVER (PARTITION BY district_id ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS mean_before,
        avg(demand) OVER (PARTITION BY district_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS mean_after,
        count(*) OVER (PARTITION BY district_id ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS n_before,
        count(*) OVER (PARTITION BY district_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS n_after
      FROM panel)
WHERE price_delta_pct <> 0
"""

ZONE_MONTHLY_DEMAND_SQL = WITH_PANEL + """
SELECT d.zone_id, p.date, sum(p.demand) AS total_demand, count(*) AS n_districts,
       sum(p.population) AS total_population,
       sum(p.demand) / nullif(sum(p.population), 0) AS demand_per_resident
FROM panel p LEFT JOIN districts d USING (district_id)
GROUP BY d.zone_id, p.date
"""

CLASS_DEMAND_SUMMARY_SQL = WITH_PANEL + """
, c AS (SELECT p.*, d.zone_id, coalesce(lower(trim(d.service_class)), 'unknown') AS service_class
        FROM panel p LEFT JOIN districts d USING (district_id))
SELECT zone_id, year, service_class, sum(demand) AS total_demand, count(DISTINCT district_id) AS n_districts
FROM c GROUP BY zone_id, year, service_class
UNION ALL
SELECT zone_id, year, 'all', sum(demand), count(DISTINCT district_id) FROM c GROUP BY zone_id, year
"""

DEMAND_TREND_LINE_SQL = WITH_PANEL + """
, r AS (SELECT district_id, date, demand,
               CAST(row_number() OVER (PARTITION BY district_id ORDER BY date) - 1 AS INT) AS position
        FROM panel WHERE demand IS NOT NULL AND date >= DATE '2023-01-01'),
f AS (SELECT district_id, regr_slope(demand, position) AS slope, regr_intercept(demand, position) AS intercept
      FROM r GROUP BY district_id)
SELECT r.district_id, r.date, r.demand, r.position, f.slope, f.intercept, f.intercept + f.slope * r.position AS trend
FROM r JOIN f USING (district_id)
"""

FEATURE_SCALER_SQL = WITH_PANEL + CLEAN_CTES + """
, t AS (SELECT * FROM clean WHERE split = 'train'),
long AS (
    SELECT district_id, 'temperature' AS feature, temperature AS v FROM t
    UNION ALL SELECT district_id, 'precipitation', precipitation FROM t
    UNION ALL SELECT district_id, 'prev_demand', prev_demand FROM t
    UNION ALL SELECT district_id, 'population_norm', population_norm FROM t
    UNION ALL SELECT district_id, 'month_sin', month_sin FROM t
    UNION ALL SELECT district_id, 'month_cos', month_cos FROM t
    UNION ALL SELECT district_id, 'price', price FROM t
    UNION ALL SELECT district_id, 'demand', demand FROM t
)
SELECT district_id, feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM long GROUP BY district_id, feature
"""

FUTURE_FRAME_SQL = WITH_PANEL + CLEAN_CTES + """
SELECT district_id, CAST(date + INTERVAL (12 * h) MONTH AS DATE) AS date, CAST(h AS INT) AS horizon_year,
       CAST(year + h AS INT) AS year, temperature, precipitation, prev_demand, population_norm,
       month_sin, month_cos, price
FROM clean, range(1, 11) t(h)
WHERE year = 2024
"""

FUZZY_SCORE_PANEL_SQL = WITH_PANEL + CLEAN_CTES + """
, sc AS (
    SELECT district_id,
        avg(temperature) AS m1, CASE WHEN stddev_pop(temperature) = 0 THEN 1 ELSE stddev_pop(temperature) END AS s1,
        avg(precipitation) AS m2, CASE WHEN stddev_pop(precipitation) = 0 THEN 1 ELSE stddev_pop(precipitation) END AS s2,
        avg(prev_demand) AS m3, CASE WHEN stddev_pop(prev_demand) = 0 THEN 1 ELSE stddev_pop(prev_demand) END AS s3,
        avg(population_norm) AS m4, CASE WHEN stddev_pop(population_norm) = 0 THEN 1 ELSE stddev_pop(population_norm) END AS s4,
        avg(month_sin) AS m5, CASE WHEN stddev_pop(month_sin) = 0 THEN 1 ELSE stddev_pop(month_sin) END AS s5,
        avg(month_cos) AS m6, CASE WHEN stddev_pop(month_cos) = 0 THEN 1 ELSE stddev_pop(month_cos) END AS s6,
        avg(price) AS m7, CASE WHEN stddev_pop(price) = 0 THEN 1 ELSE stddev_pop(price) END AS s7,
        avg(demand) AS my, CASE WHEN stddev_pop(demand) = 0 THEN 1 ELSE stddev_pop(demand) END AS sy
    FROM clean WHERE split = 'train' GROUP BY district_id
), z AS (
    SELECT c.district_id, c.date, sc.my, sc.sy,
        (c.temperature - m1) / s1 AS x1, (c.precipitation - m2) / s2 AS x2, (c.prev_demand - m3) / s3 AS x3,
        (c.population_norm - m4) / s4 AS x4, (c.month_sin - m5) / s5 AS x5, (c.month_cos - m6) / s6 AS x6,
        (c.price - m7) / s7 AS x7
    FROM clean c JOIN sc USING (district_id)
), w AS (
    SELECT *,
        exp(-0.5 * ((x1 / (1 + 1e-6)) ^ 2 + (x2 / (1 + 1e-6)) ^ 2 + (x3 / (1 + 1e-6)) ^ 2 + (x4 / (1 + 1e-6)) ^ 2
                  + (x5 / (1 + 1e-6)) ^ 2 + (x6 / (1 + 1e-6)) ^ 2 + (x7 / (1 + 1e-6)) ^ 2)) AS w1,
        exp(-0.5 * (((x1 - 1) / (1 + 1e-6)) ^ 2 + ((x2 - 1) / (1 + 1e-6)) ^ 2 + ((x3 - 1) / (1 + 1e-6)) ^ 2
                  + ((x4 - 1) / (1 + 1e-6)) ^ 2 + ((x5 - 1) / (1 + 1e-6)) ^ 2 + ((x6 - 1) / (1 + 1e-6)) ^ 2
                  + ((x7 - 1) / (1 + 1e-6)) ^ 2)) AS w2,
        0.1 * (x1 + x2 + x3 + x4 + x5 + x6 + x7) AS f1
    FROM z
)
SELECT district_id, date, w1 + w2 AS firing_total,
       (w1 * f1 + w2 * 1.0) / (w1 + w2 + 1e-9) AS pred_std,
       (w1 * f1 + w2 * 1.0) / (w1 + w2 + 1e-9) * sy + my AS pred
FROM w
"""

ORACLES = {
    "ingest_usage_export": INGEST_USAGE_EXPORT_SQL,
    "ingest_population_workbook": INGEST_POPULATION_WORKBOOK_SQL,
    "ingest_weather_feed": INGEST_WEATHER_FEED_SQL,
    "monthly_zone_weather": MONTHLY_ZONE_WEATHER_SQL,
    "relief_calendar": RELIEF_CALENDAR_SQL,
    "station_activity": STATION_ACTIVITY_SQL,
    "late_weather_report": LATE_WEATHER_REPORT_SQL,
    "usage_gap_report": USAGE_GAP_REPORT_SQL,
    "price_index_check": PRICE_INDEX_CHECK_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "build_feature_panel": FEATURE_PANEL_SQL,
    "panel_csv_export": FEATURE_PANEL_SQL,
    "panel_coverage_summary": PANEL_COVERAGE_SUMMARY_SQL,
    "panel_preview": PANEL_PREVIEW_SQL,
    "latest_district_snapshot": LATEST_DISTRICT_SNAPSHOT_SQL,
    "policy_cohort_points": POLICY_COHORT_POINTS_SQL,
    "policy_window_summary": POLICY_WINDOW_SUMMARY_SQL,
    "period_contrast": PERIOD_CONTRAST_SQL,
    "seasonal_profile": SEASONAL_PROFILE_SQL,
    "price_change_events": PRICE_CHANGE_EVENTS_SQL,
    "zone_monthly_demand": ZONE_MONTHLY_DEMAND_SQL,
    "class_demand_summary": CLASS_DEMAND_SUMMARY_SQL,
    "demand_trend_line": DEMAND_TREND_LINE_SQL,
    "feature_scaler": FEATURE_SCALER_SQL,
    "future_frame": FUTURE_FRAME_SQL,
}
