-- Daily usage per first-level industry with collection outages spread over two days.
WITH distinct_rows AS (
    SELECT DISTINCT * FROM meter_readings_wide
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY yc_id, cons_id, mp_id) AS n_rows FROM distinct_rows
), clean AS (
    SELECT * EXCLUDE (n_rows) FROM keyed WHERE n_rows = 1
), long AS (
    FROM clean UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), dated AS (
    SELECT yc_id, cons_id, mp_id, level1, trade_code,
           CAST(strptime(day, 'v%Y_%m_%d') AS DATE) AS data_date,
           CASE WHEN isnan(cell) THEN NULL ELSE cell END AS reading
    FROM long
), filled AS (
    SELECT *, coalesce(last_value(CASE WHEN reading <> 0 THEN reading END IGNORE NULLS) OVER (
               PARTITION BY yc_id, cons_id, mp_id ORDER BY data_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS filled
    FROM dated
), usage AS (
    SELECT yc_id, cons_id, mp_id, level1, trade_code, data_date, reading,
       CASE WHEN lag(filled) OVER w IS NULL THEN 0.0
            ELSE greatest(filled - lag(filled) OVER w, 0.0) END AS daily_usage
    FROM filled
    WINDOW w AS (PARTITION BY yc_id, cons_id, mp_id ORDER BY data_date)
), totals AS (
    SELECT level1, data_date, sum(daily_usage) AS t FROM usage GROUP BY level1, data_date
)
SELECT level1, data_date,
       CASE WHEN t = 0 THEN coalesce(lead(t) OVER w / 2, 0.0)
            WHEN lag(t) OVER w = 0 THEN t / 2
            ELSE t END AS total_power
FROM totals
WINDOW w AS (PARTITION BY level1 ORDER BY data_date)
