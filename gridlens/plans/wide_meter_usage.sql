-- Wide daily usage per included meter: dimensions as stored and one usage column per day.
WITH distinct_rows AS (
    SELECT DISTINCT * FROM meter_readings_wide
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY yc_id, cons_id, mp_id) AS n_rows FROM distinct_rows
), clean AS (
    SELECT * EXCLUDE (n_rows) FROM keyed WHERE n_rows = 1
), long AS (
    FROM clean UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), dated AS (
    SELECT elec_type_code, level1, trade_code, cons_sort_code, yc_id, cons_id, mp_id, start_date, day,
           CASE WHEN isnan(cell) OR cell = 0 THEN NULL ELSE cell END AS reading
    FROM long
), filled AS (
    SELECT *, coalesce(last_value(reading IGNORE NULLS) OVER (
               PARTITION BY yc_id, cons_id, mp_id ORDER BY day
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS filled
    FROM dated
), usage AS (
    SELECT elec_type_code, level1, trade_code, cons_sort_code, yc_id, cons_id, mp_id, start_date, day,
           CASE WHEN lag(filled) OVER w IS NULL THEN 0.0
                ELSE greatest(filled - lag(filled) OVER w, 0.0) END AS daily_usage
    FROM filled
    WINDOW w AS (PARTITION BY yc_id, cons_id, mp_id ORDER BY day)
)
PIVOT usage ON day USING first(daily_usage)
GROUP BY elec_type_code, level1, trade_code, cons_sort_code, yc_id, cons_id, mp_id, start_date
