-- Annual total and mean daily usage per industry customer.
WITH long AS (
    FROM meter_usage_wide UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), facts AS (
    SELECT trim(elec_type_code) AS elec_type_code, coalesce(trim(level1), '未知') AS level1,
           trim(trade_code) AS trade_code, trim(cons_sort_code) AS cons_sort_code,
           coalesce(trim(yc_id), '0') AS yc_id, trim(cons_id) AS cons_id, trim(mp_id) AS mp_id,
           CAST(strptime(day, 'v%Y_%m_%d') AS DATE) AS data_date,
           CASE WHEN cell IS NULL OR isnan(cell) THEN 0.0 ELSE cell END AS daily_usage
    FROM long
), daily AS (
    SELECT elec_type_code, level1, trade_code, cons_sort_code, yc_id, cons_id, data_date,
           sum(daily_usage) AS day_total
    FROM facts GROUP BY ALL
)
SELECT elec_type_code, level1, trade_code, cons_sort_code, yc_id, cons_id,
       sum(day_total) AS sum, avg(day_total) AS avg
FROM daily GROUP BY elec_type_code, level1, trade_code, cons_sort_code, yc_id, cons_id
