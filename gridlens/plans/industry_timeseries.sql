-- Daily usage of manufacturing between 2020-10-01 and 2021-03-31, rounded to 2 dp.
WITH long AS (
    FROM meter_usage_wide UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), facts AS (
    SELECT trim(elec_type_code) AS elec_type_code, coalesce(trim(level1), '未知') AS level1,
           trim(trade_code) AS trade_code, trim(cons_sort_code) AS cons_sort_code,
           coalesce(trim(yc_id), '0') AS yc_id, trim(cons_id) AS cons_id, trim(mp_id) AS mp_id,
           CAST(strptime(day, 'v%Y_%m_%d') AS DATE) AS data_date,
           CASE WHEN cell IS NULL OR isnan(cell) THEN 0.0 ELSE cell END AS daily_usage
    FROM long
)
SELECT data_date, round(sum(daily_usage), 2) AS value
FROM facts WHERE level1 = '制造业' AND data_date BETWEEN DATE '2020-10-01' AND DATE '2021-03-31'
GROUP BY data_date
