-- Cumulative stack of manufacturing's sub-industry series on each date.
WITH long AS (
    FROM meter_usage_wide UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), facts AS (
    SELECT trim(elec_type_code) AS elec_type_code, coalesce(trim(level1), '未知') AS level1,
           trim(trade_code) AS trade_code, trim(cons_sort_code) AS cons_sort_code,
           coalesce(trim(yc_id), '0') AS yc_id, trim(cons_id) AS cons_id, trim(mp_id) AS mp_id,
           CAST(strptime(day, 'v%Y_%m_%d') AS DATE) AS data_date,
           CASE WHEN cell IS NULL OR isnan(cell) THEN 0.0 ELSE cell END AS daily_usage
    FROM long
), children AS (
    SELECT DISTINCT trade_code FROM facts
    WHERE level1 = '制造业' AND trade_code IS NOT NULL AND trade_code <> ''
), sums AS (
    SELECT trade_code, data_date, sum(daily_usage) AS v FROM facts
    WHERE trade_code IN (SELECT trade_code FROM children) GROUP BY trade_code, data_date
), axis AS (SELECT DISTINCT data_date FROM sums), drill AS (
    SELECT c.trade_code, a.data_date, round(coalesce(s.v, 0.0), 2) AS value
    FROM children c CROSS JOIN axis a
    LEFT JOIN sums s ON s.trade_code = c.trade_code AND s.data_date = a.data_date
)
 SELECT trade_code, data_date, value,
       sum(value) OVER (PARTITION BY data_date ORDER BY trade_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stacked
FROM drill
