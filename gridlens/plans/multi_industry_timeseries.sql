-- Three requested industries on the union of their dates, zeros for gaps.
WITH long AS (
    FROM meter_usage_wide UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), facts AS (
    SELECT trim(elec_type_code) AS elec_type_code, coalesce(trim(level1), '未知') AS level1,
           trim(trade_code) AS trade_code, trim(cons_sort_code) AS cons_sort_code,
           coalesce(trim(yc_id), '0') AS yc_id, trim(cons_id) AS cons_id, trim(mp_id) AS mp_id,
           CAST(strptime(day, 'v%Y_%m_%d') AS DATE) AS data_date,
           CASE WHEN cell IS NULL OR isnan(cell) THEN 0.0 ELSE cell END AS daily_usage
    FROM long
), names AS (
    SELECT * FROM (VALUES ('制造业', 1), ('教育', 2), ('不存在的行业', 3)) AS t(name, position)
), sums AS (
    SELECT level1 AS name, data_date, sum(daily_usage) AS v FROM facts
    WHERE level1 IN (SELECT name FROM names) GROUP BY level1, data_date
), axis AS (SELECT DISTINCT data_date FROM sums)
SELECT n.name, n.position, a.data_date, round(coalesce(s.v, 0.0), 2) AS value
FROM names n CROSS JOIN axis a LEFT JOIN sums s ON s.name = n.name AND s.data_date = a.data_date
