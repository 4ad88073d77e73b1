-- Monthly usage per industry and sub-industry, and the growth of its daily mean.
WITH long AS (
    FROM meter_usage_wide UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), facts AS (
    SELECT coalesce(trim(level1), '未知') AS level1, trim(trade_code) AS trade_code,
           CAST(date_trunc('month', strptime(day, 'v%Y_%m_%d')) AS DATE) AS month,
           CASE WHEN cell IS NULL OR isnan(cell) THEN 0.0 ELSE cell END AS daily_usage
    FROM long
), usage AS (
    SELECT 1 AS level, level1 AS name, month, round(sum(daily_usage), 2) AS usage FROM facts GROUP BY 2, 3
    UNION ALL
    SELECT 2, trade_code, month, round(sum(daily_usage), 2) FROM facts WHERE trade_code <> '' GROUP BY 2, 3
), means AS (
    SELECT *, usage / day(last_day(month)) AS a,
           lag(usage / day(last_day(month))) OVER (PARTITION BY level, name ORDER BY month) AS b FROM usage
)
SELECT level, name, month, usage, CASE WHEN b = 0 THEN 0 ELSE (a - b) / b * 100 END AS growth_rate FROM means
