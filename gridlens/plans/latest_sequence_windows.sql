-- The last 30 served values of each series with at least 30 dates.
WITH h AS (
    SELECT area_code, level1, data_date, round(coalesce(total_power, 0.0), 2) AS value
    FROM (SELECT DISTINCT * FROM industry_series)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area_code, level1 ORDER BY data_date DESC) AS rn,
           count(*) OVER (PARTITION BY area_code, level1) AS n
    FROM h
)
SELECT area_code, level1, max(data_date) AS last_date, list(value ORDER BY data_date) AS x
FROM ranked WHERE rn <= 30 AND n >= 30 GROUP BY area_code, level1
