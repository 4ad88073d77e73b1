-- The 30 calendar days after each series' last date.
WITH last AS (SELECT area_code, level1, max(data_date) AS last_date FROM industry_series GROUP BY area_code, level1)
SELECT area_code, level1, CAST(t.step AS INTEGER) AS step, CAST(last_date + CAST(t.step AS INTEGER) AS DATE) AS data_date
FROM last, range(1, 31) t(step)
