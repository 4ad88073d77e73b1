-- First 80% of each series' dates as train, the rest as test.
WITH s AS (SELECT DISTINCT * FROM industry_series)
SELECT area_code, level1, data_date, CASE WHEN row_number() OVER (PARTITION BY area_code, level1 ORDER BY data_date) <= (count(*) OVER (PARTITION BY area_code, level1) * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM s
