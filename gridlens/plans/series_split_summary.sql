-- Length of each series and the extent of its test part.
WITH s AS (SELECT DISTINCT * FROM industry_series), split AS (
    SELECT area_code, level1, data_date, CASE WHEN row_number() OVER (PARTITION BY area_code, level1 ORDER BY data_date) <= (count(*) OVER (PARTITION BY area_code, level1) * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM s
)
SELECT area_code, level1, count(*) AS n_rows,
       count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       min(data_date) FILTER (WHERE split = 'test') AS first_test_date,
       max(data_date) FILTER (WHERE split = 'test') AS last_test_date
FROM split GROUP BY area_code, level1
