-- Series with at least 30 dates of history.
SELECT area_code, level1, count(DISTINCT data_date) AS n_points, count(DISTINCT data_date) >= 30 AS eligible
FROM industry_series GROUP BY area_code, level1
