-- Forest features z-scored with each series' training statistics.
WITH s AS (
    SELECT DISTINCT * FROM industry_series
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY area_code, level1 ORDER BY data_date) AS pos FROM s
), points AS (
    SELECT *, CASE WHEN total_power IS NOT NULL AND total_power <> 0 THEN pos END AS vp,
              CASE WHEN total_power IS NOT NULL AND total_power <> 0 THEN total_power END AS vv
    FROM numbered
), around AS (
    SELECT *,
           last_value(vp IGNORE NULLS) OVER (PARTITION BY area_code, level1 ORDER BY data_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ap,
           last_value(vv IGNORE NULLS) OVER (PARTITION BY area_code, level1 ORDER BY data_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS av,
           first_value(vp IGNORE NULLS) OVER (PARTITION BY area_code, level1 ORDER BY data_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bp,
           first_value(vv IGNORE NULLS) OVER (PARTITION BY area_code, level1 ORDER BY data_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bv
    FROM points
), cleaned AS (
    SELECT area_code, level1, data_date, total_power,
           CASE WHEN ap IS NOT NULL AND bp IS NOT NULL AND ap = bp THEN av
                WHEN ap IS NOT NULL AND bp IS NOT NULL THEN av + (bv - av) * (pos - ap) / (bp - ap)
                WHEN bp IS NOT NULL THEN bv ELSE av END AS value
    FROM around
), raw_features AS (
    SELECT area_code, level1, data_date,
           CAST(isodow(data_date) - 1 AS INTEGER) AS day_of_week,
           CAST(CASE WHEN isodow(data_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
           CAST(month(data_date) AS INTEGER) AS month, CAST(day(data_date) AS INTEGER) AS day_of_month,
           lag(value, 1) OVER (PARTITION BY area_code, level1 ORDER BY data_date) AS lag_1, lag(value, 2) OVER (PARTITION BY area_code, level1 ORDER BY data_date) AS lag_2,
           lag(value, 3) OVER (PARTITION BY area_code, level1 ORDER BY data_date) AS lag_3, lag(value, 7) OVER (PARTITION BY area_code, level1 ORDER BY data_date) AS lag_7,
           CASE WHEN count(value) OVER (PARTITION BY area_code, level1 ORDER BY data_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(value) OVER (PARTITION BY area_code, level1 ORDER BY data_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_mean_7,
           CASE WHEN count(value) OVER (PARTITION BY area_code, level1 ORDER BY data_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN stddev_samp(value) OVER (PARTITION BY area_code, level1 ORDER BY data_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_std_7,
           value AS target
    FROM cleaned
), features AS (
    SELECT * FROM raw_features
    WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_7 IS NOT NULL
      AND rolling_mean_7 IS NOT NULL AND rolling_std_7 IS NOT NULL AND target IS NOT NULL
), split AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY area_code, level1 ORDER BY data_date) <= (count(*) OVER (PARTITION BY area_code, level1) * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM features
), train_stats AS (
    SELECT area_code, level1,
           avg(day_of_week) FILTER (WHERE split = 'train') AS m_day_of_week, stddev_pop(day_of_week) FILTER (WHERE split = 'train') AS s_day_of_week,
           avg(is_weekend) FILTER (WHERE split = 'train') AS m_is_weekend, stddev_pop(is_weekend) FILTER (WHERE split = 'train') AS s_is_weekend,
           avg(month) FILTER (WHERE split = 'train') AS m_month, stddev_pop(month) FILTER (WHERE split = 'train') AS s_month,
           avg(day_of_month) FILTER (WHERE split = 'train') AS m_day_of_month, stddev_pop(day_of_month) FILTER (WHERE split = 'train') AS s_day_of_month,
           avg(lag_1) FILTER (WHERE split = 'train') AS m_lag_1, stddev_pop(lag_1) FILTER (WHERE split = 'train') AS s_lag_1,
           avg(lag_2) FILTER (WHERE split = 'train') AS m_lag_2, stddev_pop(lag_2) FILTER (WHERE split = 'train') AS s_lag_2,
           avg(lag_3) FILTER (WHERE split = 'train') AS m_lag_3, stddev_pop(lag_3) FILTER (WHERE split = 'train') AS s_lag_3,
           avg(lag_7) FILTER (WHERE split = 'train') AS m_lag_7, stddev_pop(lag_7) FILTER (WHERE split = 'train') AS s_lag_7,
           avg(rolling_mean_7) FILTER (WHERE split = 'train') AS m_rolling_mean_7, stddev_pop(rolling_mean_7) FILTER (WHERE split = 'train') AS s_rolling_mean_7,
           avg(rolling_std_7) FILTER (WHERE split = 'train') AS m_rolling_std_7, stddev_pop(rolling_std_7) FILTER (WHERE split = 'train') AS s_rolling_std_7
    FROM split GROUP BY area_code, level1
)
SELECT f.area_code, f.level1, f.data_date, f.split,
       (f.day_of_week - t.m_day_of_week) / CASE WHEN t.s_day_of_week = 0 THEN 1 ELSE t.s_day_of_week END AS day_of_week,
       (f.is_weekend - t.m_is_weekend) / CASE WHEN t.s_is_weekend = 0 THEN 1 ELSE t.s_is_weekend END AS is_weekend,
       (f.month - t.m_month) / CASE WHEN t.s_month = 0 THEN 1 ELSE t.s_month END AS month,
       (f.day_of_month - t.m_day_of_month) / CASE WHEN t.s_day_of_month = 0 THEN 1 ELSE t.s_day_of_month END AS day_of_month,
       (f.lag_1 - t.m_lag_1) / CASE WHEN t.s_lag_1 = 0 THEN 1 ELSE t.s_lag_1 END AS lag_1,
       (f.lag_2 - t.m_lag_2) / CASE WHEN t.s_lag_2 = 0 THEN 1 ELSE t.s_lag_2 END AS lag_2,
       (f.lag_3 - t.m_lag_3) / CASE WHEN t.s_lag_3 = 0 THEN 1 ELSE t.s_lag_3 END AS lag_3,
       (f.lag_7 - t.m_lag_7) / CASE WHEN t.s_lag_7 = 0 THEN 1 ELSE t.s_lag_7 END AS lag_7,
       (f.rolling_mean_7 - t.m_rolling_mean_7) / CASE WHEN t.s_rolling_mean_7 = 0 THEN 1 ELSE t.s_rolling_mean_7 END AS rolling_mean_7,
       (f.rolling_std_7 - t.m_rolling_std_7) / CASE WHEN t.s_rolling_std_7 = 0 THEN 1 ELSE t.s_rolling_std_7 END AS rolling_std_7,
       f.target
FROM split f JOIN train_stats t USING (area_code, level1)
