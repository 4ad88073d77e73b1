-- Calendar, lag and rolling features per series and day.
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
)
SELECT * FROM features
