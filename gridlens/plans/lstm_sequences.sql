-- 30-value windows with the next value as label, built within each split.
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
), scaled AS (
    SELECT area_code, level1, data_date, value,
           CASE WHEN max(value) OVER p = min(value) OVER p THEN 0.0
                ELSE (value - min(value) OVER p) / (max(value) OVER p - min(value) OVER p) END AS scaled,
           min(value) OVER p AS min_value, max(value) OVER p AS max_value
    FROM cleaned
    WINDOW p AS (PARTITION BY area_code, level1)
), with_split AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY area_code, level1 ORDER BY data_date) <= (count(*) OVER (PARTITION BY area_code, level1) * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM scaled
), windows AS (
    SELECT area_code, level1, split, data_date,
           list(scaled) OVER (PARTITION BY area_code, level1, split ORDER BY data_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x,
           count(scaled) OVER (PARTITION BY area_code, level1, split ORDER BY data_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n_x,
           scaled AS y, row_number() OVER (PARTITION BY area_code, level1, split ORDER BY data_date) AS rn
    FROM with_split
)
SELECT area_code, level1, split, data_date, x, y FROM windows WHERE rn > 30 AND n_x = 30 AND y IS NOT NULL
