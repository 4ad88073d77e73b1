-- Each series cleaned: zeros as gaps, interpolated by position, edges filled.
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
)
SELECT * FROM cleaned
