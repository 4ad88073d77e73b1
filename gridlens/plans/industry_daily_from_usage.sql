-- Daily totals per industry from uploaded usage after smoothing the two outage day pairs.
WITH pairs AS (
    SELECT *,
           CASE WHEN isnan(v2021_01_10) OR isnan(v2021_01_11) THEN NULL
                ELSE (v2021_01_10 + v2021_01_11) / 2 END AS p1,
           CASE WHEN isnan(v2021_01_17) OR isnan(v2021_01_18) THEN NULL
                ELSE (v2021_01_17 + v2021_01_18) / 2 END AS p2
    FROM meter_usage_wide
), smoothed AS (
    SELECT * EXCLUDE (p1, p2) REPLACE (p1 AS v2021_01_10, p1 AS v2021_01_11, p2 AS v2021_01_17, p2 AS v2021_01_18)
    FROM pairs
), long AS (
    FROM smoothed UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
)
SELECT level1, CAST(strptime(day, 'v%Y_%m_%d') AS DATE) AS data_date,
       sum(CASE WHEN cell IS NULL OR isnan(cell) OR cell < 0 THEN 0.0 ELSE cell END) AS total_power
FROM long
GROUP BY level1, data_date
