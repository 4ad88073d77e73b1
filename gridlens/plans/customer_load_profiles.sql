-- One load curve per customer over the shared date axis.
WITH raw AS (
    SELECT *, trim(yc_id) AS k, trim(data_date) AS d FROM user_daily
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                     OR regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN CAST(try_strptime(replace(d, '-', '/'), '%Y/%m/%d') AS DATE) END AS day
    FROM raw
), facts AS (
    SELECT k AS yc_id, day AS data_date,
           CASE WHEN isnan(pap_r) THEN NULL ELSE pap_r END AS pap_r,
           CASE WHEN isnan(pap_r1) THEN NULL ELSE pap_r1 END AS pap_r1,
           CASE WHEN isnan(pap_r2) THEN NULL ELSE pap_r2 END AS pap_r2
    FROM parsed WHERE k IS NOT NULL AND k <> '' AND day IS NOT NULL
), axis AS (
    SELECT data_date, CAST(row_number() OVER (ORDER BY data_date) - 1 AS INTEGER) AS day_index
    FROM (SELECT DISTINCT data_date FROM facts)
), sums AS (
    SELECT yc_id, data_date, coalesce(sum(pap_r), 0.0) AS v FROM facts GROUP BY yc_id, data_date
), customers AS (
    SELECT DISTINCT yc_id FROM facts
), grid AS (
    SELECT c.yc_id, a.day_index, coalesce(s.v, 0.0) AS v
    FROM customers c CROSS JOIN axis a LEFT JOIN sums s ON s.yc_id = c.yc_id AND s.data_date = a.data_date
)
SELECT yc_id, list(v ORDER BY day_index) AS profile FROM grid GROUP BY yc_id
