-- Per-customer totals over all accepted daily facts: the state a complete stream run ends in.
WITH raw AS (
    SELECT *, trim(yc_id) AS k, trim(data_date) AS d FROM user_daily
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                     OR regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN CAST(try_strptime(replace(d, '-', '/'), '%Y/%m/%d') AS DATE) END AS day
    FROM raw
), facts AS (
    SELECT k AS yc_id, day AS data_date,
           CASE WHEN isnan(pap_r) THEN NULL ELSE pap_r END AS pap_r
    FROM parsed WHERE k IS NOT NULL AND k <> '' AND day IS NOT NULL
)
SELECT yc_id, count(*) AS rows, count(pap_r) AS readings, sum(pap_r) AS total,
       min(data_date) AS first_date, max(data_date) AS last_date
FROM facts
GROUP BY yc_id
