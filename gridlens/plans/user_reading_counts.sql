-- Each daily fact with its customer's non-NULL reading count and stored segment.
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
), assignments AS (
    SELECT trim(yc_id) AS yc_id, arg_max(CAST(trim(cluster) AS INTEGER), row_no) AS cluster
    FROM user_cluster
    WHERE trim(yc_id) <> '' AND regexp_full_match(trim(cluster), '[0-9]+')
    GROUP BY trim(yc_id)
), counts AS (
    SELECT yc_id, CAST(count(pap_r) AS INTEGER) AS n FROM facts GROUP BY yc_id
)
SELECT f.yc_id, f.data_date, f.pap_r, f.pap_r1, f.pap_r2, c.n AS sum, a.cluster
FROM facts f JOIN counts c ON c.yc_id = f.yc_id LEFT JOIN assignments a ON a.yc_id = f.yc_id
