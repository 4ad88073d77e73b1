-- Monthly peak and valley usage of each stored customer segment.
WITH facts AS (
    SELECT trim(yc_id) AS yc_id,
           CASE WHEN regexp_full_match(trim(data_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                  OR regexp_full_match(trim(data_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(replace(trim(data_date), '-', '/'), '%Y/%m/%d') AS DATE) END AS data_date,
           CASE WHEN NOT isnan(pap_r1) THEN pap_r1 END AS pap_r1, CASE WHEN NOT isnan(pap_r2) THEN pap_r2 END AS pap_r2
    FROM user_daily
), segments AS (
    SELECT trim(yc_id) AS yc_id, arg_max(try_cast(trim(cluster) AS INTEGER), row_no) AS cluster
    FROM user_cluster WHERE trim(yc_id) <> '' AND regexp_full_match(trim(cluster), '[0-9]+') GROUP BY 1
)
SELECT cluster, CAST(date_trunc('month', data_date) AS DATE) AS month, count(DISTINCT yc_id) AS customers,
       sum(pap_r1) AS peak, sum(pap_r2) AS valley,
       CASE WHEN sum(pap_r1) + sum(pap_r2) <> 0 THEN 100 * sum(pap_r1) / (sum(pap_r1) + sum(pap_r2)) END AS peak_percent
FROM facts LEFT JOIN segments USING (yc_id)
WHERE yc_id <> '' AND data_date IS NOT NULL AND pap_r1 IS NOT NULL AND pap_r2 IS NOT NULL
GROUP BY 1, 2
