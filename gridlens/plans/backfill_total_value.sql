-- Customer table with each total copied from the daily facts.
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
), totals AS (
    SELECT yc_id, sum(pap_r) AS s, count(pap_r) AS n FROM facts GROUP BY yc_id
)
SELECT u.yc_id, u.meter_id, u.build_date, u.trade_code, u.elec_type_code, u.cons_sort_code,
       u.volt_code, u.contract_cap, u.userpoint_x, u.userpoint_y, u.cluster_type,
       CASE WHEN t.n > 0 THEN t.s ELSE u.total_value END AS total_value
FROM user_data u LEFT JOIN totals t ON t.yc_id = u.yc_id
