-- The daily export read back: every row as stored, empty text and NaN as NULL.
SELECT nullif(yc_id, '') AS yc_id, nullif(data_date, '') AS data_date,
       CASE WHEN NOT isnan(pap_r) THEN pap_r END AS pap_r, CASE WHEN NOT isnan(pap_r1) THEN pap_r1 END AS pap_r1,
       CASE WHEN NOT isnan(pap_r2) THEN pap_r2 END AS pap_r2
FROM user_daily
