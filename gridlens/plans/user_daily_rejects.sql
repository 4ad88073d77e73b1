-- Rows of the daily readings export that the load rejects, with the reason.
SELECT yc_id, data_date,
       CASE WHEN trim(yc_id) IS NULL OR trim(yc_id) = '' THEN 'missing_key' ELSE 'bad_date' END AS reason
FROM user_daily
WHERE trim(yc_id) IS NULL OR trim(yc_id) = ''
   OR NOT coalesce((regexp_full_match(trim(data_date), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                    OR regexp_full_match(trim(data_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'))
                   AND try_strptime(replace(trim(data_date), '-', '/'), '%Y/%m/%d') IS NOT NULL, false)
