-- The fact table after clearing: no rows, nine fact columns.
SELECT CAST(NULL AS VARCHAR) AS elec_type_code, CAST(NULL AS VARCHAR) AS level1,
       CAST(NULL AS VARCHAR) AS trade_code, CAST(NULL AS VARCHAR) AS cons_sort_code,
       CAST(NULL AS VARCHAR) AS yc_id, CAST(NULL AS VARCHAR) AS cons_id, CAST(NULL AS VARCHAR) AS mp_id,
       CAST(NULL AS DATE) AS data_date, CAST(NULL AS DOUBLE) AS daily_usage
WHERE false
