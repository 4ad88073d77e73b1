-- Customer table after merging the upload batch.
WITH t AS (
    SELECT row_no, yc_id AS raw_yc_id,
           nullif(trim(yc_id), '') AS yc_id, nullif(trim(meter_id), '') AS meter_id,
           nullif(trim(build_date), '') AS build_date, nullif(trim(trade_code), '') AS trade_code,
           nullif(trim(elec_type_code), '') AS elec_type_code, nullif(trim(cons_sort_code), '') AS cons_sort_code,
           nullif(trim(volt_code), '') AS volt_code, nullif(trim(contract_cap), '') AS contract_cap,
           nullif(trim(userpoint_x), '') AS userpoint_x, nullif(trim(userpoint_y), '') AS userpoint_y
    FROM user_import
), tagged AS (
    SELECT *, CASE WHEN yc_id IS NULL OR lower(yc_id) = 'nan' THEN 'missing_key'
                   WHEN (contract_cap IS NOT NULL AND NOT regexp_full_match(contract_cap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                     OR (userpoint_x IS NOT NULL AND NOT regexp_full_match(userpoint_x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                     OR (userpoint_y IS NOT NULL AND NOT regexp_full_match(userpoint_y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                   THEN 'bad_number' END AS reason
    FROM t
), accepted AS (
    SELECT row_no, yc_id, meter_id,
           CASE WHEN regexp_full_match(build_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                  OR regexp_full_match(build_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                THEN CAST(try_strptime(replace(regexp_extract(build_date, '^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}'), '-', '/'), '%Y/%m/%d') AS DATE)
           END AS build_date,
           trade_code, elec_type_code, cons_sort_code, volt_code,
           CAST(contract_cap AS DOUBLE) AS contract_cap, CAST(userpoint_x AS DOUBLE) AS userpoint_x,
           CAST(userpoint_y AS DOUBLE) AS userpoint_y
    FROM tagged WHERE reason IS NULL
), latest AS (
    SELECT yc_id,
           arg_max(meter_id, row_no) FILTER (WHERE meter_id IS NOT NULL) AS meter_id,
           arg_max(build_date, row_no) FILTER (WHERE build_date IS NOT NULL) AS build_date,
           arg_max(trade_code, row_no) FILTER (WHERE trade_code IS NOT NULL) AS trade_code,
           arg_max(elec_type_code, row_no) FILTER (WHERE elec_type_code IS NOT NULL) AS elec_type_code,
           arg_max(cons_sort_code, row_no) FILTER (WHERE cons_sort_code IS NOT NULL) AS cons_sort_code,
           arg_max(volt_code, row_no) FILTER (WHERE volt_code IS NOT NULL) AS volt_code,
           arg_max(contract_cap, row_no) FILTER (WHERE contract_cap IS NOT NULL) AS contract_cap,
           arg_max(userpoint_x, row_no) FILTER (WHERE userpoint_x IS NOT NULL) AS userpoint_x,
           arg_max(userpoint_y, row_no) FILTER (WHERE userpoint_y IS NOT NULL) AS userpoint_y
    FROM accepted GROUP BY yc_id
)
SELECT coalesce(u.yc_id, l.yc_id) AS yc_id,
       coalesce(l.meter_id, u.meter_id) AS meter_id,
       coalesce(l.build_date, u.build_date) AS build_date,
       coalesce(l.trade_code, u.trade_code) AS trade_code,
       coalesce(l.elec_type_code, u.elec_type_code) AS elec_type_code,
       coalesce(l.cons_sort_code, u.cons_sort_code) AS cons_sort_code,
       coalesce(l.volt_code, u.volt_code) AS volt_code,
       coalesce(l.contract_cap, u.contract_cap) AS contract_cap,
       coalesce(l.userpoint_x, u.userpoint_x) AS userpoint_x,
       coalesce(l.userpoint_y, u.userpoint_y) AS userpoint_y,
       u.cluster_type, u.total_value
FROM user_data u FULL JOIN latest l ON l.yc_id = u.yc_id
