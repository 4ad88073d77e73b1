-- Upload rows the merge rejects, with the reason.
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
)
SELECT row_no, raw_yc_id AS yc_id, reason FROM tagged WHERE reason IS NOT NULL
