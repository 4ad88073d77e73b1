-- Customer table with segment ids from the newest valid stored assignment.
WITH assignments AS (
    SELECT trim(yc_id) AS yc_id, arg_max(CAST(trim(cluster) AS INTEGER), row_no) AS cluster
    FROM user_cluster
    WHERE trim(yc_id) <> '' AND regexp_full_match(trim(cluster), '[0-9]+')
    GROUP BY trim(yc_id)
)
SELECT u.yc_id, u.meter_id, u.build_date, u.trade_code, u.elec_type_code, u.cons_sort_code,
       u.volt_code, u.contract_cap, u.userpoint_x, u.userpoint_y,
       coalesce(a.cluster, u.cluster_type) AS cluster_type, u.total_value
FROM user_data u LEFT JOIN assignments a ON a.yc_id = u.yc_id
