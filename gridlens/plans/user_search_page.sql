-- Page 2 (size 10) of customers whose yc_id or meter_id contains '8'.
WITH matches AS (
    SELECT *, row_number() OVER (ORDER BY yc_id) AS n
    FROM user_data WHERE lower(yc_id) LIKE '%8%' OR lower(meter_id) LIKE '%8%'
)
SELECT CAST(n AS INTEGER) AS id, yc_id, meter_id, build_date, trade_code, elec_type_code, cons_sort_code,
       volt_code, contract_cap, userpoint_x, userpoint_y, cluster_type, total_value,
       (SELECT count(*) FROM matches) AS total,
       CAST(ceil((SELECT count(*) FROM matches) / 10.0) AS INTEGER) AS total_pages
FROM matches WHERE n BETWEEN 11 AND 20
