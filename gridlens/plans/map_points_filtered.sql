-- Map points of segment 0 inside the viewport.
SELECT yc_id, userpoint_x AS lng, userpoint_y AS lat, cluster_type,
       CASE cluster_type WHEN 0 THEN '中能耗常规型' WHEN 1 THEN '低能耗平稳型' WHEN 2 THEN '高能耗波动型' ELSE '未分类' END AS type, round(total_value, 2) AS value
FROM user_data
WHERE userpoint_x IS NOT NULL AND userpoint_y IS NOT NULL
  AND cluster_type = 0 AND userpoint_x BETWEEN 121.5 AND 121.8 AND userpoint_y BETWEEN 31.0 AND 31.2
ORDER BY yc_id
LIMIT 1000
