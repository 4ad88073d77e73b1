-- Each customer's stored segment id with its label.
SELECT yc_id, cluster_type, CASE cluster_type WHEN 0 THEN '中能耗常规型' WHEN 1 THEN '低能耗平稳型' WHEN 2 THEN '高能耗波动型' ELSE '未分类' END AS type FROM user_data
