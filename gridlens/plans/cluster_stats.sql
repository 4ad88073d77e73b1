-- Customers and share per stored segment id, NULL included.
SELECT cluster_type, CASE cluster_type WHEN 0 THEN '中能耗常规型' WHEN 1 THEN '低能耗平稳型' WHEN 2 THEN '高能耗波动型' ELSE '未分类' END AS type, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM user_data GROUP BY cluster_type
