-- Segment sizes and shares of each stored centre document.
SELECT run_id, CAST(i.i - 1 AS INTEGER) AS label_id,
       'Class ' || CAST(i.i - 1 AS VARCHAR) || ' - ' ||
       CASE i.i - 1 WHEN 0 THEN '中能耗常规型' WHEN 1 THEN '低能耗平稳型' WHEN 2 THEN '高能耗波动型' ELSE '未分类' END AS name,
       CAST(counts[i.i] AS BIGINT) AS value, 100.0 * counts[i.i] / list_sum(counts) AS percent
FROM center_docs, range(1, len(counts) + 1) i(i)
