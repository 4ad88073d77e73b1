-- Each sub-industry's share of its parent industry's account counts.
WITH long AS (
    FROM meter_usage_wide UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), facts AS (
    SELECT coalesce(trim(level1), '未知') AS level1, trim(trade_code) AS trade_code,
           coalesce(trim(yc_id), '0') AS yc_id
    FROM long
), counts AS (
    SELECT trade_code AS name, level1 AS parent, count(DISTINCT yc_id) AS count
    FROM facts WHERE trade_code IS NOT NULL AND trade_code <> ''
    GROUP BY trade_code, level1
)
SELECT name, parent, count, 100.0 * count / sum(count) OVER (PARTITION BY parent) AS percent FROM counts
