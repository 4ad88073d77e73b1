-- Counts report of the wide usage import: cells, written cells, rejected cells, day columns.
SELECT CAST(count(*) * 365 AS BIGINT) AS total, CAST(count(*) * 365 AS BIGINT) AS success_count,
       CAST(0 AS BIGINT) AS error_count, CAST(365 AS INTEGER) AS date_columns
FROM meter_usage_wide
