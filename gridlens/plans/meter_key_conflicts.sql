-- Meters whose key has more than one distinct row, with distinct and total row counts.
WITH per_row AS (
    SELECT *, count(*) AS copies FROM meter_readings_wide GROUP BY ALL
)
SELECT yc_id, cons_id, mp_id, count(*) AS distinct_rows, CAST(sum(copies) AS BIGINT) AS total_rows
FROM per_row
GROUP BY yc_id, cons_id, mp_id
HAVING count(*) >= 2
