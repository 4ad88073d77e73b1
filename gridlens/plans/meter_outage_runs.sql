-- Runs of days without a reading per meter, with the usage booked on the day after.
WITH distinct_rows AS (SELECT DISTINCT * FROM meter_readings_wide),
meters AS (
    SELECT * FROM distinct_rows QUALIFY count(*) OVER (PARTITION BY yc_id, cons_id, mp_id) = 1
), long AS (
    SELECT yc_id, cons_id, mp_id, level1, CAST(strptime(day, 'v%Y_%m_%d') AS DATE) AS d,
           CASE WHEN NOT isnan(cell) AND cell <> 0 THEN cell END AS reading
    FROM (FROM meters UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^v[0-9]{4}_[0-9]{2}_[0-9]{2}$'))))
), filled AS (
    SELECT *, coalesce(last_value(reading IGNORE NULLS) OVER w, 0) AS now,
           d - CAST(row_number() OVER (PARTITION BY yc_id, cons_id, mp_id, reading IS NULL ORDER BY d) AS INTEGER) AS run
    FROM long WINDOW w AS (PARTITION BY yc_id, cons_id, mp_id ORDER BY d)
), runs AS (
    SELECT yc_id, cons_id, mp_id, level1, min(d) AS first_date, max(d) AS last_date, CAST(count(*) AS INTEGER) AS days, any_value(now) AS held
    FROM filled WHERE reading IS NULL GROUP BY yc_id, cons_id, mp_id, level1, run
)
SELECT r.yc_id, r.cons_id, r.mp_id, r.level1, first_date, last_date, days, CASE WHEN l.d IS NOT NULL THEN greatest(l.reading - held, 0) END AS catch_up
FROM runs r LEFT JOIN long l ON l.yc_id IS NOT DISTINCT FROM r.yc_id AND l.cons_id IS NOT DISTINCT FROM r.cons_id
                            AND l.mp_id IS NOT DISTINCT FROM r.mp_id AND l.d = r.last_date + 1
