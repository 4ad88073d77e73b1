-- Stored centre documents as rows per document, segment and day.
WITH pts AS (
    SELECT d.run_id, CAST(s.s - 1 AS INTEGER) AS cluster,
           CAST(strptime(d.dates[j.j], '%Y/%m/%d') AS DATE) AS data_date,
           d.centers[s.s][j.j] AS value, CAST(d.counts[s.s] AS BIGINT) AS size
    FROM center_docs d, range(1, len(d.centers) + 1) s(s), range(1, len(d.dates) + 1) j(j)
)
SELECT run_id, cluster, data_date,
       CAST(row_number() OVER (PARTITION BY run_id, cluster ORDER BY data_date) - 1 AS INTEGER) AS day_index,
       value, size
FROM pts
