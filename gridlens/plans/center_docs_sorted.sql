-- Stored centre documents with dates and curves in chronological order.
WITH pts AS (
    SELECT run_id, j.j AS j, CAST(strptime(dates[j.j], '%Y/%m/%d') AS DATE) AS d
    FROM center_docs, range(1, len(dates) + 1) j(j)
), ord AS (
    SELECT run_id, list(j ORDER BY d, j) AS perm, list(strftime(d, '%Y/%m/%d') ORDER BY d, j) AS dates
    FROM pts GROUP BY run_id
), curves AS (
    SELECT c.run_id, s.s AS s, list(c.centers[s.s][p.p] ORDER BY p.i) AS curve
    FROM center_docs c JOIN ord o USING (run_id), range(1, len(c.centers) + 1) s(s),
         (SELECT run_id, unnest(perm) AS p, generate_subscripts(perm, 1) AS i FROM ord) p
    WHERE p.run_id = c.run_id
    GROUP BY c.run_id, s.s
)
SELECT c.run_id, o.dates, (SELECT list(curve ORDER BY s) FROM curves WHERE curves.run_id = c.run_id) AS centers, c.counts
FROM center_docs c JOIN ord o USING (run_id)
