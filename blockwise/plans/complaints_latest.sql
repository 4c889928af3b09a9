-- complaints_latest: DuckDB statement of the query's result over the raw tables.
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(rpt_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN CAST(try_strptime(rpt_dt, '%m/%d/%Y') AS DATE) END AS rd
    FROM complaints
),
k AS (SELECT *, (rd IS NOT NULL) AS ok FROM r),
best AS (SELECT cmplnt_num, max(ok) AS bok FROM k GROUP BY cmplnt_num),
best2 AS (SELECT k.cmplnt_num, b.bok, max(k.rd) AS brd FROM k JOIN best b ON k.cmplnt_num = b.cmplnt_num AND k.ok = b.bok GROUP BY k.cmplnt_num, b.bok)
SELECT DISTINCT k.* EXCLUDE (rd, ok) FROM k JOIN best2 b ON k.cmplnt_num = b.cmplnt_num AND k.ok = b.bok
    AND (k.rd = b.brd OR (k.rd IS NULL AND b.brd IS NULL))
