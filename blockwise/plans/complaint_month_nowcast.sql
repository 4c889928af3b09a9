-- complaint_month_nowcast: DuckDB statement of the query's result over the raw tables.
WITH clean_complaints AS (
    SELECT c.rpt_dt, c.boro_nm, c.cmplnt_fr_dt, c.law_cat_cd, c.latitude, c.longitude, c.zip_code, c.precinct_area,
           CAST(CASE WHEN c.law_cat_cd = 'FELONY' THEN 1 ELSE 0 END AS INTEGER) AS binary_col,
           p.neighborhood_label
    FROM complaints c
    JOIN precinct_areas p ON c.precinct_area = p.precinct
    WHERE c.boro_nm IS NOT NULL AND c.cmplnt_fr_dt IS NOT NULL AND c.law_cat_cd IS NOT NULL
      AND c.latitude IS NOT NULL AND NOT isnan(c.latitude)
      AND c.longitude IS NOT NULL AND NOT isnan(c.longitude)
      AND c.zip_code IS NOT NULL AND c.precinct_area IS NOT NULL
      AND regexp_full_match(c.cmplnt_fr_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND CAST(try_strptime(c.cmplnt_fr_dt, '%m/%d/%Y') AS DATE) >= DATE '2017-01-01'
      AND p.neighborhood_label <> 'Unknown'
),
months AS (
    SELECT CAST(strptime(cmplnt_fr_dt, '%m/%d/%Y') AS DATE) AS offence,
           CASE WHEN regexp_full_match(rpt_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(rpt_dt, '%m/%d/%Y') AS DATE) END AS report
    FROM clean_complaints
),
delays AS (
    SELECT year(offence) * 12 + month(offence) AS m, year(report) * 12 + month(report) - year(offence) * 12 - month(offence) AS delay,
           strftime(offence, '%Y-%m') AS year_month
    FROM months WHERE year(report) * 12 + month(report) >= year(offence) * 12 + month(offence)
),
ends AS (SELECT max(m + delay) AS t, min(m) AS m0 FROM delays),
steps AS (SELECT unnest(range(0, t - m0)) AS d, t, m0 FROM ends),
growth AS (
    SELECT s.d, coalesce(count(*) FILTER (WHERE r.delay <= s.d + 1) / nullif(CAST(count(*) FILTER (WHERE r.delay <= s.d) AS DOUBLE), 0), 1) AS g
    FROM steps s LEFT JOIN delays r ON r.m + s.d + 1 <= s.t GROUP BY s.d
),
reported AS (SELECT year_month, m, count(*) AS reported_count FROM delays GROUP BY year_month, m)
SELECT year_month, reported_count,
       reported_count * coalesce((SELECT product(g) FROM growth, ends WHERE d >= t - r.m AND d < t - m0), 1) AS expected_count
FROM reported r
