-- profile_complaints: DuckDB statement of the query's result over the raw tables.
WITH clean_complaints AS (
    SELECT c.boro_nm, c.cmplnt_fr_dt, c.law_cat_cd, c.latitude, c.longitude, c.zip_code, c.precinct_area,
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
dv AS (
SELECT DISTINCT 'boro_nm' AS col, CAST(boro_nm AS VARCHAR) AS v FROM clean_complaints
UNION
SELECT DISTINCT 'cmplnt_fr_dt' AS col, CAST(cmplnt_fr_dt AS VARCHAR) AS v FROM clean_complaints
UNION
SELECT DISTINCT 'law_cat_cd' AS col, CAST(law_cat_cd AS VARCHAR) AS v FROM clean_complaints
UNION
SELECT DISTINCT 'latitude' AS col, CAST(latitude AS VARCHAR) AS v FROM clean_complaints
UNION
SELECT DISTINCT 'longitude' AS col, CAST(longitude AS VARCHAR) AS v FROM clean_complaints
UNION
SELECT DISTINCT 'zip_code' AS col, CAST(zip_code AS VARCHAR) AS v FROM clean_complaints
UNION
SELECT DISTINCT 'precinct_area' AS col, CAST(precinct_area AS VARCHAR) AS v FROM clean_complaints
UNION
SELECT DISTINCT 'binary_col' AS col, CAST(binary_col AS VARCHAR) AS v FROM clean_complaints
UNION
SELECT DISTINCT 'neighborhood_label' AS col, CAST(neighborhood_label AS VARCHAR) AS v FROM clean_complaints
)
SELECT '*' AS "column", 'count' AS statistic, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS DOUBLE) AS value FROM clean_complaints
UNION ALL SELECT col, 'distinct_count', NULL, CAST(count(*) AS DOUBLE) FROM dv GROUP BY col
UNION ALL SELECT col, 'distinct_value', v, CAST(NULL AS DOUBLE) FROM dv
