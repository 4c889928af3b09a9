-- complaints_rejects: DuckDB statement of the query's result over the raw tables.
WITH j AS (
    SELECT c.*, p.neighborhood_label,
           CASE WHEN regexp_full_match(c.cmplnt_fr_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(c.cmplnt_fr_dt, '%m/%d/%Y') AS DATE) END AS d
    FROM complaints c LEFT JOIN precinct_areas p ON c.precinct_area = p.precinct
)
SELECT cmplnt_num, rpt_dt, reason FROM (
    SELECT cmplnt_num, rpt_dt,
        CASE
          WHEN boro_nm IS NULL OR cmplnt_fr_dt IS NULL OR law_cat_cd IS NULL
               OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
               OR zip_code IS NULL OR precinct_area IS NULL THEN 'null_field'
          WHEN d IS NULL THEN 'bad_date'
          WHEN d < DATE '2017-01-01' THEN 'before_cutoff'
          WHEN neighborhood_label IS NULL OR neighborhood_label = 'Unknown' THEN 'unknown_precinct'
        END AS reason
    FROM j
) WHERE reason IS NOT NULL
