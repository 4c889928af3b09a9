-- complaint_distinct_counts: DuckDB statement of the query's result over the raw tables.
SELECT col AS "column", CAST(count(*) AS BIGINT) AS distinct_count FROM (
SELECT DISTINCT 'cmplnt_num' AS col, CAST("cmplnt_num" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'addr_pct_cd' AS col, CAST("addr_pct_cd" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'boro_nm' AS col, CAST("boro_nm" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'cmplnt_fr_dt' AS col, CAST("cmplnt_fr_dt" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'cmplnt_fr_tm' AS col, CAST("cmplnt_fr_tm" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'cmplnt_to_dt' AS col, CAST("cmplnt_to_dt" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'cmplnt_to_tm' AS col, CAST("cmplnt_to_tm" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'crm_atpt_cptd_cd' AS col, CAST("crm_atpt_cptd_cd" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'hadevelopt' AS col, CAST("hadevelopt" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'housing_psa' AS col, CAST("housing_psa" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'jurisdiction_code' AS col, CAST("jurisdiction_code" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'juris_desc' AS col, CAST("juris_desc" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'ky_cd' AS col, CAST("ky_cd" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'law_cat_cd' AS col, CAST("law_cat_cd" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'loc_of_occur_desc' AS col, CAST("loc_of_occur_desc" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'ofns_desc' AS col, CAST("ofns_desc" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'parks_nm' AS col, CAST("parks_nm" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'patrol_boro' AS col, CAST("patrol_boro" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'pd_cd' AS col, CAST("pd_cd" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'pd_desc' AS col, CAST("pd_desc" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'prem_typ_desc' AS col, CAST("prem_typ_desc" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'rpt_dt' AS col, CAST("rpt_dt" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'station_name' AS col, CAST("station_name" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'susp_age_group' AS col, CAST("susp_age_group" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'susp_race' AS col, CAST("susp_race" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'susp_sex' AS col, CAST("susp_sex" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'transit_district' AS col, CAST("transit_district" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'vic_age_group' AS col, CAST("vic_age_group" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'vic_race' AS col, CAST("vic_race" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'vic_sex' AS col, CAST("vic_sex" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'x_coord_cd' AS col, CAST("x_coord_cd" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'y_coord_cd' AS col, CAST("y_coord_cd" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'latitude' AS col, CAST("latitude" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'longitude' AS col, CAST("longitude" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'lat_lon' AS col, CAST("lat_lon" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'geo_point' AS col, CAST("geo_point" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'zip_code' AS col, CAST("zip_code" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'community_district' AS col, CAST("community_district" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'borough_code' AS col, CAST("borough_code" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'council_district' AS col, CAST("council_district" AS VARCHAR) AS v FROM complaints
  UNION SELECT DISTINCT 'precinct_area' AS col, CAST("precinct_area" AS VARCHAR) AS v FROM complaints
) GROUP BY col
