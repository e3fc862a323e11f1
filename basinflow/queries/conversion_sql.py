"""DuckDB reference SQL for the conversion queries."""

from basinflow.queries.common_sql import (
    ARCHIVE,
    ATTRIBUTES,
    EXCLUDED_STATIONS,
    ENTRIES,
    VALIDATION_FAILURES,
    FINISHED_SAMPLES,
    RDRS_OWN_VARIABLES,
    avg_columns_sql,
    nan_to_null_sql,
)

_RDRS_SELECTED_VARIABLES = ("rdrs_v2_1_a_pr0_sfc", "rdrs_v2_1_p_tt_1_5m", "e", "phi")

TRAINING_TABLE = f"""
WITH {FINISHED_SAMPLES}, {VALIDATION_FAILURES}, {EXCLUDED_STATIONS}, {ENTRIES},
era5_days AS (
    SELECT country, station_id, date, coalesce(sum(mtpr), if(bool_or(is_daily), NULL, 0)) AS mtpr,
           {avg_columns_sql("msdwswrf", "msdwlwrf", "msnswrf", "msnlwrf", "mper", "t")},
           max(t) AS t_max_era5, min(t) AS t_min_era5, {avg_columns_sql("u", "v", "q", "sp")},
           avg(e) AS e_era5, {avg_columns_sql("rh", "w")}, avg(phi) AS phi_era5
    FROM era5 JOIN cadence USING (country, station_id) WHERE source = 'ERA5' GROUP BY ALL),
em_earth_days AS (
    SELECT country, station_id, date, coalesce(sum(prcp), if(bool_or(is_daily), NULL, 0)) AS prcp_em_earth,
           avg(tmean) AS tmean, max(tmean) AS tmean_max, min(tmean) AS tmean_min
    FROM em_earth JOIN cadence USING (country, station_id) WHERE source = 'EM_Earth' GROUP BY ALL),
rdrs_days AS (
    SELECT country, station_id, date, {avg_columns_sql(*RDRS_OWN_VARIABLES)},
           avg(e) AS e_rdrs, avg(pet) AS pet_rdrs, avg(phi) AS phi_rdrs
    FROM rdrs GROUP BY ALL),
daymet_days AS (
    SELECT country, station_id, date, coalesce(sum(prcp), if(bool_or(is_daily), NULL, 0)) AS prcp_daymet,
           {avg_columns_sql("tmax", "tmin", "srad", "vp", "dayl")}, avg(pet) AS pet_daymet
    FROM daymet JOIN cadence USING (country, station_id) WHERE source = 'daymet' GROUP BY ALL)
SELECT * FROM era5_days
FULL JOIN em_earth_days USING (country, station_id, date)
FULL JOIN rdrs_days USING (country, station_id, date)
FULL JOIN daymet_days USING (country, station_id, date)
JOIN midnights USING (country, station_id, date)
JOIN sound USING (country, station_id)
WHERE country IN ('USA', 'CAN') AND station_id NOT IN (FROM barred)"""

TRAINING_TABLE_TWO_SOURCES = f"""
WITH {VALIDATION_FAILURES}, {EXCLUDED_STATIONS}, {ENTRIES},
rdrs_days AS (
    SELECT country, station_id, ts::DATE AS date, {avg_columns_sql(*_RDRS_SELECTED_VARIABLES)},
           avg(pet) AS pet_rdrs, avg(latitude) AS latitude_rdrs
    FROM (SELECT * REPLACE ({nan_to_null_sql(*_RDRS_SELECTED_VARIABLES, "pet", "latitude")}) FROM rdrs_forcing)
    WHERE NOT contains(file_name, '.tmp') GROUP BY ALL),
daymet_days AS (
    SELECT country, station_id, ts::DATE AS date, coalesce(sum(prcp), if(bool_or(is_daily), NULL, 0)) AS prcp,
           {avg_columns_sql("tmax", "tmin")}, avg(pet) AS pet_daymet, avg(latitude) AS latitude_daymet
    FROM (SELECT * REPLACE ({nan_to_null_sql("prcp", "tmax", "tmin", "pet", "latitude")}) FROM daymet_forcing)
    JOIN cadence USING (country, station_id)
    WHERE source = 'daymet' AND NOT contains(file_name, '.tmp') GROUP BY ALL),
chosen AS (
    SELECT country, station_id FROM faults WHERE source IN ('RDRS', 'daymet') GROUP BY ALL HAVING count(reason) = 0
    INTERSECT
    SELECT country, station_id FROM entries GROUP BY ALL
    HAVING count(q_obs_is_ice_affected) > 0 AND count(q_obs_is_estimated_value) > 0),
targets AS (
    SELECT country, station_id, ts::DATE AS date, q_obs, q_obs_is_ice_affected, q_obs_is_estimated_value
    FROM first_entries WHERE ts = ts::DATE)
SELECT * FROM rdrs_days
FULL JOIN daymet_days USING (country, station_id, date)
JOIN targets USING (country, station_id, date)
JOIN chosen USING (country, station_id)
WHERE country IN ('USA', 'CAN') AND station_id NOT IN (FROM barred)"""

SCAN_BASIN_CSVS = TRAINING_TABLE

REJECTED_BASINS = f"""
WITH {VALIDATION_FAILURES}, {ARCHIVE},
checked AS (SELECT * FROM folders WHERE country IN ('USA', 'CAN'))
SELECT country, station_id, 'all' AS source, 'source_count' AS reason
FROM checked LEFT JOIN present USING (country, station_id)
GROUP BY country, station_id HAVING count(present.source) NOT IN (1, 4)
UNION ALL
SELECT *, 'all', 'no_observations' FROM checked ANTI JOIN flow_observations USING (country, station_id)
UNION ALL
SELECT * FROM checked JOIN faults USING (country, station_id) WHERE reason IS NOT NULL"""

BASIN_CSV_ROUND_TRIP = f"WITH {ENTRIES} SELECT * FROM midnights"

WRITE_BASIN_CSVS = f"""
WITH {FINISHED_SAMPLES}
SELECT country, station_id, country || '_daymet/' || station_id || '.csv' AS file_path,
       count(DISTINCT date) AS n_rows
FROM daymet GROUP BY ALL"""

COPY_ATTRIBUTES = f"""
WITH {ATTRIBUTES}
SELECT * REPLACE (
    nullif(country, '') AS country, nullif(station_id, '') AS station_id,
    nullif(station_name, '') AS station_name, nullif(downstream_id, '') AS downstream_id,
    nullif(remarks, '') AS remarks)
FROM attribute_rows"""
