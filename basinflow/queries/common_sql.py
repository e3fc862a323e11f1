"""CTEs shared by the DuckDB reference queries."""


def nan_to_null_sql(*columns: str) -> str:
    """Build a select list mapping NaN to null.

    Avoids `isnan`, which DuckDB evaluates from Parquet statistics that exclude NaN.
    """
    return ", ".join(
        f"if({column}::VARCHAR LIKE '%nan', NULL, {column}) AS {column}"
        for column in columns
    )


def avg_columns_sql(*columns: str) -> str:
    return ", ".join(f"avg({column}) AS {column}" for column in columns)


ERA5_VARIABLES = (
    "mtpr msdwswrf msdwlwrf msnswrf msnlwrf mper t u v q sp e rh w phi".split()
)
RDRS_OWN_VARIABLES = """
    rdrs_v2_1_a_pr0_sfc rdrs_v2_1_p_fb_sfc rdrs_v2_1_p_fi_sfc rdrs_v2_1_p_gz_sfc rdrs_v2_1_p_hr_1_5m
    rdrs_v2_1_p_hu_1_5m rdrs_v2_1_p_p0_sfc rdrs_v2_1_p_tt_1_5m rdrs_v2_1_p_uuc_10m rdrs_v2_1_p_uvc_10m
    rdrs_v2_1_p_vvc_10m""".split()
VARIABLES = {
    "ERA5": ERA5_VARIABLES,
    "EM_Earth": ["prcp", "tmean"],
    "RDRS": [*RDRS_OWN_VARIABLES, "e", "pet", "phi"],
    "daymet": ["prcp", "tmax", "tmin", "srad", "vp", "dayl", "pet"],
}

# One CTE per source (era5, em_earth, rdrs, daymet), excluding samples from .tmp files.
FINISHED_SAMPLES = ", ".join(
    f"""
{source.lower()} AS (
    SELECT country, station_id, file_name, hru, ts, ts::DATE AS date, loaded_at, {nan_to_null_sql(*variables)}
    FROM {source.lower()}_forcing WHERE NOT contains(file_name, '.tmp'))"""
    for source, variables in VARIABLES.items()
)

_ALL_SOURCES_UNION = " UNION ALL ".join(
    f"SELECT country, station_id, '{source}' AS source, file_name, hru, ts FROM {source.lower()}_forcing"
    for source in VARIABLES
)

SAMPLES = f"""
every_sample AS ({_ALL_SOURCES_UNION}),
samples AS (SELECT *, ts::DATE AS date FROM every_sample WHERE NOT contains(file_name, '.tmp'))"""

CADENCE = f"""{SAMPLES},
steps AS (
    SELECT *, lag(ts) OVER (PARTITION BY country, station_id, source ORDER BY ts) AS previous,
           epoch_us(ts) - epoch_us(previous) AS step_us
    FROM (SELECT DISTINCT country, station_id, source, ts FROM samples)),
cadence AS (
    SELECT country, station_id, source, step_us AS cadence_us, count(step_us) AS n_at_cadence,
           coalesce(step_us = 86400000000, false) AS is_daily
    FROM steps GROUP BY country, station_id, source, step_us
    QUALIFY row_number() OVER (
        PARTITION BY country, station_id, source ORDER BY n_at_cadence DESC, step_us) = 1)"""

VALIDATION_FAILURES = f"""{CADENCE},
present AS (SELECT DISTINCT country, station_id, source FROM every_sample),
faults AS (
    SELECT country, station_id, source,
           CASE WHEN count(ts) = 0 THEN 'only_tmp'
                WHEN count(DISTINCT hru) > 1 THEN 'several_hru'
                WHEN count(DISTINCT ts) = 1 THEN 'one_sample'
                WHEN bool_or(is_daily) AND count(*) > count(DISTINCT date) THEN 'repeated_day' END AS reason
    FROM present
    LEFT JOIN samples USING (country, station_id, source)
    LEFT JOIN cadence USING (country, station_id, source)
    GROUP BY ALL),
sound AS (
    SELECT country, station_id FROM faults GROUP BY ALL HAVING count(*) IN (1, 4) AND count(reason) = 0)"""

EXCLUDED_STATIONS = """
barred AS (
    SELECT DISTINCT station_id FROM exclusion_register
    WHERE contains(lower(reason), 'no discharge values available') AND station_id IS NOT NULL)"""

ENTRIES = f"""
entries AS (SELECT * REPLACE ({nan_to_null_sql("q_obs")}) FROM flow_observations),
first_entries AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY country, station_id, ts ORDER BY seq) = 1),
midnights AS (SELECT country, station_id, ts::DATE AS date, q_obs FROM first_entries WHERE ts = ts::DATE),
discharge AS (SELECT * FROM midnights WHERE q_obs >= 0)"""

SPAN_COLUMNS = """
    min(date) AS start_date, max(date) AS end_date, round((max(date) - min(date)) / 365, 1) AS total_years,
    (year(min(date)) // 10 * 10)::INT AS start_decade, (year(max(date)) // 10 * 10)::INT AS end_decade"""

SPANS = f"""
spans AS (
    SELECT country, station_id, {SPAN_COLUMNS}
    FROM (SELECT *, ts::DATE AS date FROM flow_observations) GROUP BY ALL)"""

_ATTRIBUTE_NUMBERS = "gauge_lat gauge_lon area_km2 mean_elev_m mean_slope_deg forest_frac soil_depth_m".split()

ATTRIBUTES = f"""
attribute_rows AS (SELECT * REPLACE ({nan_to_null_sql(*_ATTRIBUTE_NUMBERS)}) FROM basin_attributes),
attributes AS (
    SELECT * FROM attribute_rows WHERE country IS NOT NULL AND station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, station_id ORDER BY row_id) = 1)"""

ARCHIVE = """
sources AS (SELECT unnest(['ERA5', 'EM_Earth', 'RDRS', 'daymet']) AS source),
files AS (
    SELECT *, string_split(file_path, '/') AS parts, parts[2] AS basin, parts[-1] AS file_name,
           basin[1:3] AS country, basin[5:] AS station_id,
           parts[3:-2] = ['forcing', 'lumped'] AS in_forcing, parts[3:-2] = ['observations'] AS in_target,
           in_target AND file_name = basin || '_daily_flow_observations.nc' AS is_discharge,
           contains(file_name, '.tmp') AS unfinished
    FROM archive_listing WHERE regexp_matches(file_path, '^basin_data/[A-Z]{3}_[A-Za-z0-9]+/')),
source_files AS (SELECT * FROM files JOIN sources ON contains(file_name, source) WHERE in_forcing),
folders AS (SELECT DISTINCT country, station_id FROM files),
outputs AS (
    SELECT file_path, modified_at, file_path[8:10] AS country, file_path[21:-5] AS station_id
    FROM archive_listing WHERE regexp_full_match(file_path, 'output/[A-Z]{3}_4sources/[A-Za-z0-9]+[.]csv'))"""

LISTED_IDS = """
listed_ids AS (
    SELECT file_path,
           trim(if(file_path LIKE 'lists/allow%', line[5:], line), ' ' || chr(9) || chr(13)) AS station_id
    FROM (SELECT file_path, unnest(string_split(decode(file_bytes), chr(10))) AS line
          FROM raw_files WHERE regexp_full_match(file_path, 'lists/(allow|ids)_[^/]*[.]txt'))
    WHERE station_id <> '')"""

FLAGGED = """
flagged AS (SELECT *, if(length(basin) < 8, lpad(basin, 8, '0'), basin) AS station_id FROM flagged_basins)"""
