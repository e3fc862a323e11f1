"""DuckDB reference SQL for the exact (non-approximate) data quality queries."""

from basinflow.queries.common_sql import (
    CADENCE,
    ENTRIES,
    FINISHED_SAMPLES,
    FLAGGED,
    SAMPLES,
    VARIABLES,
)

DEDUP_OBSERVATIONS = f"WITH {ENTRIES} SELECT country, station_id, ts, seq, COLUMNS('obs') FROM first_entries"

MISSING_TARGET_ROWS = f"""
WITH {ENTRIES}
SELECT country, station_id, ts, seq, EXISTS (
    FROM entries e
    WHERE e.country = f.country AND e.station_id = f.station_id AND e.ts = f.ts AND e.q_obs IS NOT NULL
) AS recoverable
FROM first_entries f WHERE q_obs IS NULL"""

NULL_COUNTS = f"""
WITH {ENTRIES}
SELECT country, station_id, variable, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (missing) / count(*) AS missing_share
FROM (UNPIVOT (SELECT country, station_id, COLUMNS('obs') IS NULL FROM first_entries)
      ON COLUMNS('obs') INTO NAME variable VALUE missing)
GROUP BY ALL"""

CONFLICTING_OBSERVATIONS = f"""
WITH {ENTRIES}
SELECT *, CASE WHEN kept_q IS NULL AND min_q IS NOT NULL THEN 'lost_value'
               WHEN min_q < max_q THEN 'conflict' ELSE 'harmless' END AS kind
FROM (
    SELECT country, station_id, ts, count(*) AS n_rows, list(q_obs ORDER BY seq)[1] AS kept_q,
           list(q_obs ORDER BY seq)[-1] AS last_q, min(q_obs) AS min_q, max(q_obs) AS max_q
    FROM entries GROUP BY ALL HAVING n_rows > 1)"""

DISCHARGE_GAP_RUNS = f"""
WITH {ENTRIES},
calendar AS (
    SELECT country, station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM midnights GROUP BY country, station_id),
gaps AS (
    SELECT *, date - (row_number() OVER (PARTITION BY country, station_id ORDER BY date))::INT AS run
    FROM calendar NATURAL LEFT JOIN (SELECT *, true AS listed FROM midnights) WHERE q_obs IS NULL)
SELECT country, station_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_days,
       count(listed)::INT AS n_null, (count(*) - count(listed))::INT AS n_absent
FROM gaps GROUP BY country, station_id, run"""

FLAGGED_BASIN_PROFILE = f"""
WITH {ENTRIES}, {FLAGGED}
SELECT * REPLACE (coalesce(n_stamps, 0) AS n_stamps)
FROM (
    SELECT station_id, count(DISTINCT list_name) AS n_lists, max(fail_count) AS max_fail_count
    FROM flagged WHERE station_id IS NOT NULL GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT station_id, count(*) AS n_stamps, avg(if(q_obs IS NULL, 1, 0)) AS missing_share,
           avg(if(q_obs = 0, 1, 0)) AS zero_share, avg(if(q_obs_is_estimated_value = 1, 1, 0)) AS estimated_share
    FROM first_entries WHERE country = 'USA' GROUP BY ALL)"""

TARGET_JOIN_LOSSES = f"""
WITH {SAMPLES}, {ENTRIES},
days AS (SELECT DISTINCT country, station_id, date, true AS has_forcing FROM samples),
fates AS (
    SELECT country, station_id, q_obs,
           CASE WHEN seq > min(seq) OVER (PARTITION BY country, station_id, ts) THEN 'repeated'
                WHEN ts <> date THEN 'off_midnight'
                WHEN has_forcing IS NULL THEN 'no_forcing' ELSE 'joined' END AS fate
    FROM (SELECT *, ts::DATE AS date FROM entries) NATURAL LEFT JOIN days
    UNION ALL
    SELECT country, station_id, NULL, 'forcing_only'
    FROM days ANTI JOIN midnights USING (country, station_id, date))
SELECT country, station_id, count(*) FILTER (fate <> 'forcing_only') AS n_entries,
       count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'off_midnight') AS n_off_midnight,
       count(*) FILTER (fate = 'no_forcing') AS n_no_forcing, count(*) FILTER (fate = 'joined') AS n_joined,
       count(*) FILTER (fate = 'joined' AND q_obs IS NULL) AS n_joined_missing,
       count(*) FILTER (fate = 'forcing_only') AS n_forcing_only
FROM fates GROUP BY ALL"""

SOURCE_COMPLETENESS = f"""
WITH {SAMPLES}
SELECT country, station_id, count(DISTINCT source)::INT AS n_sources, count(DISTINCT source) IN (1, 4) AS accepted
FROM every_sample GROUP BY ALL"""

_VARIABLE_STATS = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS variable, count(*) AS n_values,
           count(DISTINCT (country, station_id)) AS n_basins, min({name}) AS min_value, max({name}) AS max_value
    FROM {source.lower()} WHERE {name} IS NOT NULL"""
    for source, names in VARIABLES.items()
    for name in names
)

VARIABLE_CATALOG = f"""
WITH {FINISHED_SAMPLES}
SELECT *, count(*) OVER (PARTITION BY variable) > 1 AS shared,
       if(shared, variable || '_' || lower(source), variable) AS output_name
FROM ({_VARIABLE_STATS})"""

FORCING_GAPS = f"""
WITH {CADENCE}
SELECT country, station_id, source, previous AS last_before, ts AS first_after,
       ceil(step_us / cadence_us)::BIGINT - 1 AS n_missing
FROM steps JOIN cadence USING (country, station_id, source) WHERE step_us > cadence_us"""

OVERLAPPING_FILES = f"""
WITH {SAMPLES}, covered AS (SELECT DISTINCT * FROM samples)
SELECT country, station_id, source, a.file_name AS file_a, b.file_name AS file_b, count(*) AS n_shared,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM covered a JOIN covered b USING (country, station_id, source, hru, ts)
WHERE a.file_name < b.file_name GROUP BY ALL"""

PARTIAL_DAYS = f"""
WITH {FINISHED_SAMPLES}
SELECT country, station_id, source, ts::DATE AS date, count(*) AS n_rows,
       count(DISTINCT hour(ts))::INT AS n_hours,
       (count(DISTINCT hour(ts)) FILTER (value IS NOT NULL))::INT AS n_valued_hours
FROM (SELECT country, station_id, 'ERA5' AS source, ts, mtpr AS value FROM era5
      UNION ALL SELECT country, station_id, 'EM_Earth', ts, prcp FROM em_earth
      UNION ALL SELECT country, station_id, 'RDRS', ts, rdrs_v2_1_a_pr0_sfc FROM rdrs)
GROUP BY ALL HAVING n_valued_hours < 24"""

FORCING_RANGE_CHECK = f"""
WITH {FINISHED_SAMPLES},
limits(variable, low, high) AS (VALUES
    ('mtpr', 0, 0.1::DOUBLE), ('t', 180, 340), ('rh', 0, 1), ('sp', 30000, 110000), ('msdwswrf', 0, 1500),
    ('phi', 0, 360))
SELECT country, station_id, file_name, hru, ts, variable, value, if(value < low, 'low', 'high') AS side
FROM (UNPIVOT era5 ON mtpr, t, rh, sp, msdwswrf, phi INTO NAME variable VALUE value) JOIN limits USING (variable)
WHERE value NOT BETWEEN low AND high"""
