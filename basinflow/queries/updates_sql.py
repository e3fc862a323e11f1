"""DuckDB reference SQL that computes the final state of each incremental table in a single pass."""

from basinflow.queries.common_sql import (
    ARCHIVE,
    EXCLUDED_STATIONS,
    ENTRIES,
    FINISHED_SAMPLES,
    SPANS,
    avg_columns_sql,
)

UPSERT_LATE_FORCING = f"""
WITH {FINISHED_SAMPLES}
SELECT country, station_id, date, count(*) AS n_samples, coalesce(sum(prcp), 0) AS prcp_em_earth,
       avg(tmean) AS tmean, max(tmean) AS tmean_max, min(tmean) AS tmean_min, max(loaded_at) AS last_loaded_at,
       count(DISTINCT greatest(date_trunc('month', loaded_at), DATE '2024-02-01'))::INT AS n_batches
FROM em_earth GROUP BY ALL"""

MERGE_REISSUED_SAMPLES = f"""
WITH {FINISHED_SAMPLES}
SELECT country, station_id, hru, ts, prcp, tmean, file_name, loaded_at FROM em_earth
QUALIFY row_number() OVER (
    PARTITION BY country, station_id, hru, ts
    ORDER BY loaded_at DESC, file_name DESC, prcp DESC NULLS LAST, tmean DESC NULLS LAST) = 1"""

STREAM_DAILY_FORCING = f"""
WITH {FINISHED_SAMPLES}
SELECT country, station_id, date, count(*) AS n_samples, coalesce(sum(mtpr), 0) AS mtpr, avg(t) AS t,
       max(t) AS t_max_era5, min(t) AS t_min_era5, {avg_columns_sql("sp", "rh", "w")}
FROM era5 GROUP BY ALL"""

STREAM_STORM_EVENTS = f"""
WITH {FINISHED_SAMPLES},
wet AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY country, station_id ORDER BY ts) + INTERVAL 6 HOUR AS opens
    FROM em_earth WHERE prcp > 0)
SELECT country, station_id, min(ts) AS storm_start, max(ts) AS storm_end, count(*) AS n_samples,
       sum(prcp) AS total_prcp, max(prcp) AS peak_prcp
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY country, station_id ORDER BY ts) AS storm FROM wet)
GROUP BY country, station_id, storm"""

STREAM_DEDUP_OBSERVATIONS = f"""
WITH {ENTRIES}
SELECT country, station_id, ts, seq, q_obs, count(*) OVER stamp AS n_seen
FROM entries WINDOW stamp AS (PARTITION BY country, station_id, ts) QUALIFY seq = min(seq) OVER stamp"""

STREAM_COVERAGE = f"""
WITH {SPANS}, {ENTRIES}
SELECT spans.*, count(*) AS n_entries, count(*) - count(q_obs) AS n_missing
FROM spans NATURAL JOIN entries GROUP BY ALL"""

STREAM_ATTACH_TARGET = f"""
WITH {FINISHED_SAMPLES}, {ENTRIES}, {EXCLUDED_STATIONS}
FROM (SELECT country, station_id, date, avg(prcp) AS prcp_daymet, {avg_columns_sql("tmax", "tmin")},
             avg(pet) AS pet_daymet
      FROM daymet GROUP BY ALL)
NATURAL JOIN midnights WHERE station_id NOT IN (FROM barred)"""

STREAM_BASIN_READINESS = f"""
WITH {ARCHIVE},
needs AS (
    SELECT country, station_id, file_path, modified_at, source AS need FROM source_files WHERE NOT unfinished
    UNION ALL SELECT country, station_id, file_path, modified_at, 'discharge' FROM files WHERE is_discharge),
ready AS (
    SELECT country, station_id, max(met_at) AS ready_at
    FROM (SELECT country, station_id, need, min(modified_at) AS met_at FROM needs GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 5)
SELECT country, station_id, (count(DISTINCT need) FILTER (need <> 'discharge'))::INT AS n_sources,
       count(*) FILTER (need = 'discharge') > 0 AS has_discharge, ready_at,
       count(DISTINCT file_path) FILTER (modified_at > ready_at) AS n_later_files
FROM folders NATURAL LEFT JOIN needs NATURAL LEFT JOIN ready GROUP BY ALL"""
