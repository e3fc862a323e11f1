"""DuckDB reference SQL for the archive queries."""

from basinflow.queries.common_sql import ARCHIVE, EXCLUDED_STATIONS

BASIN_CATALOG = f"""
WITH {ARCHIVE}
SELECT country, station_id, basin, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified, bool_or(is_discharge) AS has_discharge
FROM files GROUP BY ALL"""

PARSE_BASIN_KEY = (
    f"WITH {ARCHIVE} SELECT file_path, basin, country, station_id FROM files"
)

FORCING_MANIFEST = f"""
WITH {ARCHIVE}
SELECT file_path, source, country, station_id, file_name,
       (rank() OVER (PARTITION BY basin, source ORDER BY file_name))::INT AS load_order, size_bytes
FROM source_files WHERE country IN ('USA', 'CAN') AND NOT unfinished"""

FILES_PER_SOURCE = f"""
WITH {ARCHIVE}
SELECT *, count(first_file) OVER (PARTITION BY country, station_id) IN (1, 4) AS accepted
FROM (
    SELECT country, station_id, source, count(file_name) AS n_files, count(*) FILTER (unfinished) AS n_tmp,
           min(file_name) AS first_file
    FROM (SELECT *, unnest((SELECT list(source) FROM sources)) AS source FROM folders)
    LEFT JOIN source_files USING (country, station_id, source) GROUP BY ALL)"""

FIRST_FILE_PER_SOURCE = f"""
WITH {ARCHIVE} SELECT country, station_id, source, min(file_name) AS first_file FROM source_files GROUP BY ALL"""

PENDING_BASINS = f"""
WITH {ARCHIVE}, {EXCLUDED_STATIONS},
inputs AS (SELECT DISTINCT country, station_id, file_path, size_bytes FROM source_files WHERE NOT unfinished)
SELECT country, station_id, count(size_bytes) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS input_bytes
FROM (FROM folders ANTI JOIN outputs USING (country, station_id)) LEFT JOIN inputs USING (country, station_id)
WHERE country IN ('USA', 'CAN') AND station_id NOT IN (FROM barred) GROUP BY ALL"""

STALE_OUTPUTS = f"""
WITH {ARCHIVE}, {EXCLUDED_STATIONS},
counted AS (
    SELECT *, station_id IN (FROM barred) AS unusable, (
        SELECT count(*) FROM files f
        WHERE f.country = o.country AND f.station_id = o.station_id AND (in_forcing OR in_target)
          AND NOT unfinished AND f.modified_at > o.modified_at) AS n_newer
    FROM outputs o)
SELECT file_path, country, station_id, if(unusable, 'unusable', 'outdated') AS reason, n_newer
FROM counted WHERE unusable OR n_newer > 0"""

CATALOG_RECONCILIATION = f"""
WITH {ARCHIVE}
SELECT country, station_id, listed IS NOT NULL AS in_archive, coalesce(observed, 0) AS n_observations,
       coalesce(described, 0) AS n_attribute_rows, coalesce(outlined, 0) AS n_outlines,
       in_archive AND n_observations > 0 AND n_attribute_rows = 1 AND n_outlines = 1 AS consistent
FROM (SELECT *, true AS listed FROM folders)
NATURAL FULL JOIN (SELECT country, station_id, count(*) AS observed FROM flow_observations GROUP BY ALL)
NATURAL FULL JOIN (SELECT country, station_id, count(*) AS described FROM basin_attributes GROUP BY ALL)
NATURAL FULL JOIN (SELECT country, station_id, count(*) AS outlined FROM basin_outlines GROUP BY ALL)
WHERE country IS NOT NULL AND station_id IS NOT NULL"""
