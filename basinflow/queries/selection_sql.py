"""DuckDB reference SQL for the selection queries."""

from basinflow.queries.common_sql import (
    EXCLUDED_STATIONS,
    ENTRIES,
    FINISHED_SAMPLES,
    LISTED_IDS,
)

_OBSERVATION_COLUMNS = "country, station_id, seq, ts, q_obs"

UNUSABLE_STATIONS = """
SELECT station_id, count(*) FILTER (reason ILIKE '%No discharge values available%') AS n_barring,
       count(*) AS n_notes
FROM exclusion_register WHERE station_id <> '' GROUP BY ALL HAVING n_barring > 0"""

EXCLUDE_UNUSABLE = f"WITH {ENTRIES}, {EXCLUDED_STATIONS} SELECT {_OBSERVATION_COLUMNS} FROM entries ANTI JOIN barred USING (station_id)"

RESTRICT_TO_LIST = f"""
WITH {ENTRIES}, {LISTED_IDS}
SELECT {_OBSERVATION_COLUMNS} FROM entries
WHERE station_id IN (SELECT station_id FROM listed_ids WHERE file_path LIKE 'lists/allow%')"""

FILTER_COUNTRIES = f"WITH {ENTRIES} SELECT {_OBSERVATION_COLUMNS} FROM entries WHERE country IN ('USA', 'CAN')"

PREVIEW_ROWS = f"""
WITH {ENTRIES}
SELECT {_OBSERVATION_COLUMNS} FROM entries QUALIFY row_number() OVER (PARTITION BY country, station_id ORDER BY seq) <= 5"""

SELECT_COLUMNS_LIKE = (
    f"WITH {ENTRIES} SELECT country, station_id, ts, COLUMNS('obs') FROM entries"
)

SELECT_VARIABLES = (
    f"WITH {FINISHED_SAMPLES} SELECT * EXCLUDE (file_name, date, loaded_at) FROM rdrs"
)

SUFFIX_SHARED_VARIABLES = f"""
WITH {FINISHED_SAMPLES}
SELECT country, station_id, hru, ts, prcp AS prcp_daymet, tmax, tmin, srad, vp, dayl, pet AS pet_daymet
FROM daymet"""

FLATTEN_SERIES = f"WITH {FINISHED_SAMPLES} SELECT * EXCLUDE (file_name, hru, ts, loaded_at) FROM daymet"

BASIN_SERIES = f"""
WITH {FINISHED_SAMPLES},
busiest AS (SELECT country, station_id FROM daymet GROUP BY ALL ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT country, station_id, row_number() OVER (ORDER BY ts, hru, pet NULLS FIRST) AS position, hru, ts,
       pet AS value
FROM daymet JOIN busiest USING (country, station_id)"""

BASIN_DISCHARGE_SERIES = f"""
WITH {ENTRIES},
series AS (
    SELECT country, station_id, row_number() OVER (ORDER BY ts, seq) AS position, seq, ts, COLUMNS('obs')::DOUBLE
    FROM entries WHERE country = 'USA' AND station_id = (SELECT min(station_id) FROM entries WHERE country = 'USA'))
SELECT country, station_id, variable, position, seq, ts, value
FROM series UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('obs')))"""
