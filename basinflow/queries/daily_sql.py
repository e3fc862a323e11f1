"""DuckDB SQL equivalents of the daily weather queries."""

from basinflow.queries.common_sql import (
    ATTRIBUTES,
    CADENCE,
    ENTRIES,
    FINISHED_SAMPLES,
    RDRS_OWN_VARIABLES,
    SAMPLES,
    VARIABLES,
    avg_columns_sql,
)

_BASIN_DAY_KEYS = "country, station_id, date"
_RADIATION_AND_MPER = ("msdwswrf", "msdwlwrf", "msnswrf", "msnlwrf", "mper")

TIME_STEPS = (
    f"WITH {CADENCE} SELECT country, station_id, source, ts, step_us FROM steps"
)

INFER_CADENCE = f"""
WITH {CADENCE}
SELECT country, station_id, source, count(*) AS n_stamps, cadence_us, n_at_cadence,
       max(step_us) AS max_step_us, is_daily
FROM steps JOIN cadence USING (country, station_id, source) GROUP BY ALL"""

FLOOR_TO_DAY = f"WITH {FINISHED_SAMPLES} SELECT country, station_id, hru, ts, date, prcp, tmean FROM em_earth"

DAILY_SUM = f"""
WITH {FINISHED_SAMPLES}
FROM (SELECT {_BASIN_DAY_KEYS}, coalesce(sum(mtpr), 0) AS mtpr FROM era5 GROUP BY ALL)
NATURAL FULL JOIN (SELECT {_BASIN_DAY_KEYS}, coalesce(sum(prcp), 0) AS prcp_em_earth FROM em_earth GROUP BY ALL)"""

DAILY_MEAN = f"""
WITH {FINISHED_SAMPLES}
FROM (
    SELECT {_BASIN_DAY_KEYS}, {avg_columns_sql(*_RADIATION_AND_MPER, "t", "u", "v", "q", "sp")},
           avg(e) AS e_era5, {avg_columns_sql("rh", "w")}, avg(phi) AS phi_era5
    FROM era5 GROUP BY ALL)
NATURAL FULL JOIN (SELECT {_BASIN_DAY_KEYS}, avg(tmean) AS tmean FROM em_earth GROUP BY ALL)
NATURAL FULL JOIN (
    SELECT {_BASIN_DAY_KEYS}, {avg_columns_sql(*RDRS_OWN_VARIABLES)}, avg(e) AS e_rdrs, avg(pet) AS pet_rdrs, avg(phi) AS phi_rdrs
    FROM rdrs GROUP BY ALL)"""

DAILY_EXTREMES = f"""
WITH {FINISHED_SAMPLES}
FROM (SELECT {_BASIN_DAY_KEYS}, max(t) AS t_max_era5, min(t) AS t_min_era5 FROM era5 GROUP BY ALL)
NATURAL FULL JOIN (SELECT {_BASIN_DAY_KEYS}, max(tmean) AS tmean_max, min(tmean) AS tmean_min FROM em_earth GROUP BY ALL)"""

REDUCE_TO_DAILY = f"""
WITH {FINISHED_SAMPLES}, {CADENCE}
SELECT country, station_id, hru, date, coalesce(sum(mtpr), if(bool_or(is_daily), NULL, 0)) AS mtpr,
       {avg_columns_sql(*_RADIATION_AND_MPER, "t")}, max(t) AS t_max_era5, min(t) AS t_min_era5,
       {avg_columns_sql("u", "v", "q", "sp")}, avg(e) AS e_era5, {avg_columns_sql("rh", "w")}, avg(phi) AS phi_era5
FROM era5 JOIN cadence USING (country, station_id) WHERE source = 'ERA5' GROUP BY ALL"""

DAILY_PASSTHROUGH = f"""
WITH {FINISHED_SAMPLES}, {CADENCE},
marked AS (FROM daymet JOIN cadence USING (country, station_id) WHERE source = 'daymet')
SELECT country, station_id, hru, date, true AS passed_through, prcp AS prcp_daymet, tmax, tmin, srad, vp, dayl,
       pet AS pet_daymet
FROM marked WHERE is_daily
UNION ALL
SELECT country, station_id, hru, date, false, coalesce(sum(prcp), 0),
       {avg_columns_sql("tmax", "tmin", "srad", "vp", "dayl", "pet")}
FROM marked WHERE NOT is_daily GROUP BY ALL"""

DECLARED_DAILY_PASSTHROUGH = f"""
WITH {FINISHED_SAMPLES}
SELECT country, station_id, hru, date, true AS passed_through, prcp AS prcp_daymet, tmax, tmin, srad, vp, dayl,
       pet AS pet_daymet
FROM daymet"""

LOCAL_DAY_FORCING = f"""
WITH {FINISHED_SAMPLES}, {ATTRIBUTES}
SELECT country, station_id, (ts + to_minutes(coalesce(utc_offset_min, 0)))::DATE AS local_date,
       coalesce(utc_offset_min, 0) AS utc_offset_min, count(*) AS n_samples, coalesce(sum(prcp), 0) AS prcp,
       avg(tmean) AS tmean, max(tmean) AS tmean_max, min(tmean) AS tmean_min
FROM em_earth LEFT JOIN attributes USING (country, station_id) GROUP BY ALL"""

ALIGN_SOURCES = f"""
WITH {FINISHED_SAMPLES}, {SAMPLES}
FROM (SELECT {_BASIN_DAY_KEYS}, count(DISTINCT source)::INT AS n_sources FROM samples GROUP BY ALL)
NATURAL LEFT JOIN (SELECT {_BASIN_DAY_KEYS}, coalesce(sum(mtpr), 0) AS mtpr, avg(t) AS t FROM era5 GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT {_BASIN_DAY_KEYS}, coalesce(sum(prcp), 0) AS prcp_em_earth, avg(tmean) AS tmean FROM em_earth GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT {_BASIN_DAY_KEYS}, {avg_columns_sql("rdrs_v2_1_a_pr0_sfc", "rdrs_v2_1_p_tt_1_5m")} FROM rdrs GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT {_BASIN_DAY_KEYS}, avg(prcp) AS prcp_daymet, {avg_columns_sql("tmax", "tmin")} FROM daymet GROUP BY ALL)"""

ALIGN_SOURCES_INNER = f"""
WITH {FINISHED_SAMPLES}
FROM (
    SELECT {_BASIN_DAY_KEYS}, coalesce(sum(mtpr), 0) AS mtpr, avg(t) AS t, max(t) AS t_max_era5, min(t) AS t_min_era5
    FROM era5 GROUP BY ALL)
NATURAL JOIN (
    SELECT {_BASIN_DAY_KEYS}, coalesce(sum(prcp), 0) AS prcp_em_earth, avg(tmean) AS tmean, max(tmean) AS tmean_max,
           min(tmean) AS tmean_min
    FROM em_earth GROUP BY ALL)"""

ATTACH_TARGET = f"""
WITH {FINISHED_SAMPLES}, {ENTRIES}
FROM (SELECT {_BASIN_DAY_KEYS}, {avg_columns_sql(*VARIABLES["daymet"])} FROM daymet GROUP BY ALL) NATURAL JOIN midnights"""
