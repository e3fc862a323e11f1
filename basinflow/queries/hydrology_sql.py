"""DuckDB SQL equivalents of the hydrology queries."""

from basinflow.queries.common_sql import (
    ATTRIBUTES,
    ENTRIES,
    FINISHED_SAMPLES,
    avg_columns_sql,
)

_WEATHER = f"""{FINISHED_SAMPLES},
weather AS (SELECT country, station_id, date, {avg_columns_sql("prcp", "pet", "tmax", "tmin")} FROM daymet GROUP BY ALL)"""

_PREVIOUS_DAY_DISCHARGE = (
    "(SELECT country, station_id, date + 1 AS date, q_obs AS yesterday FROM discharge)"
)

FLOW_SIGNATURES = f"""
WITH {ENTRIES}
SELECT country, station_id, count(*) AS n_days, avg(q_obs) AS mean_q,
       list(q_obs ORDER BY q_obs)[(count(*) * 5 + 99) // 100] AS q05,
       list(q_obs ORDER BY q_obs)[(count(*) * 50 + 99) // 100] AS q50,
       list(q_obs ORDER BY q_obs)[(count(*) * 95 + 99) // 100] AS q95,
       avg(if(q_obs = 0, 1, 0)) AS zero_share,
       sum(abs(q_obs - yesterday)) / nullif(sum(q_obs) FILTER (yesterday IS NOT NULL), 0) AS flashiness
FROM discharge NATURAL LEFT JOIN {_PREVIOUS_DAY_DISCHARGE} GROUP BY ALL"""

FLOW_DURATION_QUANTILES = f"""
WITH {ENTRIES}
SELECT country, station_id, percentile, len(flows) AS n_days,
       flows[(len(flows) * percentile + 99) // 100] AS discharge
FROM (SELECT country, station_id, list(q_obs ORDER BY q_obs) AS flows,
             unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS percentile
      FROM discharge GROUP BY country, station_id)"""

ANNUAL_FLOW_EXTREMES = f"""
WITH {ENTRIES},
weeks AS (
    SELECT country, station_id, date + ahead AS date, avg(q_obs) AS week_mean
    FROM (SELECT *, unnest(range(7))::INT AS ahead FROM discharge) GROUP BY ALL HAVING count(*) = 7)
SELECT country, station_id, (year(date) + if(month(date) >= 10, 1, 0))::INT AS water_year,
       count(*)::INT AS n_days, max(q_obs) AS peak_q, first(date ORDER BY q_obs DESC, date) AS peak_date,
       min(week_mean) AS low_7day_q
FROM discharge NATURAL LEFT JOIN weeks GROUP BY ALL"""

MONTHLY_WATER_BALANCE = f"""
WITH {_WEATHER}, {ENTRIES}, {ATTRIBUTES}
SELECT *, if(prcp_mm > 0, runoff_mm / prcp_mm, NULL) AS runoff_ratio
FROM (
    SELECT country, station_id, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS n_days,
           sum(prcp) AS prcp_mm, sum(q_obs * 86.4 / area_km2) FILTER (area_km2 > 0) AS runoff_mm
    FROM discharge NATURAL JOIN weather NATURAL LEFT JOIN attributes WHERE prcp IS NOT NULL GROUP BY ALL)"""

RAIN_FLOW_LAG = f"""
WITH {_WEATHER}, {ENTRIES},
shifted AS (
    SELECT country, station_id, date + lag_days AS date, lag_days, prcp
    FROM (SELECT *, unnest(range(11))::INT AS lag_days FROM weather WHERE prcp IS NOT NULL))
SELECT country, station_id, lag_days, count(*) AS n_pairs,
       if(count(DISTINCT prcp) > 1 AND count(DISTINCT q_obs) > 1, corr(prcp, q_obs), NULL) AS correlation
FROM discharge NATURAL JOIN shifted GROUP BY ALL HAVING n_pairs >= 30"""

WORST_BASINS_BY_NSE = f"""
WITH {ENTRIES},
days AS (
    SELECT *, date_trunc('month', date) AS month,
           avg(q_obs) OVER (PARTITION BY country, station_id, month) AS usual
    FROM discharge NATURAL JOIN {_PREVIOUS_DAY_DISCHARGE}),
cases AS (
    SELECT country, station_id, month, 1 - sum((q_obs - yesterday) ** 2) / sum((q_obs - usual) ** 2) AS nse
    FROM days GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT q_obs) > 1)
SELECT country, station_id, (row_number() OVER (ORDER BY fail_count DESC, country, station_id))::INT AS position,
       if(country = 'USA', row_number() OVER (PARTITION BY country ORDER BY fail_count DESC, station_id), NULL)::INT
           AS map_position,
       n_cases, fail_count
FROM (SELECT country, station_id, count(*)::INT AS n_cases, (count(*) FILTER (nse < 0))::INT AS fail_count
      FROM cases GROUP BY ALL)
QUALIFY position <= 20 OR map_position <= 20"""

FILL_DISCHARGE_GAPS = f"""
WITH {ENTRIES}, {ATTRIBUTES},
neighbours AS (
    SELECT country, station_id, downstream_id AS donor_id FROM attributes
    UNION SELECT country, downstream_id, station_id FROM attributes),
offered AS (SELECT country, station_id AS donor_id, date, q_obs AS q_donor FROM discharge),
donors AS (
    SELECT country, station_id, donor_id, count(*) AS n_shared, sum(q_obs) / sum(q_donor) AS ratio,
           corr(q_obs, q_donor) AS correlation
    FROM neighbours NATURAL JOIN discharge NATURAL JOIN offered WHERE station_id <> donor_id GROUP BY ALL
    HAVING n_shared >= 30 AND count(DISTINCT q_obs) > 1 AND count(DISTINCT q_donor) > 1 AND correlation >= 0.7),
spans AS (SELECT country, station_id, min(date) AS first_date, max(date) AS last_date FROM discharge GROUP BY ALL),
options AS (
    SELECT *, max(correlation) OVER (PARTITION BY country, station_id, date) AS best
    FROM (FROM donors NATURAL JOIN offered NATURAL JOIN spans WHERE date BETWEEN first_date AND last_date)
    ANTI JOIN discharge USING (country, station_id, date))
SELECT country, station_id, date, donor_id, n_shared, correlation, q_donor * ratio AS q_filled
FROM options WHERE correlation >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY country, station_id, date ORDER BY donor_id) = 1"""

RIVER_OUTLETS = f"""
WITH RECURSIVE {ATTRIBUTES},
links AS (
    SELECT a.country, a.station_id, b.station_id AS next_id
    FROM attributes a LEFT JOIN attributes b ON a.country = b.country AND a.downstream_id = b.station_id),
walks AS (
    SELECT country, [station_id] AS path, next_id FROM links
    UNION ALL
    SELECT w.country, list_append(path, l.station_id), l.next_id
    FROM walks w JOIN links l ON l.country = w.country AND l.station_id = w.next_id
    WHERE NOT list_contains(path, l.station_id))
SELECT country, station_id, outlet_id, hops, n_upstream
FROM (SELECT country, path[-1] AS station_id, count(*) - 1 AS n_upstream FROM walks GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT country, path[1] AS station_id, path[-1] AS outlet_id, (len(path) - 1)::INT AS hops
    FROM walks WHERE next_id IS NULL)"""

MONTHLY_CLIMATOLOGY = f"""
WITH {_WEATHER}
SELECT country, station_id, month(date)::INT AS month, count(*) AS n_days, avg(prcp) AS mean_prcp,
       avg(pet) AS mean_pet, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin,
       count(*) FILTER (prcp >= 1) / nullif(count(prcp), 0) AS wet_day_share
FROM weather GROUP BY ALL"""

DAILY_WIND_VECTOR = f"""
WITH {FINISHED_SAMPLES}
SELECT * EXCLUDE (plain_phi), sqrt(mean_u ** 2 + mean_v ** 2) AS speed,
       if(speed > 0, (630 - degrees(atan2(mean_v, mean_u))) % 360, NULL) AS direction, plain_phi
FROM (SELECT country, station_id, date, count(*) AS n_samples, avg(u) AS mean_u, avg(v) AS mean_v,
             avg(phi) AS plain_phi
      FROM era5 WHERE u IS NOT NULL AND v IS NOT NULL GROUP BY ALL)"""

PRECIPITATION_AGREEMENT = f"""
WITH {FINISHED_SAMPLES},
totals AS (
    SELECT country, station_id, date, 1 AS place, 'ERA5' AS source, avg(mtpr) * 86400 AS mm FROM era5 GROUP BY ALL
    UNION ALL SELECT country, station_id, date, 2, 'EM_Earth', sum(prcp) FROM em_earth GROUP BY ALL
    UNION ALL SELECT country, station_id, date, 3, 'RDRS', avg(rdrs_v2_1_a_pr0_sfc) * 24000 FROM rdrs GROUP BY ALL
    UNION ALL SELECT country, station_id, date, 4, 'daymet', avg(prcp) FROM daymet GROUP BY ALL)
SELECT country, station_id, a.source AS source_a, b.source AS source_b, count(*) AS n_days,
       avg(a.mm) AS mean_a, avg(b.mm) AS mean_b, sqrt(avg((a.mm - b.mm) ** 2)) AS rmse,
       if(count(DISTINCT a.mm) > 1 AND count(DISTINCT b.mm) > 1, corr(a.mm, b.mm), NULL) AS correlation
FROM totals a JOIN totals b USING (country, station_id, date)
WHERE a.place < b.place AND a.mm IS NOT NULL AND b.mm IS NOT NULL GROUP BY ALL HAVING n_days >= 5"""

TEMPERATURE_BIAS_FIT = f"""
WITH {FINISHED_SAMPLES},
days AS (
    FROM (SELECT country, station_id, date, avg(t) - 273.15 AS x FROM era5 GROUP BY ALL)
    NATURAL JOIN (SELECT country, station_id, date, avg(tmean) AS y FROM em_earth GROUP BY ALL)
    WHERE x IS NOT NULL AND y IS NOT NULL),
lines AS (
    SELECT country, station_id, count(*) AS n_days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM days GROUP BY ALL HAVING n_days >= 5 AND count(DISTINCT x) > 1)
SELECT lines.*, sqrt(avg((y - x) ** 2)) AS rmse_before,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_after
FROM lines NATURAL JOIN days GROUP BY ALL"""
