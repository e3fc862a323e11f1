"""DuckDB reference SQL for the coverage queries."""

from basinflow.queries.common_sql import (
    EXCLUDED_STATIONS,
    ENTRIES,
    VALIDATION_FAILURES,
    SPAN_COLUMNS,
    SPANS,
)

_REPORT = f"{SPANS}, report AS (FROM spans WHERE country IN ('USA', 'CAN'))"

_GRID = f"""{_REPORT},
grid AS (
    SELECT start_decade, end_decade, count(station_id) AS n_basins,
           (row_number() OVER cells - 1)::INT AS grid_index,
           if(n_basins > 0, sum(sign(n_basins)) OVER cells - 1, NULL)::INT AS observed_index,
           start_decade || '-' || end_decade || ' (' || n_basins || ')' AS label
    FROM (SELECT DISTINCT start_decade, unnest((SELECT list(DISTINCT end_decade) FROM report)) AS end_decade
          FROM report)
    NATURAL LEFT JOIN report
    GROUP BY start_decade, end_decade WINDOW cells AS (ORDER BY start_decade, end_decade))"""

COVERAGE_REPORT = f"""
WITH {VALIDATION_FAILURES}, {EXCLUDED_STATIONS}, {ENTRIES}
SELECT country, station_id, {SPAN_COLUMNS}
FROM samples NATURAL JOIN midnights NATURAL JOIN sound
WHERE country IN ('USA', 'CAN') AND station_id NOT IN (FROM barred) GROUP BY ALL"""

_BINS = ", ".join(
    f"""(SELECT if(lo = hi, 10, count(*) FILTER (lo + i * ((hi - lo) / 20) <= value))::INT
         FROM (SELECT min({measure})::DOUBLE AS lo, max({measure})::DOUBLE AS hi FROM report WHERE country = r.country),
              (SELECT r.{measure} AS value), range(1, 20) edges(i) GROUP BY lo, hi) AS {name}_bin"""
    for name, measure in {
        "start": "start_day",
        "end": "end_day",
        "years": "total_years",
    }.items()
)

COVERAGE_ATLAS = f"""
WITH report AS (
    SELECT *, start_date - DATE '1970-01-01' AS start_day, end_date - DATE '1970-01-01' AS end_day
    FROM ({COVERAGE_REPORT})),
drawn AS (
    FROM basin_outlines
    WHERE len(flatten(rings)) > 0 AND list_count(rings) = len(rings)
      AND len([p FOR p IN flatten(rings) IF NOT isnan(p.x + p.y)]) = len(flatten(rings)))
SELECT country, station_id, start_date, end_date,
       format('{{}}-{{}} ({{}})', start_decade, end_decade, count(*) OVER (PARTITION BY start_decade, end_decade))
           AS label,
       ((dense_rank() OVER (ORDER BY start_decade) - 1) * (SELECT count(DISTINCT end_decade) FROM report)
        + dense_rank() OVER (ORDER BY end_decade) - 1)::INT AS class_index,
       {_BINS},
       (SELECT count(*) FROM drawn WHERE country = r.country AND station_id = r.station_id) AS n_outlines
FROM report r"""

WRITE_COVERAGE_REPORT = f"""
WITH {_REPORT} SELECT *, 'coverage_' || count(*) OVER () || '_basins.csv' AS file_name FROM report"""

SORT_REPORT = f"WITH {_REPORT} FROM report ORDER BY country, station_id"

UNION_COUNTRIES = f"WITH {_REPORT} FROM report"

SPAN_YEARS = f"WITH {SPANS} SELECT * EXCLUDE (start_decade, end_decade) FROM spans"

DECADE_OF = f"WITH {SPANS} SELECT * EXCLUDE (total_years) FROM spans"

COVERAGE_SPAN = f"""
WITH {SPANS}, {ENTRIES}
SELECT * EXCLUDE (start_decade, end_decade), n_valued_days / (end_date - start_date + 1) AS completeness
FROM spans NATURAL JOIN (
    SELECT country, station_id, count(DISTINCT ts::DATE) AS n_days,
           count(DISTINCT ts::DATE) FILTER (q_obs IS NOT NULL) AS n_valued_days
    FROM entries GROUP BY ALL)"""

COVERAGE_HISTOGRAM = f"""
WITH {_REPORT},
measures AS (
    SELECT country, 'start_date' AS measure, (start_date - DATE '1970-01-01')::DOUBLE AS value FROM report
    UNION ALL SELECT country, 'end_date', end_date - DATE '1970-01-01' FROM report
    UNION ALL SELECT country, 'total_years', total_years FROM report),
ranges AS (
    SELECT country, measure, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM measures GROUP BY ALL),
bins AS (
    SELECT country, measure, bin, lo + bin * ((hi - lo) / 20) AS bin_low,
           if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS bin_high
    FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges))
SELECT country, measure, bin, bin_low, bin_high,
       count(*) FILTER (value >= bin_low AND (value < bin_high OR bin = 19)) AS n_basins
FROM bins JOIN measures USING (country, measure) GROUP BY ALL"""

GLOBAL_EXTENT = f"""
WITH {_REPORT} SELECT min(start_date) AS first_date, max(end_date) AS last_date FROM report HAVING count(*) > 0"""

DECADES_COVERED = f"""
SELECT unnest(generate_series(year(first_date), year(last_date), 10))::INT AS decade_year, *
FROM ({GLOBAL_EXTENT})"""

DISTINCT_DECADES = f"""
WITH {_REPORT}
SELECT 'start_decade' AS kind, start_decade AS decade FROM report
UNION SELECT 'end_decade', end_decade FROM report"""

DECADE_PAIR_COUNTS = f"""
WITH {_REPORT} SELECT start_decade, end_decade, count(*) AS n_basins FROM report GROUP BY ALL"""

DECADE_GRID = f"WITH {_GRID} FROM grid"

DECADE_CLASS_INDEX = f"""
WITH {_GRID}
SELECT country, station_id, start_decade, end_decade, grid_index, observed_index FROM report NATURAL JOIN grid"""

FORMAT_LABELS = f"WITH {_GRID} SELECT country || '_' || station_id AS basin, label FROM report NATURAL JOIN grid"

ACTIVE_BASINS_PER_YEAR = f"""
WITH {SPANS}, {ENTRIES},
years AS (
    SELECT country, unnest(generate_series(year(min(ts)), year(max(ts))))::INT AS year
    FROM entries GROUP BY country),
valued AS (
    SELECT DISTINCT country, station_id, year(ts) AS year, ts::DATE AS date FROM entries WHERE q_obs IS NOT NULL)
FROM (
    SELECT country, year, count(*) FILTER (year BETWEEN year(start_date) AND year(end_date)) AS n_spanning
    FROM years JOIN spans USING (country) GROUP BY ALL)
NATURAL JOIN (
    SELECT country, year, count(DISTINCT station_id) AS n_reporting, count(date) AS n_basin_days
    FROM years LEFT JOIN valued USING (country, year) GROUP BY ALL)"""
