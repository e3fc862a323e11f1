"""DuckDB SQL equivalents of the map queries, using one row per vertex and brute-force point-in-polygon tests."""

from basinflow.queries.common_sql import ATTRIBUTES, EXCLUDED_STATIONS, FLAGGED, SPANS

# Vertices of the non-empty outlines, each paired with the next vertex in its closed ring.
_VERTICES = """
shapes AS (
    SELECT 'basin' AS layer, feature_id AS shape_id, country, station_id, rings FROM basin_outlines
    UNION ALL SELECT 'border', division_id, country, NULL, rings FROM border_outlines),
drawable AS (
    FROM shapes
    WHERE len(flatten(rings)) > 0 AND list_count(rings) = len(rings)
      AND list_bool_and([coalesce(NOT isnan(p.x) AND NOT isnan(p.y), false) FOR p IN flatten(rings)])),
vertices AS (
    SELECT layer, shape_id, ring_no, (i - 1)::INT AS vertex_no, ring[i].x AS x, ring[i].y AS y,
           ring[i % len(ring) + 1].x AS next_x, ring[i % len(ring) + 1].y AS next_y
    FROM (SELECT *, generate_subscripts(ring, 1) AS i
          FROM (SELECT layer, shape_id, (generate_subscripts(rings, 1) - 1)::INT AS ring_no, unnest(rings) AS ring
                FROM drawable)))"""

_CENTROIDS = f"""{_VERTICES},
centroids AS (
    SELECT shape_id AS feature_id, -sum(turn) / 2 AS area_deg2,
           min(x0) + sum((x + next_x - 2 * x0) * turn) / nullif(3 * sum(turn), 0) AS lon,
           min(y0) + sum((y + next_y - 2 * y0) * turn) / nullif(3 * sum(turn), 0) AS lat
    FROM (SELECT *, min(x) OVER shape AS x0, min(y) OVER shape AS y0,
                 (x - x0) * (next_y - y0) - (next_x - x0) * (y - y0) AS turn
          FROM vertices WHERE layer = 'basin' WINDOW shape AS (PARTITION BY shape_id))
    GROUP BY ALL)"""


def _snyder_q(latitude: str) -> str:
    sin_lat = f"sin(radians({latitude}))"
    return f"(1 - e * e) * ({sin_lat} / (1 - (e * {sin_lat}) ** 2) - ln((1 - e * {sin_lat}) / (1 + e * {sin_lat})) / (2 * e))"


def _snyder_m(latitude: str) -> str:
    return f"(cos(radians({latitude})) / sqrt(1 - (e * sin(radians({latitude}))) ** 2))"


_PROJECTED = f"""{_VERTICES},
polar AS (
    SELECT *, ({_snyder_m("20")} ** 2 - {_snyder_m("60")} ** 2) / ({_snyder_q("60")} - {_snyder_q("20")}) AS n,
           {_snyder_m("20")} ** 2 + n * {_snyder_q("20")} AS c,
           6378137 * sqrt(c - n * {_snyder_q("40")}) / n AS rho0,
           6378137 * sqrt(c - n * {_snyder_q("y")}) / n AS rho, n * radians(x + 96) AS theta
    FROM (SELECT *, sqrt(1 - (1 - 1 / 298.257222101) ** 2) AS e FROM vertices)),
projected AS (
    SELECT layer, shape_id, ring_no, vertex_no, rho * sin(theta) AS x, rho0 - rho * cos(theta) AS y FROM polar),
boxes AS (
    SELECT layer, shape_id, count(*) AS n_vertices,
           min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
    FROM projected GROUP BY ALL)"""

_GAUGES_IN_POLYGONS = f"""{_VERTICES}, {ATTRIBUTES},
inside AS (
    SELECT layer, shape_id, country AS inner_country, station_id AS inner_station_id
    FROM vertices JOIN attributes ON gauge_lat >= least(y, next_y) AND gauge_lat < greatest(y, next_y)
    WHERE gauge_lon < x + (gauge_lat - y) * (next_x - x) / (next_y - y)
    GROUP BY ALL HAVING count(*) % 2 = 1)"""

_SCALED = f"""{FLAGGED},
scaled AS (
    SELECT list_name, station_id, fail_count,
           CASE WHEN fail_count IS NULL THEN NULL WHEN lo = hi THEN 0
                ELSE (fail_count - lo) / (hi - lo) END AS scaled_count
    FROM (SELECT *, min(fail_count) OVER same_list AS lo, max(fail_count) OVER same_list AS hi
          FROM flagged WINDOW same_list AS (PARTITION BY list_name)))"""

_FIRST_OUTLINES = """
first_outlines AS (
    SELECT station_id, min(feature_id) AS feature_id FROM basin_outlines WHERE country = 'USA' GROUP BY ALL)"""

COVERAGE_MAP_LAYER = f"""
WITH {_PROJECTED}, {SPANS}, {EXCLUDED_STATIONS},
classed AS (
    SELECT country, station_id, start_decade, end_decade,
           ((dense_rank() OVER (ORDER BY start_decade) - 1) * count(DISTINCT end_decade) OVER ()
            + dense_rank() OVER (ORDER BY end_decade) - 1)::INT AS class_index,
           format('{{}}-{{}} ({{}})', start_decade, end_decade,
                  count(*) OVER (PARTITION BY start_decade, end_decade)) AS label
    FROM spans WHERE country IN ('USA', 'CAN') AND station_id NOT IN (FROM barred))
SELECT feature_id, classed.*, min_x, min_y, max_x, max_y
FROM basin_outlines JOIN classed USING (country, station_id)
JOIN boxes ON layer = 'basin' AND shape_id = feature_id"""

COUNTRY_MAP_LAYER = f"""
WITH {_PROJECTED}, {EXCLUDED_STATIONS}
SELECT layer, shape_id, country, if(layer = 'border', '0.4', if(country = 'CAN', 'r', 'b')) AS colour,
       n_vertices, min_x, min_y, max_x, max_y,
       NOT (max_x < -2500000 OR min_x > 3100000 OR max_y < -1600000 OR min_y > 3700000) AS in_view
FROM shapes ANTI JOIN barred USING (station_id) JOIN boxes USING (layer, shape_id)
WHERE layer = 'border' OR country IN ('USA', 'CAN')"""

FLAGGED_MARKER_LAYER = f"""
WITH {_CENTROIDS}, {_SCALED}, {_FIRST_OUTLINES}, {EXCLUDED_STATIONS}
SELECT scaled.*, lon, lat, lat + 1 AS label_lat
FROM scaled JOIN first_outlines USING (station_id) JOIN centroids USING (feature_id)
WHERE area_deg2 <> 0 AND station_id NOT IN (FROM barred)"""

FLAGGED_OUTLINE_LAYER = f"""
WITH {FLAGGED}, {EXCLUDED_STATIONS}
SELECT *, if(flagged, 'black', 'lightgray') AS colour, count(*) OVER () AS n_shown
FROM (SELECT feature_id, station_id, EXISTS (FROM flagged f WHERE f.station_id = o.station_id) AS flagged
      FROM basin_outlines o ANTI JOIN barred USING (station_id) WHERE country = 'USA')"""

BASINS_PER_COUNTRY = f"""
WITH {EXCLUDED_STATIONS},
usable AS (FROM basin_outlines ANTI JOIN barred USING (station_id) WHERE country IS NOT NULL)
SELECT country, count(*) AS n_outlines, count(DISTINCT station_id) AS n_basins,
       (row_number() OVER (ORDER BY n_outlines DESC, country))::INT AS position
FROM usable GROUP BY country
UNION ALL
SELECT 'TOTAL', count(*), count(DISTINCT (country, station_id)) FILTER (station_id IS NOT NULL), NULL FROM usable"""

PAD_STATION_ID = f"WITH {FLAGGED} FROM flagged"

MINMAX_SCALE = f"WITH {_SCALED} FROM scaled"

LOCATE_FLAGGED = f"""
WITH {_CENTROIDS}, {FLAGGED}, {_FIRST_OUTLINES}
SELECT list_name, station_id, fail_count, feature_id, lon, lat
FROM flagged LEFT JOIN first_outlines USING (station_id) LEFT JOIN centroids USING (feature_id)"""

OUTLINES_WITH_COVERAGE = f"""
WITH {SPANS} SELECT feature_id, spans.* FROM basin_outlines JOIN spans USING (country, station_id)"""

ASSIGN_CRS = f"""
WITH {_VERTICES}
SELECT shape_id AS feature_id, 'EPSG:4269' AS crs, ring_no, vertex_no, x, y FROM vertices WHERE layer = 'basin'"""

REPROJECT_ALBERS = f"""
WITH {_PROJECTED}
SELECT shape_id AS feature_id, ring_no, vertex_no, x, y, 'ESRI:102008' AS crs
FROM projected WHERE layer = 'basin'"""

OUTLINE_CENTROID = f"""
WITH {_CENTROIDS}
SELECT feature_id, country, station_id, area_deg2, lon, lat
FROM basin_outlines LEFT JOIN centroids USING (feature_id)"""

OUTLINE_BOUNDARY = f"""
WITH {_VERTICES}
SELECT layer, shape_id, ring_no,
       (count(*) + arg_max(if(x = next_x AND y = next_y, 0, 1), vertex_no))::INT AS n_vertices,
       sum(sqrt((next_x - x) ** 2 + (next_y - y) ** 2)) AS length_deg,
       arg_min(x, vertex_no) AS start_x, arg_min(y, vertex_no) AS start_y
FROM vertices GROUP BY ALL"""

OUTLINE_AREA_CHECK = f"""
WITH {_PROJECTED}, {ATTRIBUTES},
areas AS (
    SELECT shape_id AS feature_id, abs(sum((next_x - x) * (next_y + y - 2 * y0))) / 2e6 AS outline_km2
    FROM (SELECT *, first(y) OVER along AS y0, coalesce(lead(y) OVER along, y0) AS next_y,
                 coalesce(lead(x) OVER along, first(x) OVER along) AS next_x
          FROM projected WHERE layer = 'basin' WINDOW along AS (PARTITION BY shape_id, ring_no ORDER BY vertex_no))
    GROUP BY ALL)
SELECT feature_id, country, station_id, outline_km2, area_km2 AS reported_km2,
       if(area_km2 > 0, outline_km2 / area_km2, NULL) AS ratio, ratio < 0.8 OR ratio > 1.25 AS suspect
FROM basin_outlines JOIN areas USING (feature_id) LEFT JOIN attributes USING (country, station_id)"""

NESTED_GAUGES = f"""
WITH {_GAUGES_IN_POLYGONS}
SELECT feature_id, country, station_id, inner_country, inner_station_id
FROM basin_outlines JOIN inside ON layer = 'basin' AND shape_id = feature_id
WHERE country IS NOT NULL AND station_id IS NOT NULL
  AND (country, station_id) <> (inner_country, inner_station_id)"""

GAUGES_PER_DIVISION = f"""
WITH {_GAUGES_IN_POLYGONS}
SELECT division_id, country, division_name, count(shape_id) AS n_gauges
FROM border_outlines LEFT JOIN inside ON layer = 'border' AND shape_id = division_id GROUP BY ALL"""
