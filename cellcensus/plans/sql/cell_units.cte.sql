-- Needs a located_cells CTE (cell_id, latitude, longitude) defined before it.
-- Accepted EE units and the brute-force cell-to-unit pairs (every cell against
-- every edge of every part, no index), written for DuckDB as an independent
-- statement of which units strictly contain which stored cell.
/*units*/,
unit_parts AS (
    SELECT lau_id, lau_name, part, pi
    FROM (SELECT lau_id, lau_name, unnest(parts) AS part, generate_subscripts(parts, 1) AS pi
          FROM units WHERE parts IS NOT NULL)
),
unit_rings AS (
    SELECT lau_id, lau_name, pi, unnest(part) AS ring FROM unit_parts
),
edges AS (
    SELECT lau_id, lau_name, pi,
           ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (SELECT lau_id, lau_name, pi, ring, unnest(range(1, len(ring))) AS i FROM unit_rings)
),
-- EPSG:3035: Lambert azimuthal equal-area on GRS80, origin 52N 10E, offsets 4321000 / 3210000.
k0 AS (
    SELECT 6378137.0 AS a, 1.0 / 298.257222101 AS f, radians(52.0) AS phi0
),
k1 AS (
    SELECT a, phi0, f * (2 - f) AS e2, sqrt(f * (2 - f)) AS e FROM k0
),
k2 AS (
    SELECT *,
           (1 - e2) * (1 / (1 - e2) + atanh(e) / e) AS qp,
           (1 - e2) * (sin(phi0) / (1 - e2 * sin(phi0) ^ 2) + atanh(e * sin(phi0)) / e) AS q0
    FROM k1
),
k3 AS (
    SELECT *, asin(q0 / qp) AS beta0, a * sqrt(qp / 2) AS rq FROM k2
),
k AS (
    SELECT *, a * cos(phi0) / (sqrt(1 - e2 * sin(phi0) ^ 2) * rq * cos(beta0)) AS d FROM k3
),
cell_pos AS (
    SELECT c.cell_id, radians(c.latitude) AS phi, radians(c.longitude - 10.0) AS dl, k.*
    FROM located_cells c, k
    WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
      AND isfinite(c.latitude) AND isfinite(c.longitude)
      AND c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180
),
cell_beta AS (
    SELECT *, asin(greatest(-1.0, least(1.0,
               (1 - e2) * (sin(phi) / (1 - e2 * sin(phi) ^ 2) + atanh(e * sin(phi)) / e) / qp))) AS beta
    FROM cell_pos
),
cell_den AS (
    SELECT *, 1 + sin(beta0) * sin(beta) + cos(beta0) * cos(beta) * cos(dl) AS den FROM cell_beta
),
cell_xy AS (
    SELECT cell_id,
           4321000 + rq * sqrt(2 / den) * d * cos(beta) * sin(dl) AS x,
           3210000 + (rq * sqrt(2 / den) / d) * (cos(beta0) * sin(beta) - sin(beta0) * cos(beta) * cos(dl)) AS y
    FROM cell_den WHERE den > 0
),
part_tests AS (
    SELECT c.cell_id, e.lau_id, e.lau_name, e.pi,
           count(*) FILTER (WHERE (e.y1 > c.y) <> (e.y2 > c.y)
                             AND (((e.x2 - e.x1) * (c.y - e.y1) - (e.y2 - e.y1) * (c.x - e.x1)) > 0) = (e.y2 > e.y1))
               AS crossings,
           bool_or(((e.x2 - e.x1) * (c.y - e.y1) - (e.y2 - e.y1) * (c.x - e.x1)) = 0
                   AND c.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND c.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM cell_xy c, edges e
    GROUP BY ALL
),
cell_units AS (
    SELECT DISTINCT cell_id, lau_id, lau_name FROM part_tests
    WHERE crossings % 2 = 1 AND NOT on_edge
)
