-- uses: legs
ends AS (SELECT from_station AS station FROM legs UNION ALL SELECT to_station FROM legs WHERE to_station <> from_station),
known AS (SELECT DISTINCT name FROM railway_nodes WHERE name IS NOT NULL AND name <> '')
SELECT station, count(*) AS n_legs FROM ends WHERE station NOT IN (SELECT name FROM known) GROUP BY station
