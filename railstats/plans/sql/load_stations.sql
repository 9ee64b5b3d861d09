WITH st AS (SELECT name AS station, arg_min(node_id, node_id) AS node_id FROM railway_nodes WHERE name IS NOT NULL AND name <> '' GROUP BY name),
stn AS (SELECT s.station, s.node_id, CASE WHEN regexp_full_match(r.lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(r.lat, E' \t\n\r\f\v') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(r.lon, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(r.lon, E' \t\n\r\f\v') AS DOUBLE) END AS lon FROM st s JOIN railway_nodes r ON r.node_id = s.node_id)
SELECT station, node_id, lat, lon FROM stn
