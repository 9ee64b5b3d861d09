-- uses: legs
st AS (SELECT name AS station, min(node_id) AS node_id FROM railway_nodes WHERE name IS NOT NULL AND name <> '' GROUP BY name),
stn AS (SELECT s.station, TRY_CAST(r.lat AS DOUBLE) AS lat, TRY_CAST(r.lon AS DOUBLE) AS lon FROM st s JOIN railway_nodes r ON r.node_id = s.node_id),
c AS (SELECT from_station AS station, count(*) AS count FROM legs WHERE leg_type = 'origin' AND service_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' GROUP BY from_station)
SELECT c.station, stn.lat, stn.lon, c.count FROM c JOIN stn USING (station)
