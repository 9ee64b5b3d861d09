-- uses: legs
st AS (SELECT name AS station, arg_min(node_id, node_id) AS node_id FROM railway_nodes WHERE name IS NOT NULL AND name <> '' GROUP BY name),
stn AS (SELECT s.station, s.node_id, CASE WHEN regexp_full_match(r.lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(r.lat, E' \t\n\r\f\v') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(r.lon, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(r.lon, E' \t\n\r\f\v') AS DOUBLE) END AS lon FROM st s JOIN railway_nodes r ON r.node_id = s.node_id),
g_x AS (
  SELECT to_station, cum_delay AS x, greatest(cum_delay, 0) AS x0 FROM arrivals WHERE cum_delay IS NOT NULL AND (service_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31')
),
g AS (
  SELECT to_station, count(*) AS n,
    count(*) FILTER (WHERE x <= 0) AS b_0_c,
    count(*) FILTER (WHERE x > 0 AND x <= 5) AS b_1_5_c,
    count(*) FILTER (WHERE x > 5 AND x <= 10) AS b_6_10_c,
    count(*) FILTER (WHERE x > 10 AND x <= 15) AS b_11_15_c,
    count(*) FILTER (WHERE x > 15 AND x <= 20) AS b_16_20_c,
    count(*) FILTER (WHERE x > 20 AND x <= 30) AS b_21_30_c,
    count(*) FILTER (WHERE x > 30 AND x <= 45) AS b_31_45_c,
    count(*) FILTER (WHERE x > 45 AND x <= 60) AS b_46_60_c,
    count(*) FILTER (WHERE x > 60) AS b_61_c,
    count(*) FILTER (WHERE x > 5) AS gt5_c, count(*) FILTER (WHERE x > 20) AS gt20_c,
    avg(x0) AS mean, CAST(median(x0) AS DOUBLE) AS median,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.99) AS p99,
    CAST(max(x0) AS DOUBLE) AS max
  FROM g_x GROUP BY to_station
)
SELECT g.to_station AS station, stn.lat, stn.lon, CAST(g.n AS BIGINT) AS n, g.mean AS value FROM g JOIN stn ON stn.station = g.to_station
