-- uses: legs
g_x AS (
  SELECT to_station, train_class, cum_delay AS x, greatest(cum_delay, 0) AS x0 FROM arrivals WHERE cum_delay IS NOT NULL AND (TRUE)
),
g AS (
  SELECT to_station, train_class, count(*) AS n,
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
  FROM g_x GROUP BY to_station, train_class
)
SELECT to_station AS station, train_class, 'n' AS stat, CAST(n AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS count FROM g
UNION ALL SELECT to_station, train_class, '-0', 100.0 * b_0_c / n, b_0_c FROM g
UNION ALL SELECT to_station, train_class, '1-5', 100.0 * b_1_5_c / n, b_1_5_c FROM g
UNION ALL SELECT to_station, train_class, '6-10', 100.0 * b_6_10_c / n, b_6_10_c FROM g
UNION ALL SELECT to_station, train_class, '11-15', 100.0 * b_11_15_c / n, b_11_15_c FROM g
UNION ALL SELECT to_station, train_class, '16-20', 100.0 * b_16_20_c / n, b_16_20_c FROM g
UNION ALL SELECT to_station, train_class, '21-30', 100.0 * b_21_30_c / n, b_21_30_c FROM g
UNION ALL SELECT to_station, train_class, '31-45', 100.0 * b_31_45_c / n, b_31_45_c FROM g
UNION ALL SELECT to_station, train_class, '46-60', 100.0 * b_46_60_c / n, b_46_60_c FROM g
UNION ALL SELECT to_station, train_class, '61-', 100.0 * b_61_c / n, b_61_c FROM g
UNION ALL SELECT to_station, train_class, 'gt5', 100.0 * gt5_c / n, gt5_c FROM g
UNION ALL SELECT to_station, train_class, 'gt20', 100.0 * gt20_c / n, gt20_c FROM g
UNION ALL SELECT to_station, train_class, 'mean', CAST(mean AS DOUBLE), CAST(NULL AS BIGINT) FROM g
UNION ALL SELECT to_station, train_class, 'median', CAST(median AS DOUBLE), CAST(NULL AS BIGINT) FROM g
UNION ALL SELECT to_station, train_class, 'p75', CAST(p75 AS DOUBLE), CAST(NULL AS BIGINT) FROM g
UNION ALL SELECT to_station, train_class, 'p90', CAST(p90 AS DOUBLE), CAST(NULL AS BIGINT) FROM g
UNION ALL SELECT to_station, train_class, 'p99', CAST(p99 AS DOUBLE), CAST(NULL AS BIGINT) FROM g
UNION ALL SELECT to_station, train_class, 'max', CAST(max AS DOUBLE), CAST(NULL AS BIGINT) FROM g
