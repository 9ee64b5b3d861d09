-- uses: legs
g_x AS (
  SELECT service_date, cum_delay AS x, greatest(cum_delay, 0) AS x0 FROM arrivals WHERE cum_delay IS NOT NULL AND (TRUE)
),
g AS (
  SELECT service_date, count(*) AS n,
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
  FROM g_x GROUP BY service_date
)
SELECT service_date, '-0' AS band, 100.0 * b_0_c / n AS value, b_0_c AS count FROM g
UNION ALL SELECT service_date, '1-5', 100.0 * b_1_5_c / n, b_1_5_c FROM g
UNION ALL SELECT service_date, '6-10', 100.0 * b_6_10_c / n, b_6_10_c FROM g
UNION ALL SELECT service_date, '11-15', 100.0 * b_11_15_c / n, b_11_15_c FROM g
UNION ALL SELECT service_date, '16-20', 100.0 * b_16_20_c / n, b_16_20_c FROM g
UNION ALL SELECT service_date, '21-30', 100.0 * b_21_30_c / n, b_21_30_c FROM g
UNION ALL SELECT service_date, '31-45', 100.0 * b_31_45_c / n, b_31_45_c FROM g
UNION ALL SELECT service_date, '46-60', 100.0 * b_46_60_c / n, b_46_60_c FROM g
UNION ALL SELECT service_date, '61-', 100.0 * b_61_c / n, b_61_c FROM g
