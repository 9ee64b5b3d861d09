-- uses: legs
g_x AS (
  SELECT iy, iw, wd, cum_delay AS x, greatest(cum_delay, 0) AS x0 FROM (SELECT *, CAST(isoyear(service_date) AS INTEGER) AS iy, CAST(week(service_date) AS INTEGER) AS iw, CAST(isodow(service_date) AS INTEGER) AS wd FROM arrivals) WHERE cum_delay IS NOT NULL AND (TRUE)
),
g AS (
  SELECT iy, iw, wd, count(*) AS n,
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
  FROM g_x GROUP BY iy, iw, wd
)
SELECT iy AS iso_year, iw AS iso_week, wd AS weekday, CAST(iy AS VARCHAR) || ' - ' || CAST(iw AS VARCHAR) AS year_week, mean AS value FROM g
