WITH years AS (SELECT DISTINCT year(service_date) AS y FROM raw_stops)
SELECT make_date(year, month, day) AS service_date, temp, tmin, tmax, rhum, prcp, wspd, pres
FROM weather_daily WHERE year IN (SELECT y FROM years)
