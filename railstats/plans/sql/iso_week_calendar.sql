-- uses: legs
d AS (SELECT DISTINCT service_date FROM legs)
SELECT service_date, CAST(isoyear(service_date) AS INTEGER) AS iso_year, CAST(week(service_date) AS INTEGER) AS iso_week,
       CAST(isodow(service_date) AS INTEGER) AS weekday,
       CAST(isoyear(service_date) AS VARCHAR) || ' - ' || CAST(week(service_date) AS VARCHAR) AS year_week
FROM d
