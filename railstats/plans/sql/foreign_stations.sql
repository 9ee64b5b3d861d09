-- uses: legs
SELECT station, count(DISTINCT service_date) AS n_days, count(*) AS n_rows
FROM blank WHERE km IS NULL GROUP BY station
