-- uses: legs
SELECT service_date, run_id, station, count(*) AS n_rows
FROM numbered GROUP BY service_date, run_id, station HAVING count(*) > 1
