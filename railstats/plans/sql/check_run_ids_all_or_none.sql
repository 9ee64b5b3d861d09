-- uses: legs
SELECT service_date, count(run_id) AS rows_with_id, count(*) - count(run_id) AS rows_without_id
FROM dom WHERE km IS NOT NULL
GROUP BY service_date
HAVING count(run_id) > 0 AND count(*) - count(run_id) > 0
