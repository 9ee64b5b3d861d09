-- uses: legs
d AS (SELECT service_date, count(*) AS stop_rows, count(DISTINCT source_pos) AS pages FROM cur GROUP BY service_date),
r AS (SELECT service_date, count(DISTINCT run_id) AS clean_runs FROM usable GROUP BY service_date),
l AS (SELECT service_date, count(*) AS legs FROM legs GROUP BY service_date)
SELECT d.service_date, d.stop_rows, d.pages, CAST(coalesce(r.clean_runs, 0) AS BIGINT) AS clean_runs, CAST(coalesce(l.legs, 0) AS BIGINT) AS legs
FROM d LEFT JOIN r USING (service_date) LEFT JOIN l USING (service_date)
