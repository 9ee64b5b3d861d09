-- uses: legs
SELECT service_date, run_id, min(run_title) AS title,
       CASE WHEN max(n_stops) < 2 THEN 'short' ELSE 'untracked' END AS reason,
       CAST(max(n_stops) AS BIGINT) AS n_stops
FROM runfacts WHERE n_stops < 2 OR NOT tracked
GROUP BY service_date, run_id
