-- uses: legs
starts AS (SELECT service_date, run_id, sd FROM usable WHERE i = 1),
timed AS (
  SELECT l.*, s.sd + l.cum_sched_min AS planned, s.sd + l.cum_act_min AS actual,
         lead(l.to_station) OVER (PARTITION BY l.service_date, l.run_id ORDER BY l.leg_seq) AS leads_to
  FROM legs l LEFT JOIN starts s ON l.service_date = s.service_date AND l.run_id IS NOT DISTINCT FROM s.run_id
),
losses AS (
  SELECT service_date, least(from_station, to_station) AS station_a, greatest(from_station, to_station) AS station_b, run_id, actual, delay
  FROM timed WHERE leg_type IN ('segment', 'final_segment') AND delay > 5 AND delay <= 720 AND actual IS NOT NULL
),
gaps AS (
  SELECT *, actual - lag(actual) OVER (PARTITION BY service_date, station_a, station_b ORDER BY actual) AS gap FROM losses
),
series AS (
  SELECT *, sum(CASE WHEN gap <= 60 THEN 0 ELSE 1 END)
              OVER (PARTITION BY service_date, station_a, station_b ORDER BY actual, gap DESC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS incident
  FROM gaps
)
SELECT service_date, station_a, station_b, min(actual) AS first_min, max(actual) AS last_min,
       count(DISTINCT coalesce(run_id, -1)) AS trains, CAST(sum(delay) AS BIGINT) AS lost_minutes
FROM series GROUP BY service_date, station_a, station_b, incident
