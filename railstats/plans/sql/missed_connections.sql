-- uses: legs
starts AS (SELECT service_date, run_id, sd FROM usable WHERE i = 1),
timed AS (
  SELECT l.*, s.sd + l.cum_sched_min AS planned, s.sd + l.cum_act_min AS actual,
         lead(l.to_station) OVER (PARTITION BY l.service_date, l.run_id ORDER BY l.leg_seq) AS leads_to
  FROM legs l LEFT JOIN starts s ON l.service_date = s.service_date AND l.run_id IS NOT DISTINCT FROM s.run_id
),
pairs AS (
  SELECT a.service_date, a.to_station AS station, a.actual AS arrived, d.actual AS departed,
         row_number() OVER (PARTITION BY a.service_date, a.run_id, a.leg_seq, d.leads_to
                            ORDER BY d.planned, d.run_id NULLS LAST, d.leg_seq) AS choice
  FROM timed a JOIN timed d
    ON a.service_date = d.service_date AND a.to_station = d.from_station AND d.planned BETWEEN a.planned + 5 AND a.planned + 60
   AND d.leads_to <> a.from_station AND d.run_id IS DISTINCT FROM a.run_id
  WHERE a.leg_type IN ('segment', 'final_segment') AND d.leg_type IN ('origin', 'dwell')
)
SELECT service_date, station, count(*) AS connections, count(*) FILTER (WHERE departed < arrived) AS missed,
       100.0 * count(*) FILTER (WHERE departed < arrived) / count(*) AS missed_share
FROM pairs WHERE choice = 1 AND arrived IS NOT NULL AND departed IS NOT NULL GROUP BY service_date, station
