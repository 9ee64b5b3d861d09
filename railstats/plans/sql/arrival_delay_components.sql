-- uses: legs
p AS (
  SELECT *,
    max(CASE WHEN leg_type = 'origin' THEN delay END) OVER w AS departure_part,
    coalesce(sum(CASE WHEN leg_type = 'dwell' THEN delay END) OVER w, 0) AS dwell_part,
    sum(CASE WHEN leg_type IN ('segment', 'final_segment') THEN delay END) OVER w AS running_part,
    sum(CASE WHEN delay IS NULL THEN 1 ELSE 0 END) OVER w AS nulls
  FROM legs WINDOW w AS (PARTITION BY service_date, run_id ORDER BY leg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT service_date, run_id, leg_seq, to_station, train_class, CAST(departure_part AS BIGINT) AS departure_part,
       CAST(dwell_part AS BIGINT) AS dwell_part, CAST(running_part AS BIGINT) AS running_part, cum_delay
FROM p WHERE leg_type IN ('segment', 'final_segment') AND cum_delay IS NOT NULL AND nulls = 0
