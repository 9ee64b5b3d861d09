-- uses: legs
p AS (
  SELECT *, sum(delay) OVER w AS delay_sum, sum(CASE WHEN delay IS NULL THEN 1 ELSE 0 END) OVER w AS nulls
  FROM legs WINDOW w AS (PARTITION BY service_date, run_id ORDER BY leg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT service_date, run_id, leg_seq, CAST(delay_sum AS BIGINT) AS delay_sum, cum_delay, CAST(delay_sum - cum_delay AS BIGINT) AS diff
FROM p WHERE leg_type IN ('segment', 'final_segment') AND cum_delay IS NOT NULL AND nulls = 0 AND delay_sum <> cum_delay
