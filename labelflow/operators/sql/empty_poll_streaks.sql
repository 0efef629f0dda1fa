-- Every 30th consecutive empty poll of a run, with the phase it fell in.
WITH p AS (
  SELECT run_id, ts_us, coalesce(len(flows), 0) = 0 AS empty,
         row_number() OVER (PARTITION BY run_id ORDER BY ts_us) AS rn
  FROM flow_polls
), s AS (
  SELECT *, rn - max(CASE WHEN empty THEN 0 ELSE rn END)
                 OVER (PARTITION BY run_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM p
)
SELECT run_id, ts_us, streak,
       coalesce((SELECT ph.label FROM run_phases ph
                 WHERE ph.run_id = s.run_id AND ph.start_us <= s.ts_us AND (ph.end_us IS NULL OR s.ts_us <= ph.end_us)
                 ORDER BY ph.phase_no DESC LIMIT 1), 'unknown') AS phase
FROM s WHERE empty AND streak > 0 AND streak % 30 = 0
