WITH phase AS (
  SELECT run_id, label || '.pcap' AS source_file, start_us, end_us FROM run_phases
  QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY phase_no) = 1
), files AS (
  SELECT run_id, source_file, arg_min(ts_us, frame_no) AS first_ts, max(ts_us) AS last_ts FROM capture_frames GROUP BY ALL
), placed AS (
  SELECT f.run_id, f.source_file, coalesce(start_us - first_ts, 0) AS off, start_us,
         CASE WHEN start_us IS NOT NULL THEN coalesce(end_us, last_ts + start_us - first_ts) END AS end_us
  FROM files f LEFT JOIN phase USING (run_id, source_file)
), events AS (
  SELECT run_id, source_file, ts_us + off AS t FROM capture_frames JOIN placed USING (run_id, source_file)
  WHERE start_us IS NULL OR ts_us + off BETWEEN start_us AND end_us
  UNION ALL SELECT run_id, source_file, start_us FROM placed WHERE start_us IS NOT NULL
  UNION ALL SELECT run_id, source_file, end_us FROM placed WHERE start_us IS NOT NULL
), gaps AS (
  SELECT run_id, source_file, lag(t) OVER w AS gap_start_us, t AS gap_end_us, (t - lag(t) OVER w) / 1e6 AS gap_s
  FROM events WINDOW w AS (PARTITION BY run_id, source_file ORDER BY t)
), longest AS (
  SELECT run_id, source_file, coalesce(max(gap_s), 0) AS longest_s FROM gaps GROUP BY ALL
)
SELECT run_id, source_file, gap_start_us, gap_end_us, gap_s, longest_s
FROM longest LEFT JOIN (SELECT * FROM gaps WHERE gap_s > 1) USING (run_id, source_file)
