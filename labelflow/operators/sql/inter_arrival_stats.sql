-- Per capture file: gaps between consecutive frames in file order.
WITH g AS (
  SELECT run_id, source_file,
         (ts_us - lag(ts_us) OVER (PARTITION BY run_id, source_file ORDER BY frame_no)) / 1e6 AS gap
  FROM capture_frames
)
SELECT run_id, source_file, count(*) AS frames, coalesce(avg(gap), 0.0) AS mean_s,
       coalesce(median(gap), 0.0) AS median_s, coalesce(stddev_pop(gap), 0.0) AS std_s
FROM g GROUP BY run_id, source_file
