-- Per class capture file: first frame time, class phase start, clock offset, yield and fallback flag.
WITH f AS (
  SELECT *, regexp_extract(source_file, '^(.*)\.pcap$', 1) AS cls FROM capture_frames
  WHERE source_file IN ('normal.pcap', 'syn_flood.pcap', 'udp_flood.pcap', 'icmp_flood.pcap')
), files AS (
  SELECT run_id, source_file, any_value(cls) AS cls, arg_min(ts_us, frame_no) AS first_ts, count(*) AS processed
  FROM f GROUP BY run_id, source_file
), starts AS (
  SELECT run_id, label, arg_min(start_us, phase_no) AS class_start FROM run_phases GROUP BY run_id, label
), o AS (
  SELECT files.*, s.class_start, s.class_start - files.first_ts AS offset_us
  FROM files LEFT JOIN starts s ON s.run_id = files.run_id AND s.label = files.cls
), lab AS (
  SELECT f.run_id, f.source_file, f.ts_us, o.offset_us, o.first_ts,
         coalesce((SELECT ph.label FROM run_phases ph
                   WHERE ph.run_id = f.run_id AND ph.start_us <= f.ts_us + o.offset_us
                     AND (ph.end_us IS NULL OR f.ts_us + o.offset_us <= ph.end_us)
                   ORDER BY ph.phase_no DESC LIMIT 1), 'unknown') AS label
  FROM f JOIN o ON o.run_id = f.run_id AND o.source_file = f.source_file
), k AS (
  SELECT run_id, source_file,
         count(*) FILTER (WHERE offset_us IS NOT NULL AND label IN ('normal', 'syn_flood', 'udp_flood', 'icmp_flood')) AS aligned,
         count(*) FILTER (WHERE ts_us BETWEEN first_ts AND first_ts + 3600000000) AS in_window
  FROM lab GROUP BY run_id, source_file
)
SELECT o.run_id, o.source_file, first_ts AS first_frame_us, class_start AS class_start_us, offset_us,
       offset_us / 1e6 AS offset_s, processed,
       CASE WHEN offset_us IS NULL OR aligned = 0 THEN in_window ELSE aligned END AS kept,
       offset_us IS NULL OR aligned = 0 AS fallback
FROM o JOIN k ON k.run_id = o.run_id AND k.source_file = o.source_file
