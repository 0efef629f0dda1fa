-- Each class's frames in one time order (file order for a class with one file), numbered per combined file.
WITH f AS (
  SELECT *, regexp_extract(source_file, '^(.*)\.pcap$', 1) AS cls FROM capture_frames
  WHERE source_file IN ('normal.pcap', 'syn_flood.pcap', 'udp_flood.pcap', 'icmp_flood.pcap')
), k AS (
  SELECT *, count(DISTINCT run_id) OVER (PARTITION BY cls) AS files FROM f
)
SELECT cls || '_combined.pcap' AS combined_file,
       row_number() OVER (PARTITION BY cls ORDER BY CASE WHEN files > 1 THEN ts_us ELSE 0 END, run_id, frame_no) AS merged_no,
       run_id, frame_no, ts_us, link_type, frame
FROM k
