WITH files AS (
  SELECT run_id, replace(source_file, '.pcap', '') AS label, arg_min(ts_us, frame_no) AS start_us, max(ts_us) AS last_us
  FROM capture_frames
  WHERE source_file IN ('normal.pcap', 'syn_flood.pcap', 'udp_flood.pcap', 'icmp_flood.pcap')
    AND run_id NOT IN (SELECT run_id FROM run_phases)
  GROUP BY ALL
)
SELECT run_id, phase_no, label, start_us, end_us, 'stored' AS source FROM run_phases
UNION ALL
SELECT run_id, CAST(row_number() OVER w AS INTEGER), label, start_us, least(last_us, lead(start_us) OVER w), 'captures'
FROM files WINDOW w AS (PARTITION BY run_id ORDER BY start_us, label)
