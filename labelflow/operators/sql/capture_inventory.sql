-- Listed capture files and absent class files: size, frames, validity and reason.
WITH runs AS (SELECT run_id FROM capture_listing UNION SELECT run_id FROM capture_frames),
exp AS (
  SELECT run_id, f AS source_file FROM runs
  CROSS JOIN (VALUES ('normal.pcap'), ('syn_flood.pcap'), ('udp_flood.pcap'), ('icmp_flood.pcap')) v(f)
), rows AS (
  SELECT run_id, source_file, size_bytes, true AS listed FROM capture_listing
  UNION ALL
  SELECT run_id, source_file, NULL, false FROM exp e
  WHERE NOT EXISTS (SELECT 1 FROM capture_listing l WHERE l.run_id = e.run_id AND l.source_file = e.source_file)
), n AS (SELECT run_id, source_file, count(*) AS frames FROM capture_frames GROUP BY ALL), r AS (
  SELECT rows.run_id, rows.source_file, size_bytes, coalesce(n.frames, 0) AS frames,
         CASE WHEN NOT listed OR size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty'
              WHEN coalesce(n.frames, 0) = 0 THEN 'no_frames' END AS reason
  FROM rows LEFT JOIN n ON n.run_id = rows.run_id AND n.source_file = rows.source_file
)
SELECT run_id, source_file, size_bytes, frames, reason IS NULL AS valid, reason FROM r
