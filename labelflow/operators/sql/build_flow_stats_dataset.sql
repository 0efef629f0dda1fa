-- Counter polls to the labelled flow statistics table.
WITH r AS (
  SELECT p.run_id, p.ts_us, u.f FROM flow_polls p
  LEFT JOIN LATERAL (SELECT unnest(p.flows) AS f) u ON true
), c AS (
  SELECT run_id, ts_us, f.switch_id AS switch_id, f.table_id AS table_id, f.cookie AS cookie, f.priority AS priority,
         f.match AS m, coalesce(f.actions, f.instructions) AS a,
         coalesce(f.packet_count, 0) AS packet_count, coalesce(f.byte_count, 0) AS byte_count,
         coalesce(f.duration_sec, 0) AS duration_sec, coalesce(f.duration_nsec, 0) AS duration_nsec
  FROM r
), x AS (
  SELECT *, regexp_matches(m, '''in_port'': (\d+).*''eth_src'': ''([0-9a-fA-F:]+)''.*''eth_dst'': ''([0-9a-fA-F:]+)''') AS hit,
         duration_sec + duration_nsec / 1e9 AS d,
         coalesce((SELECT ph.label FROM run_phases ph
                   WHERE ph.run_id = c.run_id AND ph.start_us <= c.ts_us AND (ph.end_us IS NULL OR c.ts_us <= ph.end_us)
                   ORDER BY ph.phase_no DESC LIMIT 1), 'unknown') AS lab
  FROM c
)
SELECT run_id, ts_us / 1e6 AS timestamp, switch_id, table_id, cookie, priority,
       CASE WHEN hit THEN CAST(regexp_extract(m, '''in_port'': (\d+)', 1) AS BIGINT) END AS in_port,
       CASE WHEN hit THEN regexp_extract(m, '''eth_src'': ''([0-9a-fA-F:]+)''', 1) END AS eth_src,
       CASE WHEN hit THEN regexp_extract(m, '''eth_dst'': ''([0-9a-fA-F:]+)''', 1) END AS eth_dst,
       CASE WHEN regexp_matches(a, 'port=(\d+)') THEN CAST(regexp_extract(a, 'port=(\d+)', 1) AS BIGINT) END AS out_port,
       packet_count, byte_count, duration_sec, duration_nsec,
       CASE WHEN packet_count > 0 THEN byte_count / packet_count ELSE 0.0 END AS avg_pkt_size,
       CASE WHEN d > 0 THEN packet_count / d ELSE 0.0 END AS pkt_rate,
       CASE WHEN d > 0 THEN byte_count / d ELSE 0.0 END AS byte_rate,
       lab AS Label_multi, CASE WHEN lab = 'normal' THEN 0 ELSE 1 END AS Label_binary
FROM x WHERE lab NOT IN ('cooldown', 'unknown')
