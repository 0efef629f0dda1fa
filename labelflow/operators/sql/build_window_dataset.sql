WITH rows AS (
  SELECT *, CAST(floor(timestamp) AS BIGINT) AS window_start
  FROM (SELECT DISTINCT * FROM packet_records) WHERE isfinite(timestamp)
), base AS (
  SELECT run_id, window_start, count(*) AS packets, CAST(sum(packet_length) AS BIGINT) AS bytes,
         count(*) FILTER (transport_protocol = 'UDP') AS udp_packets,
         count(*) FILTER (transport_protocol = 'ICMP') AS icmp_packets,
         count(*) FILTER (contains(tcp_flags, 'S') AND NOT contains(tcp_flags, 'A')) AS syn_packets,
         count(DISTINCT ip_src) AS sources, count(DISTINCT ip_dst) AS destinations,
         CASE WHEN count(ip_src) > 0 THEN entropy(ip_src) END AS src_entropy,
         CASE WHEN count(ip_dst) > 0 THEN entropy(ip_dst) END AS dst_entropy
  FROM rows GROUP BY ALL
), label_counts AS (
  SELECT run_id, window_start, Label_multi, count(*) AS n FROM rows WHERE Label_multi IS NOT NULL GROUP BY ALL
), labels AS (
  SELECT run_id, window_start, Label_multi FROM label_counts
  QUALIFY row_number() OVER (PARTITION BY run_id, window_start ORDER BY n DESC, Label_multi) = 1
)
SELECT base.*, Label_multi,
       CAST(CASE WHEN Label_multi IN ('normal', 'unknown') THEN 0 WHEN Label_multi IS NOT NULL THEN 1 END AS INTEGER) AS Label_binary
FROM base LEFT JOIN labels USING (run_id, window_start)
