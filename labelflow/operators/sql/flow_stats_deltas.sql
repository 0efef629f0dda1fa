-- Per distinct rule reading: counters added since the rule's previous reading, and the interval rates.
WITH r AS (
  SELECT DISTINCT run_id, switch_id, table_id, cookie, priority, in_port, eth_src, eth_dst, out_port, timestamp,
         packet_count, byte_count, Label_multi
  FROM flow_stat_rows WHERE switch_id IS NOT NULL
), l AS (
  SELECT *, CAST(round(timestamp * 1000000) AS BIGINT) AS ts_us,
         lag(CAST(round(timestamp * 1000000) AS BIGINT)) OVER w AS prev_ts,
         lag(packet_count) OVER w AS prev_packets, lag(byte_count) OVER w AS prev_bytes,
         row_number() OVER w AS k
  FROM r
  WINDOW w AS (PARTITION BY run_id, switch_id, table_id, cookie, priority, in_port, eth_src, eth_dst, out_port
               ORDER BY CAST(round(timestamp * 1000000) AS BIGINT), packet_count, byte_count, Label_multi NULLS FIRST)
), d AS (
  SELECT *,
         CASE WHEN k = 1 THEN NULL WHEN packet_count < prev_packets THEN packet_count ELSE packet_count - prev_packets END AS packets_added,
         CASE WHEN k = 1 THEN NULL WHEN packet_count < prev_packets THEN byte_count ELSE byte_count - prev_bytes END AS bytes_added,
         CASE WHEN k > 1 THEN (ts_us - prev_ts) / 1e6 END AS interval_s
  FROM l
)
SELECT run_id, switch_id, table_id, cookie, priority, in_port, eth_src, eth_dst, out_port, timestamp, packet_count,
       byte_count, packets_added, bytes_added, interval_s, Label_multi,
       CASE WHEN interval_s > 0 THEN packets_added / interval_s END AS pkt_rate_interval,
       CASE WHEN interval_s > 0 THEN bytes_added / interval_s END AS byte_rate_interval
FROM d
