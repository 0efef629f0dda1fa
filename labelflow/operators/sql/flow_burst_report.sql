-- Per run and phase: the highest per-interval packet rate of any rule and the rule holding it.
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
), e AS (
  SELECT *, CASE WHEN interval_s > 0 THEN packets_added / interval_s END AS pkt_rate_interval FROM d
), b AS (
  SELECT run_id, Label_multi AS phase,
         max({'r': pkt_rate_interval, 't': timestamp, 's': switch_id, 'tb': table_id, 'c': cookie, 'p': priority,
              'i': in_port, 'es': eth_src, 'ed': eth_dst, 'o': out_port}) AS m,
         count(*) AS rated_readings
  FROM e WHERE pkt_rate_interval IS NOT NULL GROUP BY run_id, Label_multi
)
SELECT run_id, phase, m.r AS max_pkt_rate, m.t AS at_timestamp, m.s AS switch_id, m.tb AS table_id, m.c AS cookie,
       m.p AS priority, m.i AS in_port, m.es AS eth_src, m.ed AS eth_dst, m.o AS out_port, rated_readings
FROM b
