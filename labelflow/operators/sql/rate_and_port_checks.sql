-- Flood classes: low mean packet rate; SYN and UDP floods: mostly ephemeral source ports.
WITH a AS (
  SELECT Label_multi AS label, count(*) AS flows,
         avg(CASE WHEN NOT isnan(flow_pkts_s) THEN flow_pkts_s END) AS mean_pkts_s,
         CASE WHEN Label_multi IN ('syn_flood', 'udp_flood') AND count(src_port) > 0
              THEN count(*) FILTER (WHERE src_port BETWEEN 32768 AND 65535) * 100.0 / count(src_port) END AS ephemeral_pct
  FROM biflow_records WHERE Label_multi IN ('syn_flood', 'udp_flood', 'icmp_flood') GROUP BY Label_multi
)
SELECT label, flows, mean_pkts_s, mean_pkts_s < 50 AS low_rate, ephemeral_pct, ephemeral_pct > 80 AS ephemeral_ok FROM a
