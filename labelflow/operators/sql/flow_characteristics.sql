-- Per class: flows, attack port shares, ephemeral source share, duration and packet statistics.
WITH b AS (
  SELECT Label_multi, dst_port, src_port, CASE WHEN NOT isnan(flow_duration) THEN flow_duration END AS d,
         CAST(tot_fwd_pkts AS DOUBLE) AS fp, CAST(tot_bwd_pkts AS DOUBLE) AS bp
  FROM biflow_records WHERE Label_multi IS NOT NULL
)
SELECT Label_multi AS label, count(*) AS flows,
       CASE WHEN Label_multi IN ('syn_flood', 'ad_syn') THEN count(*) FILTER (WHERE dst_port = 80) * 100.0 / count(*) END AS pct_dst_80,
       CASE WHEN Label_multi IN ('udp_flood', 'ad_udp') THEN count(*) FILTER (WHERE dst_port = 53) * 100.0 / count(*) END AS pct_dst_53,
       CASE WHEN Label_multi = 'icmp_flood' THEN count(DISTINCT dst_port) END AS distinct_dst_ports,
       CASE WHEN count(src_port) > 0
            THEN count(*) FILTER (WHERE src_port BETWEEN 32768 AND 65535) * 100.0 / count(src_port) END AS pct_ephemeral_src,
       avg(d) AS mean_duration, median(d) AS median_duration,
       avg(fp) AS mean_fwd_pkts, median(fp) AS median_fwd_pkts,
       avg(bp) AS mean_bwd_pkts, median(bp) AS median_bwd_pkts
FROM b GROUP BY Label_multi
