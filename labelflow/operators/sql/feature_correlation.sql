-- Pearson correlation of every ordered pair of the named two-way flow features.
WITH b AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *
  FROM (SELECT CAST(COLUMNS(['flow_duration', 'tot_fwd_pkts', 'tot_bwd_pkts', 'flow_pkts_s', 'fwd_pkts_s',
                             'bwd_pkts_s', 'pkt_len_mean', 'pkt_len_std', 'flow_iat_mean', 'flow_iat_std',
                             'fwd_iat_mean', 'bwd_iat_mean', 'syn_flag_cnt', 'ack_flag_cnt', 'fin_flag_cnt']) AS DOUBLE)
        FROM biflow_records)
), l AS (
  SELECT rid, feature, v FROM (UNPIVOT b ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE v) WHERE isfinite(v)
), p AS (
  SELECT x.feature AS feature_a, y.feature AS feature_b, count(*) AS pairs,
         var_pop(x.v) AS vx, var_pop(y.v) AS vy, covar_pop(x.v, y.v) AS cxy
  FROM l x JOIN l y ON x.rid = y.rid GROUP BY x.feature, y.feature
)
SELECT a.feature AS feature_a, c.feature AS feature_b, coalesce(p.pairs, 0) AS pairs,
       CASE WHEN p.pairs >= 2 AND p.vx > 0 AND p.vy > 0 THEN p.cxy / sqrt(p.vx * p.vy) END AS r
FROM (SELECT unnest(['flow_duration', 'tot_fwd_pkts', 'tot_bwd_pkts', 'flow_pkts_s', 'fwd_pkts_s',
                     'bwd_pkts_s', 'pkt_len_mean', 'pkt_len_std', 'flow_iat_mean', 'flow_iat_std',
                     'fwd_iat_mean', 'bwd_iat_mean', 'syn_flag_cnt', 'ack_flag_cnt', 'fin_flag_cnt']) AS feature) a
CROSS JOIN (SELECT unnest(['flow_duration', 'tot_fwd_pkts', 'tot_bwd_pkts', 'flow_pkts_s', 'fwd_pkts_s',
                           'bwd_pkts_s', 'pkt_len_mean', 'pkt_len_std', 'flow_iat_mean', 'flow_iat_std',
                           'fwd_iat_mean', 'bwd_iat_mean', 'syn_flag_cnt', 'ack_flag_cnt', 'fin_flag_cnt']) AS feature) c
LEFT JOIN p ON p.feature_a = a.feature AND p.feature_b = c.feature
