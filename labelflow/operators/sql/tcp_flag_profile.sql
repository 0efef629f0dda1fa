-- Mean and maximum TCP flag counts per flow for the SYN attack classes.
WITH r AS (SELECT DISTINCT Label_multi AS label FROM biflow_records WHERE Label_multi IN ('syn_flood', 'ad_syn')),
f AS (SELECT * FROM (VALUES ('syn'), ('ack'), ('fin'), ('rst'), ('psh')) v(flag)),
v AS (
  SELECT Label_multi AS label, 'syn' AS flag, syn_flag_cnt AS x FROM biflow_records WHERE Label_multi IN ('syn_flood', 'ad_syn')
  UNION ALL SELECT Label_multi, 'ack', ack_flag_cnt FROM biflow_records WHERE Label_multi IN ('syn_flood', 'ad_syn')
  UNION ALL SELECT Label_multi, 'fin', fin_flag_cnt FROM biflow_records WHERE Label_multi IN ('syn_flood', 'ad_syn')
  UNION ALL SELECT Label_multi, 'rst', rst_flag_cnt FROM biflow_records WHERE Label_multi IN ('syn_flood', 'ad_syn')
  UNION ALL SELECT Label_multi, 'psh', psh_flag_cnt FROM biflow_records WHERE Label_multi IN ('syn_flood', 'ad_syn')
)
SELECT r.label, f.flag, avg(CAST(v.x AS DOUBLE)) AS mean, CAST(max(v.x) AS BIGINT) AS max
FROM r CROSS JOIN f LEFT JOIN v ON v.label = r.label AND v.flag = f.flag GROUP BY r.label, f.flag
