WITH p AS (SELECT DISTINCT * EXCLUDE (run_id) FROM packet_records WHERE coalesce(Label_multi, '') NOT IN ('unknown', 'cooldown')),
     f AS (SELECT DISTINCT * EXCLUDE (run_id) FROM flow_stat_rows WHERE coalesce(Label_multi, '') NOT IN ('unknown', 'cooldown')),
     b AS (SELECT DISTINCT * EXCLUDE (run_id) FROM biflow_records WHERE coalesce(Label_multi, '') NOT IN ('unknown', 'cooldown')),
     read AS (
  SELECT 'packet_records' AS dataset, run_id, Label_multi FROM packet_records
  UNION ALL SELECT 'flow_stat_rows', run_id, Label_multi FROM flow_stat_rows
  UNION ALL SELECT 'biflow_records', run_id, Label_multi FROM biflow_records
), published AS (
  SELECT 'packet_records' AS dataset, Label_multi FROM p
  UNION ALL SELECT 'flow_stat_rows', Label_multi FROM f
  UNION ALL SELECT 'biflow_records', Label_multi FROM b
), i AS (
  SELECT dataset, count(DISTINCT run_id) AS runs, count(*) AS rows_in,
         count(*) FILTER (Label_multi IN ('unknown', 'cooldown')) AS label_dropped FROM read GROUP BY ALL
), o AS (
  SELECT dataset, count(*) AS rows_out,
         list_sort(coalesce(list(DISTINCT Label_multi) FILTER (Label_multi IS NOT NULL), [])) AS labels FROM published GROUP BY ALL
)
SELECT dataset, runs, rows_in, label_dropped, rows_in - label_dropped - rows_out AS duplicates, rows_out, labels
FROM i JOIN o USING (dataset)
