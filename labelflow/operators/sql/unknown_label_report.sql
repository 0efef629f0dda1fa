-- Per imported table: rows, distinct labels, rows labelled unknown and their share.
WITH t AS (
  SELECT 'packet_records' AS dataset, Label_multi FROM packet_records
  UNION ALL SELECT 'flow_stat_rows', Label_multi FROM flow_stat_rows
  UNION ALL SELECT 'biflow_records', Label_multi FROM biflow_records
)
SELECT dataset, count(*) AS rows, count(DISTINCT Label_multi) AS distinct_labels,
       count(*) FILTER (WHERE Label_multi = 'unknown') AS unknown_rows,
       CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE Label_multi = 'unknown') * 100.0 / count(*), 2) ELSE 0.0 END AS unknown_pct,
       list_sort(list_distinct(list(Label_multi))) AS labels
FROM t GROUP BY dataset
