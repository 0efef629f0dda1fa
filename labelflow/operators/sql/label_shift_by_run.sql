-- Per table, run and class: rows, share in the run, share in the whole table and the difference.
WITH t AS (
  SELECT 'packet_records' AS dataset, run_id, Label_multi FROM packet_records
  UNION ALL SELECT 'flow_stat_rows', run_id, Label_multi FROM flow_stat_rows
  UNION ALL SELECT 'biflow_records', run_id, Label_multi FROM biflow_records
), g AS (SELECT dataset, run_id, Label_multi AS label, count(*) AS rows FROM t GROUP BY ALL),
s AS (
  SELECT *, rows * 100.0 / sum(rows) OVER (PARTITION BY dataset, run_id) AS run_pct,
         sum(rows) OVER (PARTITION BY dataset, label) * 100.0 / sum(rows) OVER (PARTITION BY dataset) AS overall_pct
  FROM g
)
SELECT dataset, run_id, label, rows, run_pct, overall_pct, run_pct - overall_pct AS shift_pct FROM s
WHERE label IS NOT NULL
