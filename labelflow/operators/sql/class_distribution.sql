-- Rows and share per class, per binary class and in total, for each imported table.
WITH t AS (
  SELECT 'packet_records' AS dataset, Label_multi, Label_binary FROM packet_records
  UNION ALL SELECT 'flow_stat_rows', Label_multi, Label_binary FROM flow_stat_rows
  UNION ALL SELECT 'biflow_records', Label_multi, Label_binary FROM biflow_records
), n AS (SELECT dataset, count(*) AS total FROM t GROUP BY dataset)
SELECT t.dataset, 'multi' AS level, Label_multi AS value, count(*) AS rows, count(*) * 100.0 / any_value(total) AS pct
FROM t JOIN n USING (dataset) WHERE Label_multi IS NOT NULL GROUP BY t.dataset, Label_multi
UNION ALL
SELECT t.dataset, 'binary', CAST(Label_binary AS VARCHAR), count(*), count(*) * 100.0 / any_value(total)
FROM t JOIN n USING (dataset) WHERE Label_binary IS NOT NULL GROUP BY t.dataset, Label_binary
UNION ALL
SELECT dataset, 'total', NULL, total, 100.0 FROM n
