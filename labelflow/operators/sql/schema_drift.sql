-- Columns each later imported table lacks or adds against the packet table.
WITH c AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN ('packet_records', 'flow_stat_rows', 'biflow_records')
), t AS (SELECT * FROM (VALUES ('flow_stat_rows'), ('biflow_records')) v(dataset)),
m AS (
  SELECT t.dataset,
         coalesce((SELECT list(r.column_name ORDER BY r.column_name) FROM c r WHERE r.table_name = 'packet_records'
                   AND r.column_name NOT IN (SELECT column_name FROM c o WHERE o.table_name = t.dataset)), []) AS missing,
         coalesce((SELECT list(o.column_name ORDER BY o.column_name) FROM c o WHERE o.table_name = t.dataset
                   AND o.column_name NOT IN (SELECT column_name FROM c r WHERE r.table_name = 'packet_records')), []) AS extra
  FROM t
)
SELECT dataset, missing, extra, len(missing) = 0 AND len(extra) = 0 AS consistent FROM m
