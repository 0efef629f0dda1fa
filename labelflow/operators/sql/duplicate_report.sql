-- Original, repeated and remaining rows per imported table, with a TOTAL row.
WITH c AS (
  SELECT 'packet_records' AS dataset, (SELECT count(*) FROM packet_records) AS original,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM packet_records)) AS remaining
  UNION ALL
  SELECT 'flow_stat_rows', (SELECT count(*) FROM flow_stat_rows), (SELECT count(*) FROM (SELECT DISTINCT * FROM flow_stat_rows))
  UNION ALL
  SELECT 'biflow_records', (SELECT count(*) FROM biflow_records), (SELECT count(*) FROM (SELECT DISTINCT * FROM biflow_records))
), a AS (
  SELECT * FROM c UNION ALL SELECT 'TOTAL', CAST(sum(original) AS BIGINT), CAST(sum(remaining) AS BIGINT) FROM c
)
SELECT dataset, original, original - remaining AS duplicates, remaining,
       CASE WHEN original > 0 THEN (original - remaining) * 100.0 / original ELSE 0.0 END AS reduction_pct
FROM a
