-- Distinct values per column (null and NaN each one value) and a cardinality class.
WITH d AS (
  SELECT 'packet_records' AS dataset, col, count(DISTINCT v) AS n_distinct, (SELECT count(*) FROM packet_records) AS rows
  FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), chr(0)) FROM packet_records) ON COLUMNS(*) INTO NAME col VALUE v)
  GROUP BY col
  UNION ALL
  SELECT 'flow_stat_rows' AS dataset, col, count(DISTINCT v) AS n_distinct, (SELECT count(*) FROM flow_stat_rows) AS rows
  FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), chr(0)) FROM flow_stat_rows) ON COLUMNS(*) INTO NAME col VALUE v)
  GROUP BY col
  UNION ALL
  SELECT 'biflow_records' AS dataset, col, count(DISTINCT v) AS n_distinct, (SELECT count(*) FROM biflow_records) AS rows
  FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), chr(0)) FROM biflow_records) ON COLUMNS(*) INTO NAME col VALUE v)
  GROUP BY col
)
SELECT dataset, col AS "column", rows, n_distinct AS "distinct",
       CASE WHEN n_distinct <= 1 THEN 'constant' WHEN n_distinct < 5 THEN 'low' WHEN n_distinct > 0.9 * rows THEN 'high'
            WHEN n_distinct < 0.05 * rows THEN 'near_constant' ELSE 'unclassified' END AS cardinality
FROM d
