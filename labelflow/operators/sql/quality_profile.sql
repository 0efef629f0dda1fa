-- Per table and column: type, missing (null or NaN) and infinite cells, with the table's size.
WITH cols AS (
  SELECT table_name AS dataset, column_name AS col, data_type FROM information_schema.columns
  WHERE table_name IN ('packet_records', 'flow_stat_rows', 'biflow_records')
), long AS (
  SELECT 'packet_records' AS dataset, col, v FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), chr(0)) FROM packet_records) ON COLUMNS(*) INTO NAME col VALUE v)
  UNION ALL
  SELECT 'flow_stat_rows' AS dataset, col, v FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), chr(0)) FROM flow_stat_rows) ON COLUMNS(*) INTO NAME col VALUE v)
  UNION ALL
  SELECT 'biflow_records' AS dataset, col, v FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), chr(0)) FROM biflow_records) ON COLUMNS(*) INTO NAME col VALUE v)
), agg AS (
  SELECT long.dataset, long.col,
         count(*) FILTER (WHERE v = chr(0) OR (data_type IN ('DOUBLE', 'FLOAT') AND lower(v) IN ('nan', '-nan'))) AS missing,
         count(*) FILTER (WHERE data_type IN ('DOUBLE', 'FLOAT') AND lower(v) IN ('inf', '-inf', 'infinity', '-infinity')) AS infinite
  FROM long JOIN cols ON cols.dataset = long.dataset AND cols.col = long.col GROUP BY long.dataset, long.col
), n AS (SELECT dataset, count(*) AS columns FROM cols GROUP BY dataset),
r AS (
  SELECT 'packet_records' AS dataset, count(*) AS rows FROM packet_records
  UNION ALL SELECT 'flow_stat_rows' AS dataset, count(*) AS rows FROM flow_stat_rows
  UNION ALL SELECT 'biflow_records' AS dataset, count(*) AS rows FROM biflow_records
)
SELECT c.dataset, c.col AS "column",
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                        WHEN 'BIGINT' THEN 'bigint' WHEN 'FLOAT' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean'
                        ELSE lower(c.data_type) END AS type,
       r.rows, CAST(n.columns AS INTEGER) AS columns, coalesce(a.missing, 0) AS missing, coalesce(a.infinite, 0) AS infinite
FROM cols c JOIN n ON n.dataset = c.dataset JOIN r ON r.dataset = c.dataset
LEFT JOIN agg a ON a.dataset = c.dataset AND a.col = c.col
