-- Per table and column: leakage pattern lists matched by the column name, the highest risk, and the cardinality class.
WITH card AS (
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
), m AS (
  SELECT dataset, "column", cardinality,
         list_filter([CASE WHEN contains(lower("column"), 'label') OR contains(lower("column"), 'class') OR contains(lower("column"), 'attack') OR contains(lower("column"), 'malicious') OR contains(lower("column"), 'benign') OR contains(lower("column"), 'normal') THEN 'target' END,
                           CASE WHEN contains(lower("column"), 'avg_') OR contains(lower("column"), 'mean_') OR contains(lower("column"), 'std_') OR contains(lower("column"), 'var_') OR contains(lower("column"), 'min_') OR contains(lower("column"), 'max_') OR contains(lower("column"), 'sum_') OR contains(lower("column"), 'count_') OR contains(lower("column"), 'rate') THEN 'statistical' END,
                           CASE WHEN contains(lower("column"), 'tcp_flags') OR contains(lower("column"), 'icmp_type') OR contains(lower("column"), 'tcp_seq') OR contains(lower("column"), 'tcp_ack') OR contains(lower("column"), 'urgent') OR contains(lower("column"), 'rst') OR contains(lower("column"), 'syn') OR contains(lower("column"), 'fin') THEN 'protocol' END,
                           CASE WHEN contains(lower("column"), 'duration') OR contains(lower("column"), 'length') OR contains(lower("column"), 'size') OR contains(lower("column"), 'bytes') OR contains(lower("column"), 'packet_count') OR contains(lower("column"), 'byte_count') THEN 'size_duration' END,
                           CASE WHEN contains(lower("column"), 'switch_id') OR contains(lower("column"), 'port') OR contains(lower("column"), 'mac') OR contains(lower("column"), 'eth_') OR contains(lower("column"), 'vlan') OR contains(lower("column"), 'table_id') OR contains(lower("column"), 'cookie') OR contains(lower("column"), 'timestamp') OR contains(lower("column"), 'time') OR contains(lower("column"), 'seq') OR contains(lower("column"), 'sequence') OR contains(lower("column"), 'order') OR contains(lower("column"), 'index') OR contains(lower("column"), 'id') THEN 'infrastructure' END], lambda x: x IS NOT NULL) AS lists
  FROM card
)
SELECT dataset, "column", cardinality, lists,
       CASE WHEN list_contains(lists, 'target') THEN 'CRITICAL' WHEN list_contains(lists, 'statistical') THEN 'HIGH'
            WHEN list_contains(lists, 'protocol') THEN 'MEDIUM'
            WHEN list_contains(lists, 'size_duration') OR list_contains(lists, 'infrastructure') THEN 'LOW' END AS risk
FROM m
