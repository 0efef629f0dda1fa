-- Sources whose total time span is more than 10 s shorter than the longest source's.
WITH times AS (
  SELECT run_id, 'packet' AS source, trim(Label_multi) AS label, timestamp AS t FROM packet_records
  UNION ALL
  SELECT run_id, 'flow', trim(Label_multi), timestamp FROM flow_stat_rows
  UNION ALL
  SELECT run_id, 'biflow', trim(Label_multi),
         CASE WHEN regexp_full_match(trim(timestamp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(trunc(CAST(trim(timestamp) AS DECIMAL(38, 12)) * 1000000) AS BIGINT)
              ELSE epoch_us(TRY_CAST(trim(timestamp) AS TIMESTAMP)) END / 1e6
  FROM biflow_records
), kept AS (
  SELECT * FROM times WHERE t IS NOT NULL AND NOT isnan(t) AND label IS NOT NULL AND label <> ''
), spans AS (
  SELECT source, label, min(t) AS first_ts, max(t) AS last_ts, max(t) - min(t) AS duration_s, count(*) AS rows
  FROM kept GROUP BY source, label
), s AS (SELECT source, max(last_ts) - min(first_ts) AS span_s FROM spans GROUP BY source)
SELECT source, span_s, (SELECT max(span_s) FROM s) - span_s AS shortfall_s,
       (SELECT max(span_s) FROM s) - span_s > 10 AS short
FROM s WHERE (SELECT count(*) FROM s) = 3
