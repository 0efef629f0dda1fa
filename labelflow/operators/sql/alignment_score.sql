-- Overall two-way alignment score and grade, with missing and poorly aligned labels.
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
), two AS (
  SELECT coalesce(p.label, f.label) AS label, p.first_ts AS pf, p.last_ts AS pl, p.duration_s AS pd,
         f.first_ts AS ff, f.last_ts AS fl, f.duration_s AS fd
  FROM (SELECT * FROM spans WHERE source = 'packet' AND label NOT IN ('cooldown', 'unknown')) p
  FULL OUTER JOIN (SELECT * FROM spans WHERE source = 'flow' AND label NOT IN ('cooldown', 'unknown')) f
  ON p.label = f.label
), rated AS (
  SELECT label, pl, fl,
         CASE WHEN pf IS NOT NULL AND ff IS NOT NULL THEN greatest(0.0, least(pl, fl) - greatest(pf, ff)) ELSE 0.0 END AS overlap_s,
         CASE WHEN pf IS NOT NULL AND ff IS NOT NULL THEN abs(pf - ff) ELSE 0.0 END AS start_gap_s,
         CASE WHEN pf IS NOT NULL AND ff IS NOT NULL THEN abs(pl - fl) ELSE 0.0 END AS end_gap_s,
         least(pd, fd) AS shorter, pf IS NOT NULL AS hp, ff IS NOT NULL AS hf
  FROM two
), statused AS (
  SELECT *, CASE WHEN NOT hf THEN 'MISSING IN FLOW' WHEN NOT hp THEN 'MISSING IN PACKET'
                 WHEN overlap_s < 1 THEN 'POOR OVERLAP'
                 WHEN start_gap_s > 10 OR end_gap_s > 10 THEN 'TIMING OFFSET'
                 WHEN overlap_s > 0.8 * shorter THEN 'EXCELLENT MATCH' ELSE 'GOOD OVERLAP' END AS status
  FROM rated
), s AS (
  SELECT count(*) AS labels, count(*) FILTER (WHERE status IN ('GOOD OVERLAP', 'EXCELLENT MATCH')) AS aligned,
         list_sort(list(label) FILTER (WHERE status = 'MISSING IN FLOW')) AS missing_in_flow,
         list_sort(list(label) FILTER (WHERE status = 'MISSING IN PACKET')) AS missing_in_packet,
         list_sort(list(label) FILTER (WHERE status IN ('POOR OVERLAP', 'TIMING OFFSET'))) AS poorly_aligned,
         bool_or(status = 'MISSING IN FLOW') AS any_missing_flow, max(pl) - max(fl) AS gap
  FROM statused
), g AS (SELECT *, CASE WHEN labels > 0 THEN aligned * 100.0 / labels ELSE 0.0 END AS score_pct FROM s)
SELECT labels, aligned, score_pct,
       CASE WHEN labels = 0 THEN 'NO_DATA' WHEN score_pct >= 90 THEN 'EXCELLENT' WHEN score_pct >= 70 THEN 'GOOD'
            WHEN score_pct >= 50 THEN 'FAIR' ELSE 'POOR' END AS grade,
       coalesce(missing_in_flow, []) AS missing_in_flow, coalesce(missing_in_packet, []) AS missing_in_packet,
       coalesce(poorly_aligned, []) AS poorly_aligned,
       CASE WHEN any_missing_flow AND gap > 0 THEN gap END AS collection_gap_s
FROM g
