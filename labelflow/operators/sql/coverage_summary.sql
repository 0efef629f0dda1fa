-- Summary of the three-way alignment: statuses, grade, coverage per source, large gaps.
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
), per AS (
  SELECT label,
         max(first_ts) FILTER (WHERE source = 'packet') AS pf, max(last_ts) FILTER (WHERE source = 'packet') AS pl,
         max(duration_s) FILTER (WHERE source = 'packet') AS pd,
         max(first_ts) FILTER (WHERE source = 'flow') AS ff, max(last_ts) FILTER (WHERE source = 'flow') AS fl,
         max(duration_s) FILTER (WHERE source = 'flow') AS fd,
         max(first_ts) FILTER (WHERE source = 'biflow') AS bf, max(last_ts) FILTER (WHERE source = 'biflow') AS bl,
         max(duration_s) FILTER (WHERE source = 'biflow') AS bd
  FROM spans GROUP BY label
), pres AS (
  SELECT *, CAST(pf IS NOT NULL AS INT) + CAST(ff IS NOT NULL AS INT) + CAST(bf IS NOT NULL AS INT) AS present,
         greatest(0.0, least(pl, fl, bl) - greatest(pf, ff, bf)) AS o3,
         greatest(abs(pf - ff), abs(pf - bf), abs(ff - bf)) AS g3,
         greatest(0.0, least(pl, fl) - greatest(pf, ff)) AS o2, abs(pf - ff) AS g2
  FROM per
), three AS (
  SELECT label, present, pf IS NOT NULL AS in_packet, ff IS NOT NULL AS in_flow, bf IS NOT NULL AS in_biflow,
         CASE WHEN present = 3 THEN o3 WHEN present = 2 AND pf IS NOT NULL AND ff IS NOT NULL THEN o2 ELSE 0.0 END AS overlap_s,
         CASE WHEN present = 3 THEN g3 WHEN present = 2 AND pf IS NOT NULL AND ff IS NOT NULL THEN g2 ELSE 0.0 END AS max_gap_s,
         CASE WHEN present = 3 THEN
                CASE WHEN o3 < 1 THEN 'POOR 3-WAY OVERLAP' WHEN g3 > 30 THEN 'LARGE TIMING GAPS'
                     WHEN o3 > 0.8 * least(pd, fd, bd) THEN 'EXCELLENT 3-WAY MATCH' ELSE 'GOOD 3-WAY OVERLAP' END
              WHEN present = 2 THEN 'PARTIAL COVERAGE (2/3)' ELSE 'SINGLE SOURCE ONLY (1/3)' END AS status
  FROM pres
), s AS (
  SELECT count(*) AS labels,
         count(*) FILTER (WHERE status = 'EXCELLENT 3-WAY MATCH') AS excellent,
         count(*) FILTER (WHERE status = 'GOOD 3-WAY OVERLAP') AS good,
         count(*) FILTER (WHERE status = 'PARTIAL COVERAGE (2/3)') AS partial,
         count(*) FILTER (WHERE status = 'SINGLE SOURCE ONLY (1/3)') AS single,
         count(*) FILTER (WHERE status IN ('POOR 3-WAY OVERLAP', 'LARGE TIMING GAPS')) AS poor,
         count(*) FILTER (WHERE in_packet) AS np, count(*) FILTER (WHERE in_flow) AS nf,
         count(*) FILTER (WHERE in_biflow) AS nb,
         coalesce(list_sort(list(label) FILTER (WHERE NOT in_packet)), []) AS missing_packet,
         coalesce(list_sort(list(label) FILTER (WHERE NOT in_flow)), []) AS missing_flow,
         coalesce(list_sort(list(label) FILTER (WHERE NOT in_biflow)), []) AS missing_biflow,
         coalesce(list_sort(list(label) FILTER (WHERE max_gap_s > 30)), []) AS large_gap_labels
  FROM three
), g AS (SELECT *, CASE WHEN labels > 0 THEN (excellent + good) * 100.0 / labels ELSE 0.0 END AS score_pct FROM s)
SELECT labels, excellent, good, partial, single, poor, score_pct,
       CASE WHEN labels = 0 THEN 'NO_DATA' WHEN score_pct >= 90 THEN 'EXCELLENT' WHEN score_pct >= 70 THEN 'GOOD'
            WHEN score_pct >= 50 THEN 'FAIR' ELSE 'POOR' END AS grade,
       CASE WHEN labels > 0 THEN np * 100.0 / labels ELSE 0.0 END AS packet_coverage_pct,
       CASE WHEN labels > 0 THEN nf * 100.0 / labels ELSE 0.0 END AS flow_coverage_pct,
       CASE WHEN labels > 0 THEN nb * 100.0 / labels ELSE 0.0 END AS biflow_coverage_pct,
       missing_packet, missing_flow, missing_biflow, large_gap_labels
FROM g
