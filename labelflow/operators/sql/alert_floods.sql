WITH rows AS (
  SELECT *, CAST(floor(timestamp / 10) * 10 AS BIGINT) AS w FROM packet_records
  WHERE ip_dst IS NOT NULL AND isfinite(timestamp)
), hosts AS (
  SELECT run_id, w, ip_dst, count(*) AS n, sum(count(*)) OVER (PARTITION BY run_id, w) AS total FROM rows
  GROUP BY run_id, w, ip_dst
), flooded AS (
  SELECT *, w - 10 * row_number() OVER (PARTITION BY run_id, ip_dst ORDER BY w) AS series FROM hosts
  WHERE n >= 5 AND n > 0.5 * total
), peaks AS (
  SELECT run_id, ip_dst, series, max(n) AS peak_packets FROM flooded GROUP BY ALL
)
SELECT f.run_id, f.ip_dst, min(f.w) AS start_s, max(f.w) + 10 AS end_s, count(*) AS packets, any_value(peak_packets) AS peak_packets,
       count(DISTINCT ip_src) AS sources,
       CASE WHEN count(Label_binary) > 0 THEN count(*) FILTER (Label_binary = 1) / count(Label_binary) * 100 END AS attack_pct
FROM flooded f JOIN rows r ON r.run_id = f.run_id AND r.w = f.w AND r.ip_dst = f.ip_dst
     JOIN peaks p ON p.run_id = f.run_id AND p.ip_dst = f.ip_dst AND p.series = f.series
GROUP BY f.run_id, f.ip_dst, f.series
