-- Per numeric packet feature and binary class: statistics over non-null values and the separation flags.
WITH r AS (SELECT * FROM packet_records WHERE Label_binary IS NOT NULL),
l AS (
  SELECT 'ip_proto' AS feature, Label_binary AS class, CAST(ip_proto AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'ip_ttl' AS feature, Label_binary AS class, CAST(ip_ttl AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'ip_len' AS feature, Label_binary AS class, CAST(ip_len AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'ip_tos' AS feature, Label_binary AS class, CAST(ip_tos AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'ip_version' AS feature, Label_binary AS class, CAST(ip_version AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'ip_frag_offset' AS feature, Label_binary AS class, CAST(ip_frag_offset AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'tcp_window' AS feature, Label_binary AS class, CAST(tcp_window AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'tcp_urgent' AS feature, Label_binary AS class, CAST(tcp_urgent AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'udp_len' AS feature, Label_binary AS class, CAST(udp_len AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'udp_checksum' AS feature, Label_binary AS class, CAST(udp_checksum AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'icmp_type' AS feature, Label_binary AS class, CAST(icmp_type AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'icmp_code' AS feature, Label_binary AS class, CAST(icmp_code AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'packet_length' AS feature, Label_binary AS class, CAST(packet_length AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'tcp_options_len' AS feature, Label_binary AS class, CAST(tcp_options_len AS DOUBLE) AS v FROM r
), s AS (
  SELECT feature, class, count(*) AS rows, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
         count(DISTINCT v) AS n_distinct
  FROM l GROUP BY feature, class
), f AS (
  SELECT feature, count(*) AS classes, count(*) FILTER (WHERE n_distinct = 1) AS ones,
         count(DISTINCT CASE WHEN n_distinct = 1 THEN min END) AS vals
  FROM s GROUP BY feature
)
SELECT s.feature, CAST(s.class AS INTEGER) AS class, rows, mean, std, min, max, n_distinct AS "distinct",
       classes >= 2 AND ones = classes AS perfect_separation,
       classes >= 2 AND ones = classes AND vals > 1 AS differs_across_classes
FROM s JOIN f ON s.feature = f.feature
