-- Labels held by all three imported tables and their share of the packet table's labels.
WITH s AS (
  SELECT DISTINCT 0 AS t, Label_multi AS label FROM packet_records WHERE Label_multi IS NOT NULL AND Label_multi <> 'unknown'
  UNION SELECT DISTINCT 1, Label_multi FROM flow_stat_rows WHERE Label_multi IS NOT NULL AND Label_multi <> 'unknown'
  UNION SELECT DISTINCT 2, Label_multi FROM biflow_records WHERE Label_multi IS NOT NULL AND Label_multi <> 'unknown'
), c AS (SELECT label FROM s GROUP BY label HAVING count(DISTINCT t) = 3),
f AS (SELECT count(*) AS first_count FROM s WHERE t = 0)
SELECT coalesce((SELECT list(label ORDER BY label) FROM c), []) AS common,
       (SELECT count(*) FROM c) AS common_count, first_count,
       CASE WHEN first_count > 0 THEN round((SELECT count(*) FROM c) / first_count, 2) ELSE 0.0 END AS score
FROM f
