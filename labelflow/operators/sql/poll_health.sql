-- Per run: answered and non-empty polls, rule rows, rules per non-empty poll, distinct rules.
WITH p AS (SELECT run_id, coalesce(len(flows), 0) AS n FROM flow_polls),
agg AS (
  SELECT run_id, count(*) AS polls, count(*) FILTER (WHERE n > 0) AS non_empty, sum(n) AS rule_rows
  FROM p GROUP BY run_id
),
r AS (
  SELECT run_id, count(DISTINCT {'c': f.cookie, 'p': f.priority, 'm': f.match}) AS distinct_rules
  FROM (SELECT run_id, unnest(flows) AS f FROM flow_polls) GROUP BY run_id
)
SELECT a.run_id, polls, non_empty, non_empty * 100.0 / polls AS non_empty_pct, CAST(rule_rows AS BIGINT) AS rule_rows,
       CASE WHEN non_empty > 0 THEN rule_rows / non_empty ELSE 0.0 END AS mean_rules,
       coalesce(distinct_rules, 0) AS distinct_rules
FROM agg a LEFT JOIN r USING (run_id)
