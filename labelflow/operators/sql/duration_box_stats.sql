-- Quartiles, 1.5 IQR whiskers and outliers of finite flow durations per class.
WITH v AS (
  SELECT Label_multi AS label, CASE WHEN isfinite(flow_duration) THEN flow_duration END AS d
  FROM biflow_records WHERE Label_multi IS NOT NULL
), q AS (
  SELECT label, count(d) AS n, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
         quantile_cont(d, 0.75) AS q3
  FROM v GROUP BY label
), w AS (
  SELECT q.*,
         (SELECT min(d) FROM v WHERE v.label = q.label AND v.d >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         (SELECT max(d) FROM v WHERE v.label = q.label AND v.d <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM q
)
SELECT label, n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE v.label = w.label AND (v.d < w.lower_whisker OR v.d > w.upper_whisker)) AS outliers
FROM w
