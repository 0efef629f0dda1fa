-- Imported packets within 2 s of each phase change, and stored labels that disagree with the timeline there.
WITH c AS (
  SELECT run_id, phase_no, start_us AS at_us, label AS after,
         lag(label) OVER (PARTITION BY run_id ORDER BY phase_no) AS before
  FROM run_phases
), p AS (
  SELECT run_id, Label_multi, CAST(round(timestamp * 1000000) AS BIGINT) AS t FROM packet_records
), n AS (
  SELECT c.run_id, c.phase_no, c.at_us, c.before, c.after, p.t, p.Label_multi,
         coalesce((SELECT ph.label FROM run_phases ph
                   WHERE ph.run_id = p.run_id AND ph.start_us <= p.t AND (ph.end_us IS NULL OR p.t <= ph.end_us)
                   ORDER BY ph.phase_no DESC LIMIT 1), 'unknown') AS timeline
  FROM c JOIN p ON p.run_id = c.run_id AND abs(p.t - c.at_us) <= 2000000
  WHERE c.before IS NOT NULL
)
SELECT run_id, phase_no, at_us AS change_us, before AS label_before, after AS label_after,
       count(*) FILTER (WHERE t < at_us) AS rows_before, count(*) FILTER (WHERE t >= at_us) AS rows_after,
       count(*) FILTER (WHERE Label_multi IS DISTINCT FROM timeline) AS label_disagreements
FROM n GROUP BY run_id, phase_no, at_us, before, after
