-- Class by protocol flow counts, zero-filled.
WITH c AS (SELECT DISTINCT Label_multi AS label FROM biflow_records WHERE Label_multi IS NOT NULL),
p AS (SELECT DISTINCT protocol FROM biflow_records WHERE protocol IS NOT NULL),
n AS (SELECT Label_multi AS label, protocol, count(*) AS flows FROM biflow_records GROUP BY ALL)
SELECT c.label, p.protocol, coalesce(n.flows, 0) AS flows
FROM c CROSS JOIN p LEFT JOIN n ON n.label = c.label AND n.protocol = p.protocol
