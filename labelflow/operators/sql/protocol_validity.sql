-- Flows, share, name and validity per protocol value of the two-way flow table.
WITH n AS (SELECT count(*) AS total FROM biflow_records)
SELECT protocol, count(*) AS flows, count(*) * 100.0 / any_value(n.total) AS pct,
       CASE protocol WHEN 1 THEN 'ICMP' WHEN 6 THEN 'TCP' WHEN 17 THEN 'UDP'
                     WHEN 2048 THEN 'IPv4 EtherType (misplaced)' ELSE 'Unknown' END AS name,
       protocol IN (1, 6, 17) AS valid
FROM biflow_records, n WHERE protocol IS NOT NULL GROUP BY protocol
