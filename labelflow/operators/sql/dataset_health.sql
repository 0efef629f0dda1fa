-- Class-group shares, valid-protocol share and health issues of the two-way flow table.
WITH t AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE Label_multi = 'normal') AS nn,
         count(*) FILTER (WHERE Label_multi IN ('syn_flood', 'udp_flood', 'icmp_flood')) AS fl,
         count(*) FILTER (WHERE starts_with(Label_multi, 'ad_')) AS adv,
         count(*) FILTER (WHERE protocol IN (1, 6, 17)) AS vp,
         count(*) FILTER (WHERE protocol IS NOT NULL AND protocol NOT IN (1, 6, 17)) AS ip
  FROM biflow_records
), m AS (
  SELECT max(n) AS mx, min(n) AS mn
  FROM (SELECT count(*) AS n FROM biflow_records WHERE Label_multi IS NOT NULL GROUP BY Label_multi)
), i AS (
  SELECT t.*, list_filter([CASE WHEN ip > 0 THEN 'invalid_protocols' END,
                           CASE WHEN fl < adv THEN 'fewer_flood_than_adversarial' END,
                           CASE WHEN mx > 10 * mn THEN 'class_imbalance' END], lambda x: x IS NOT NULL) AS issues
  FROM t, m
)
SELECT rows,
       CASE WHEN rows > 0 THEN nn * 100.0 / rows ELSE 0.0 END AS normal_pct,
       CASE WHEN rows > 0 THEN fl * 100.0 / rows ELSE 0.0 END AS flood_pct,
       CASE WHEN rows > 0 THEN adv * 100.0 / rows ELSE 0.0 END AS adversarial_pct,
       CASE WHEN rows > 0 THEN vp * 100.0 / rows ELSE 0.0 END AS valid_protocol_pct,
       issues, len(issues) = 0 AS healthy
FROM i
