-- Path class of every distinct (source, destination) address pair against the subnet table.
WITH s AS (
  SELECT cidr, gateway_ip, CASE WHEN regexp_full_match(split_part(cidr, '/', 1), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN CAST(split_part(split_part(cidr, '/', 1), '.', 1) AS BIGINT) * 16777216 + CAST(split_part(split_part(cidr, '/', 1), '.', 2) AS BIGINT) * 65536 + CAST(split_part(split_part(cidr, '/', 1), '.', 3) AS BIGINT) * 256 + CAST(split_part(split_part(cidr, '/', 1), '.', 4) AS BIGINT) END AS lo,
         CAST(pow(2, 32 - CAST(split_part(cidr, '/', 2) AS INT)) AS BIGINT) AS size,
         CASE WHEN regexp_full_match(gateway_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN CAST(split_part(gateway_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(gateway_ip, '.', 2) AS BIGINT) * 65536 + CAST(split_part(gateway_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(gateway_ip, '.', 4) AS BIGINT) END AS gw
  FROM subnets
), pairs AS (
  SELECT ip_src, ip_dst, count(*) AS rows, CASE WHEN regexp_full_match(ip_src, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN CAST(split_part(ip_src, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip_src, '.', 2) AS BIGINT) * 65536 + CAST(split_part(ip_src, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip_src, '.', 4) AS BIGINT) END AS sn, CASE WHEN regexp_full_match(ip_dst, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN CAST(split_part(ip_dst, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip_dst, '.', 2) AS BIGINT) * 65536 + CAST(split_part(ip_dst, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip_dst, '.', 4) AS BIGINT) END AS dn
  FROM packet_records WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL GROUP BY ip_src, ip_dst
), m AS (
  SELECT pairs.*,
         (SELECT min(cidr) FROM s WHERE pairs.sn BETWEEN s.lo AND s.lo + s.size - 1) AS src_cidr,
         (SELECT min(cidr) FROM s WHERE pairs.dn BETWEEN s.lo AND s.lo + s.size - 1) AS dst_cidr,
         coalesce(pairs.dn IN (SELECT gw FROM s), false) AS to_gateway
  FROM pairs
), c AS (
  SELECT *, CASE WHEN src_cidr IS NULL OR dst_cidr IS NULL THEN 'unknown' WHEN to_gateway THEN 'gateway'
                 WHEN src_cidr = dst_cidr THEN 'same_subnet' ELSE 'inter_subnet' END AS path_class
  FROM m
)
SELECT ip_src, ip_dst, src_cidr, dst_cidr, path_class,
       CASE WHEN path_class = 'inter_subnet' THEN (SELECT gateway_ip FROM s WHERE s.cidr = c.dst_cidr) END AS next_hop,
       rows
FROM c
