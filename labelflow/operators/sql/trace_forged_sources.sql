WITH nets AS (
  SELECT split_part(cidr, '/', 2)::INT AS bits,
         list_reduce(string_split(split_part(cidr, '/', 1), '.')::BIGINT[], lambda a, b: a * 256 + b) AS net FROM subnets
), seen AS (
  SELECT *, list_reduce(string_split(ip_src, '.')::BIGINT[], lambda a, b: a * 256 + b) AS num FROM host_sightings
  WHERE regexp_full_match(ip_src, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}') AND NOT ends_with(ip_src, '.')
), marked AS (
  SELECT s.*, NOT EXISTS (SELECT 1 FROM nets WHERE num >> (32 - bits) = net >> (32 - bits)) AS forged,
         coalesce((SELECT arg_max(label, phase_no) FROM run_phases p
                   WHERE p.run_id = s.run_id AND start_us <= ts_us AND (end_us IS NULL OR ts_us <= end_us)), 'unknown') AS phase
  FROM seen s
)
SELECT run_id, switch_id, in_port, eth_src, count(*) AS packets, count(*) FILTER (forged) AS forged_packets,
       count(DISTINCT ip_src) FILTER (forged) AS forged_addresses, min(ts_us) FILTER (forged) AS first_us,
       max(ts_us) FILTER (forged) AS last_us, list_sort(list(DISTINCT phase) FILTER (forged)) AS phases
FROM marked GROUP BY ALL HAVING count(*) FILTER (forged) > 0
