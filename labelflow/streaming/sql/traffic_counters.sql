-- Packets, bytes, switches, learned addresses and elapsed time per run.
SELECT run_id, count(*) FILTER (WHERE eth_type <> '0x88cc') AS packets,
       CAST(coalesce(sum(length) FILTER (WHERE eth_type <> '0x88cc'), 0) AS BIGINT) AS bytes,
       count(DISTINCT switch_id) AS switches,
       count(DISTINCT {'s': switch_id, 'e': eth_src}) FILTER (WHERE eth_type <> '0x88cc') AS learned_macs,
       count(DISTINCT ip_src) AS learned_ips, (max(ts_us) - min(ts_us)) / 1e6 AS elapsed_s
FROM host_sightings GROUP BY run_id
