-- Latest port, first sighting and port moves of every MAC address per switch (LLDP left out).
WITH s AS (
  SELECT run_id, switch_id, eth_src, ts_us, in_port,
         lag(in_port) OVER (PARTITION BY run_id, switch_id, eth_src ORDER BY ts_us, in_port) AS prev
  FROM host_sightings WHERE eth_type <> '0x88cc'
)
SELECT run_id, switch_id, eth_src, max({'t': ts_us, 'p': in_port}).p AS in_port, min(ts_us) AS first_seen_us,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> in_port) AS moves
FROM s GROUP BY run_id, switch_id, eth_src
