-- Latest MAC and attachment point, first and last sighting and sightings of every source address.
WITH g AS (
  SELECT run_id, ip_src, max({'t': ts_us, 'e': eth_src, 's': switch_id, 'p': in_port}) AS latest,
         min(ts_us) AS first_seen_us, max(ts_us) AS last_seen_us, count(*) AS sightings
  FROM host_sightings WHERE ip_src IS NOT NULL GROUP BY run_id, ip_src
)
SELECT run_id, ip_src, latest.e AS eth_src, latest.s AS switch_id, latest.p AS in_port, first_seen_us, last_seen_us,
       sightings
FROM g
