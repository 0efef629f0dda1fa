-- All runs of flow_stat_rows in one table: unknown and cooldown rows dropped, repeats kept once.
SELECT DISTINCT * EXCLUDE (run_id) FROM flow_stat_rows
WHERE Label_multi IS NULL OR Label_multi NOT IN ('unknown', 'cooldown')
