-- Rules of every switch's latest snapshot: the last poll holding any rule of that switch.
WITH p AS (SELECT run_id, ts_us, flows, row_number() OVER (PARTITION BY run_id, ts_us) AS k FROM flow_polls),
r AS (
  SELECT run_id, ts_us, f.switch_id AS switch_id, f.table_id AS table_id, f.priority AS priority, f.cookie AS cookie,
         f.match AS match, f.instructions AS instructions, f.actions AS actions, f.packet_count AS packet_count,
         f.byte_count AS byte_count, f.duration_sec AS duration_sec, f.duration_nsec AS duration_nsec
  FROM (SELECT run_id, ts_us, unnest(flows) AS f FROM p WHERE k = 1)
  WHERE f.switch_id IS NOT NULL
), l AS (SELECT run_id, switch_id, max(ts_us) AS ts FROM r GROUP BY run_id, switch_id)
SELECT r.run_id, r.switch_id, r.ts_us AS snapshot_ts_us, table_id, priority, cookie, match, instructions, actions,
       packet_count, byte_count, duration_sec, duration_nsec
FROM r JOIN l ON r.run_id = l.run_id AND r.switch_id = l.switch_id AND r.ts_us = l.ts
