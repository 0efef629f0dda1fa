-- The ten most frequent destination ports of SYN attack flows.
SELECT CAST(row_number() OVER (ORDER BY flows DESC, dst_port) AS INTEGER) AS rank, dst_port, flows
FROM (SELECT dst_port, count(*) AS flows FROM biflow_records
      WHERE Label_multi IN ('syn_flood', 'ad_syn') AND dst_port IS NOT NULL GROUP BY dst_port)
ORDER BY flows DESC, dst_port LIMIT 10
