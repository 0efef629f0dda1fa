SELECT replace(source_file, '.pcap', '_combined.pcap') AS combined_file, count(DISTINCT run_id) AS source_files,
       count(*) AS frames, CAST(sum(octet_length(frame)) AS BIGINT) AS captured_bytes,
       CAST(sum(wire_length) AS BIGINT) AS wire_bytes, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us,
       CAST(28 + 20 * count(DISTINCT link_type) + sum(32 + (octet_length(frame) + 3) // 4 * 4) AS BIGINT) AS size_bytes
FROM capture_frames WHERE source_file IN ('normal.pcap', 'syn_flood.pcap', 'udp_flood.pcap', 'icmp_flood.pcap')
GROUP BY source_file
