-- Imported packet rows relabelled from their run's phases (last matching phase wins).
WITH p AS (
  SELECT *, CAST(round(timestamp * 1000000) AS BIGINT) AS t_us FROM packet_records
), l AS (
  SELECT p.*, coalesce((
    SELECT ph.label FROM run_phases ph
    WHERE ph.run_id = p.run_id AND ph.start_us <= p.t_us
      AND (ph.end_us IS NULL OR p.t_us <= ph.end_us)
    ORDER BY ph.phase_no DESC LIMIT 1), 'unknown') AS new_label
  FROM p
)
SELECT run_id, timestamp, eth_type, ip_src, ip_dst, ip_proto, ip_ttl, ip_id, ip_flags, ip_len, ip_tos,
       ip_version, ip_frag_offset, src_port, dst_port, tcp_flags, tcp_seq, tcp_ack, tcp_window, tcp_urgent,
       udp_sport, udp_dport, udp_len, udp_checksum, icmp_type, icmp_code, icmp_id, icmp_seq, packet_length,
       transport_protocol, tcp_options_len,
       CASE WHEN timestamp IS NULL THEN 'unknown' ELSE new_label END AS Label_multi,
       CASE WHEN timestamp IS NULL OR new_label IN ('normal', 'unknown') THEN 0 ELSE 1 END AS Label_binary
FROM l
