-- Packet rows with either IPv4 address inside 192.168.0.0/16.
SELECT * FROM packet_records
WHERE regexp_full_match(ip_src, '192\.168\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
   OR regexp_full_match(ip_dst, '192\.168\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
