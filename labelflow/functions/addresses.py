"""IPv4 address arithmetic as column expressions."""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_to_long(addr: Column) -> Column:
    """Dotted IPv4 text -> 32-bit number; null for anything that is not valid IPv4."""
    parts = [F.regexp_extract(addr, IPV4_PATTERN, i).cast("long") for i in range(1, 5)]
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(addr.rlike(IPV4_PATTERN), value)


def cidr_bounds(cidr: str) -> tuple[int, int]:
    """First and last address of a CIDR block as numbers."""
    net = ipaddress.ip_network(cidr, strict=False)
    return int(net.network_address), int(net.broadcast_address)


def in_cidr(addr: Column, cidr: str) -> Column:
    lo, hi = cidr_bounds(cidr)
    return ipv4_to_long(addr).between(lo, hi)
