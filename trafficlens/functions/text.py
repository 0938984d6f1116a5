"""Strict parsing of packet-log text into typed values.

Every function returns a Column expression that stays inside the JVM and
whole-stage code generation. Unparseable input becomes null instead of raising,
so ANSI mode never aborts a scan over dirty logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions import col_of

# The stored time layout: year-month-day, a space, 24-hour clock to the second; each 0 stands for any digit.
TIMESTAMP_SHAPE = "0000-00-00 00:00:00"

# White space removed around values: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

_SIGN_OR_DIGIT = list("+-0123456789")
_DIGIT = list("0123456789")

# One dotted-quad octet: 1 to 3 decimal digits worth 0 to 255.
_OCTET = r"(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"
DOTTED_IPV4_PATTERN = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def parse_int(c) -> Column:
    """Integer written as an optional sign and digits that fits 32 bits, else null.

    ``'4444.0'``, ``'n/a'``, ``'1.2e3'``, empty and null all give null. The
    cast checks the digits and the range; the end checks make sure it had
    nothing else to strip (a cast also drops control characters).
    """
    t = strip_ws(c)
    ends_ok = F.substring(t, 1, 1).isin(*_SIGN_OR_DIGIT) & F.substring(t, -1, 1).isin(*_DIGIT)
    return F.when(ends_ok, t.try_cast("int"))


def parse_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (after trimming) as a timestamp, else null.

    Other layouts (ISO with ``T`` or ``Z``, epoch seconds, day-first) and
    impossible dates give null. The place of every digit is checked first, so a
    cast, which is much faster than a pattern, can read the rest. The session
    zone must be UTC.
    """
    t = strip_ws(c)
    return F.when(F.translate(t, "123456789", "000000000") == TIMESTAMP_SHAPE, t.try_cast("timestamp"))


def normalize_flags(c) -> Column:
    """Flags as the model sees them: trimmed, with null or empty as ``NONE``."""
    return F.coalesce(F.nullif(strip_ws(c), F.lit("")), F.lit("NONE"))


def is_dotted_ipv4(c) -> Column:
    """True for exactly four dot-separated numbers 0-255 without white space.

    Null input gives false.
    """
    return F.coalesce(col_of(c).rlike(DOTTED_IPV4_PATTERN), F.lit(False))


def ipv4_to_long(c) -> Column:
    """Numeric value of a dotted IPv4 address; null when it is not one."""
    parts = F.split(col_of(c), r"\.")
    value = (
        F.get(parts, 0).try_cast("bigint") * F.lit(16777216)
        + F.get(parts, 1).try_cast("bigint") * F.lit(65536)
        + F.get(parts, 2).try_cast("bigint") * F.lit(256)
        + F.get(parts, 3).try_cast("bigint")
    )
    return F.when(is_dotted_ipv4(c), value)


def parse_cidr(cidr: str) -> tuple[int, int]:
    """``'10.0.0.0/8'`` -> (network value, mask value) as Python integers."""
    addr, _, bits = cidr.partition("/")
    prefix = int(bits) if bits else 32
    if not 0 <= prefix <= 32:
        raise ValueError(f"bad prefix length in {cidr!r}")
    octets = [int(o) for o in addr.split(".")]
    if len(octets) != 4 or any(not 0 <= o <= 255 for o in octets):
        raise ValueError(f"bad IPv4 network {cidr!r}")
    value = (octets[0] << 24) | (octets[1] << 16) | (octets[2] << 8) | octets[3]
    mask = ((1 << 32) - 1) ^ ((1 << (32 - prefix)) - 1)
    return value & mask, mask


def in_network(c, cidr: str) -> Column:
    """True when the address is a valid dotted IPv4 inside ``cidr``."""
    network, mask = parse_cidr(cidr)
    value = ipv4_to_long(c)
    return F.coalesce(value.bitwiseAND(F.lit(mask)) == F.lit(network), F.lit(False))
