"""Preparing packets for people outside: addresses become pseudonyms that keep the network structure."""

from __future__ import annotations

import hmac
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import ipv4_to_long


@lru_cache(maxsize=65_536)
def _flips(secret: bytes, before: bytes) -> bytes:
    """256 secret bits for the octet that follows the octets ``before``."""
    return hmac.digest(secret, before, "sha256")


def pseudonyms(secret: bytes, addresses: np.ndarray) -> list[str]:
    """The dotted pseudonyms of addresses, given as numbers.

    Whether a bit is flipped depends on the secret and the bits before it alone. Each octet
    has a binary tree of flips, one node for every beginning of the octet.
    """
    addresses, changed = addresses.astype(np.int64), []
    for place in range(4):
        before, row = np.unique(addresses >> (32 - 8 * place), return_inverse=True)
        digests = b"".join(_flips(secret, int(b).to_bytes(place, "big")) for b in before)
        flips = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 32), axis=1)[:, ::-1]
        octet = addresses >> (24 - 8 * place) & 255
        node, value = np.ones_like(octet), np.zeros_like(octet)
        for shift in range(7, -1, -1):
            bit = octet >> shift & 1
            value = value << 1 | (bit ^ flips[row, node])
            node = node << 1 | bit
        changed.append(value.tolist())
    return [f"{a}.{b}.{c}.{d}" for a, b, c, d in zip(*changed)]


def pseudonym(secret: bytes, address: int) -> str:
    """The pseudonym of one address."""
    return pseudonyms(secret, np.array([address]))[0]


def share_packets(packets: DataFrame, secret: bytes) -> DataFrame:
    """Typed packets without sensor, with pseudonyms for addresses and only real flag letters.

    The same secret gives the same pseudonyms in every run. Addresses that are null or
    not dotted IPv4 become null, as do flags with anything but flag letters, which could hold an address.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")

    @F.pandas_udf("string")
    def renamed(addresses: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(addresses)
        names = np.array([*pseudonyms(secret, distinct.to_numpy()), None], dtype=object)
        return pd.Series(names[codes])  # nulls have the code -1

    return packets.select(
        "packet_id",
        "timestamp",
        renamed(ipv4_to_long("src_ip")).alias("src_ip"),
        renamed(ipv4_to_long("dst_ip")).alias("dst_ip"),
        "protocol",
        "src_port",
        "dst_port",
        "packet_size",
        F.when(F.col("flags").rlike(r"\A[FSRPAUECN]*\z"), F.col("flags")).alias("flags"),
    )
