"""Property tests: the column expressions agree with plain Python statements of the rules.

Inputs are random text made up by the test generator.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from trafficlens.functions import rules, text
from trafficlens.operators import reports

WHITESPACE = " \t\n\x0b\x0c\r"
_INT = re.compile(r"[+-]?[0-9]+")
_OCTET = re.compile(r"[0-9]{1,3}")


def python_int(s):
    if s is None:
        return None
    t = s.strip(WHITESPACE)
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def python_dotted(s):
    if s is None:
        return False
    parts = s.split(".")
    return len(parts) == 4 and all(_OCTET.fullmatch(p) and int(p) <= 255 for p in parts)


int_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. \te\nx", max_size=12),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
)
address_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789. :a", max_size=17),
    st.lists(st.integers(min_value=0, max_value=400), min_size=3, max_size=5).map(lambda xs: ".".join(map(str, xs))),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(int_text, min_size=1, max_size=200))
def test_integer_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.parse_int("v")).collect()]
    assert got == [python_int(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(address_text, min_size=1, max_size=200))
def test_dotted_address_check_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.is_dotted_ipv4("v")).collect()]
    assert got == [python_dotted(v) for v in values]


packet = st.tuples(
    st.sampled_from(["ANOMALY", "Normal", "Unknown", None, "anomaly"]),
    st.sampled_from(["TCP", "tcp", "UDP", "ICMP", "OTHER", None, " TCP"]),
    st.one_of(st.none(), st.sampled_from([0, 53, 80, 443, *rules.SUSPICIOUS_PORTS, 50000])),
    st.one_of(st.none(), st.sampled_from([0, 53, 80, 443, *rules.SUSPICIOUS_PORTS, 50000])),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=70000)),
    st.sampled_from(["S", " S", "SA", "PA", "", None]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(packet, min_size=1, max_size=200))
def test_only_flagged_packets_get_an_attack_name(spark, rows):
    schema = "status string, protocol string, src_port int, dst_port int, packet_size int, flags string"
    out = reports.classify_attacks(spark.createDataFrame(rows, schema)).collect()
    for r in out:
        assert (r["attack_type"] == "Normal") == (r["status"] != "ANOMALY")
