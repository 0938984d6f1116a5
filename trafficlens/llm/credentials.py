"""Secrets in texts, and credentials whose parts only mean something together.

Labelled secrets, access key ids and long hexadecimal strings are always reported.
A login name, an unlabelled 40-character key or a server address is no secret by
itself: such weak candidates are reported only if the parts that complete them
stand nearby, in the same paragraph. Candidates and parts are joined by interval: a
candidate's scope is looked up in the sorted places of each part, so a text with
many of them is never compared pair by pair.
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.llm.batches import per_text

REACH = 400  # characters before and after a candidate that can complete it

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")

# Weak candidates: a login name, a value with another secret-like label, an unlabelled key, a server address.
LOGIN = re.compile(r"\b(?:user(?:_?name|_?id)?|login|account|client_?id)[\"']?\x20{0,4}[:=]\x20{0,4}[\"']?[\w.@+-]{3,}", re.A | re.I)
PHRASE = re.compile(r"\b(?:pass|pwd|passphrase|pin|auth|credentials?|(?:private|access|client|shared)_?key)[\"']?\x20{0,4}[:=]\x20{0,4}[\"']?[^\s\"',;]{6,}", re.A | re.I)
KEY = re.compile(r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", re.A)
ENDPOINT = re.compile(
    r"\b(?:(?:https?|s?ftp|ssh|ldaps?|amqps?|rediss?|mysql|mongodb|postgres(?:ql)?)://|(?:host(?:_?name)?|server|endpoint)[\"']?\x20{0,4}[:=]\x20{0,4}[\"']?)[^\s\"'<>,;]{4,}",
    re.A | re.I,
)

#: Kind of span, the part of a credential that it is, and the parts that a weak one needs nearby (any one of each set).
KINDS = {
    "assign": ("secret", ()),
    "access": ("identifier", ()),
    "hex": ("secret", ()),
    "login": ("identifier", ({"secret"},)),
    "phrase": ("secret", ({"identifier", "endpoint"},)),
    "key": ("secret", ({"identifier"},)),
    "endpoint": ("endpoint", ({"identifier"}, {"secret"})),
}
WEAK = {"login": LOGIN, "phrase": PHRASE, "key": KEY, "endpoint": ENDPOINT}

SPANS = "spans array<struct<kind: string, start: long, end: long>>"


def labelled(text: str) -> bool:
    """Whether a label and its value can occur; most texts have neither sign and skip the slow patterns."""
    return ":" in text or "=" in text


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets that need no other part; starts and ends count characters."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if labelled(text) else []
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def weak_spans(text: str, strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates outside the strong spans; without a label or an access key id none could be completed."""
    if not labelled(text) and not any(kind == "access" for kind, _, _ in strong):
        return []
    taken = sorted((start, end) for _, start, end in strong)
    reached = []  # the furthest end of all strong spans up to each one
    for _, end in taken:
        reached.append(max(end, reached[-1]) if reached else end)
    found = []
    for kind, pattern in WEAK.items():
        for match in pattern.finditer(text):
            before = bisect_left(taken, (match.end(),))
            if not before or reached[before - 1] <= match.start():
                found.append((kind, *match.span()))
    return found


def linked(text: str, weak: list[tuple[str, int, int]], strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The weak candidates that have all their complementary parts within their scope."""
    places = {"secret": [], "identifier": [], "endpoint": []}
    for kind, start, _ in sorted(weak + strong, key=lambda span: span[1]):
        places[KINDS[kind][0]].append(start)

    def near(part: str, low: int, high: int) -> bool:
        at = bisect_left(places[part], low)
        return at < len(places[part]) and places[part][at] < high

    kept = []
    for kind, start, end in weak:
        low, high = max(0, start - REACH), end + REACH
        above, below = text.rfind("\n\n", low, start), text.find("\n\n", end, high)
        low, high = low if above < 0 else above, high if below < 0 else below
        if all(any(near(part, low, high) for part in parts) for parts in KINDS[kind][1]):
            kept.append((kind, start, end))
    return kept


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All reported spans (kind, start, end) of a text, by start and then by the order of ``KINDS``."""
    strong = strong_spans(text)
    weak = weak_spans(text, strong)
    order = list(KINDS)
    return sorted(strong + linked(text, weak, strong), key=lambda span: (span[1], order.index(span[0])))


def find_secrets(text: Column) -> Column:
    """The secrets of each whole text: a struct whose ``spans`` hold kind, start and end (characters, end exclusive).

    Null and empty texts have no spans.
    """

    def run(value: bytes) -> dict:
        return {"spans": [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(value.decode())]}

    return per_text(run, SPANS)(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
