"""Recovering packet-log values that strict parsing turns into nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import is_dotted_ipv4, parse_timestamp, strip_ws

PROTOCOLS = ("TCP", "UDP", "ICMP", "OTHER")

# Time layouts found in capture logs beside the usual one, each with the exact shape of its text.
TIME_LAYOUTS = {
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    r"\A\d\d/\d\d/\d{4} \d\d:\d\d:\d\d\z": "dd/MM/yyyy HH:mm:ss",
}


def repaired_time(text: Column) -> Column:
    """A time in any of the known layouts, or as ten digits of epoch seconds, else null."""
    known = [F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(layout))) for shape, layout in TIME_LAYOUTS.items()]
    epoch = F.when(text.rlike(r"\A[0-9]{10}\z"), F.timestamp_seconds(text.try_cast("bigint")))
    return F.coalesce(parse_timestamp(text), *known, epoch)


def _is_whole(text: Column) -> Column:
    """Whether a decimal number has no fraction once its exponent is applied, judged by its digits."""

    def part(pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1)

    digits, exponent = part(r"([0-9]+)"), F.coalesce(part(r"[eE]([+-]?[0-9]+)").try_cast("double"), F.lit(0.0))
    fraction, leading = (F.regexp_replace(p, "0+$", "") for p in (part(r"\.([0-9]+)"), digits))
    zeros = F.length(digits) - F.length(leading)
    return F.when(fraction != "", F.length(fraction) <= exponent).otherwise((leading == "") | (zeros >= -exponent))


def repaired_int(text: Column, least: int, most: int) -> Column:
    """A whole number within the bounds, also written with a fraction or an exponent, else null."""
    plain = F.length(text).between(1, 9) & (F.translate(text, "0123456789", "") == "")
    digits = text.try_cast("int")
    number = F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    other = F.when(number.between(least, most) & _is_whole(text), number.try_cast("int"))
    return F.when(plain, F.when(digits.between(least, most), digits)).otherwise(other)


def repair_packets(raw: DataFrame) -> DataFrame:
    """Typed rows of a text packet log with every recoverable value, and what is still ``missing``.

    ``missing`` lists the columns without a value, flags aside; it is empty for complete rows.
    """
    texts = ("timestamp", "src_ip", "dst_ip", "protocol", "src_port", "dst_port", "packet_size", "flags")
    # The texts are stripped in a step of their own, as each is looked at several times.
    raw = raw.select("packet_id", "sensor", *(strip_ws(F.col(name).cast("string")).alias(name) for name in texts))
    text = {name: F.col(name) for name in texts}
    protocol = F.upper(text["protocol"])
    columns = {
        "packet_id": F.col("packet_id").cast("bigint"),
        "sensor": F.col("sensor"),
        "timestamp": repaired_time(text["timestamp"]),
        **{name: F.when(is_dotted_ipv4(text[name]), text[name]) for name in ("src_ip", "dst_ip")},
        "protocol": F.when(protocol.isin(*PROTOCOLS), protocol),
        **{name: repaired_int(text[name], 0, 65535) for name in ("src_port", "dst_port")},
        "packet_size": repaired_int(text["packet_size"], 1, 2**31 - 1),
        "flags": text["flags"],
    }
    typed = raw.select(*(value.alias(name) for name, value in columns.items()))
    absent = [F.when(F.col(name).isNull(), F.lit(name)) for name in columns if name != "flags"]
    return typed.withColumn("missing", F.concat_ws(", ", *absent))
