"""Model inputs: flag normalisation, category dictionaries and encoding.

The detector sees five numbers per packet, in the model's feature order:
protocol code, source port, destination port, size and flags code. Protocol
is coded exactly as stored (case-sensitive, untrimmed); flags are trimmed with
empty as ``NONE``. A value the dictionary lacks, and a null protocol, take
code 0. Ports and size are used unscaled, with null as 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.rules import share_pct
from trafficlens.functions.text import normalize_flags
from trafficlens.operators.numbering import number_rows

CATEGORY_FEATURES = ("protocol", "flags")
DEFAULT_FEATURES = ["protocol", "src_port", "dst_port", "packet_size", "flags"]

# Dictionaries up to this many entries are inlined into the plan as a map
# literal. Of larger ones only the shortest values are, and the rest is joined.
INLINE_LIMIT = 200
INLINE_HEAD = 50
DRIVER_SORT_LIMIT = 10_000


@dataclass
class Dictionaries:
    """Category codes per feature: ``inline`` ones, and a table of all when there are many."""

    inline: dict[str, dict[str, int]]
    table: DataFrame | None = None  # feature, value, code

    @classmethod
    def from_table(cls, codes: DataFrame, inline_limit: int = INLINE_LIMIT) -> Dictionaries:
        """Build from rows of (feature, value, code); repeated rows count once.

        Real protocol and flag names are short, so the shortest values hold most
        of the traffic; long ones are fragments of broken lines.
        """
        codes = codes.select("feature", "value", "code").dropDuplicates(["feature", "value"])
        head = codes.orderBy(F.length("value"), "value", "feature").limit(inline_limit + 1).collect()
        many = len(head) > inline_limit
        inline: dict[str, dict[str, int]] = {f: {} for f in CATEGORY_FEATURES}
        for r in head[:INLINE_HEAD] if many else head:
            inline.setdefault(r["feature"], {})[r["value"]] = int(r["code"])
        return cls(inline, codes if many else None)

    def frame(self, spark: SparkSession) -> DataFrame:
        """All entries as rows of (feature, value, code)."""
        if self.table is not None:
            return self.table
        rows = [(f, v, c) for f, m in sorted(self.inline.items()) for v, c in sorted(m.items())]
        return spark.createDataFrame(rows, "feature string, value string, code int")


def _inline_code(mapping: dict[str, int], value_col) -> F.Column:
    """The code of a value among the inlined ones, else null."""
    if not mapping:
        return F.lit(None).cast("int")
    keys = list(mapping.keys())
    lookup = F.map_from_arrays(F.lit(keys), F.lit([int(mapping[k]) for k in keys]))
    return F.try_element_at(lookup, value_col).cast("int")


def encode_features(
    df: DataFrame,
    dictionaries: Dictionaries,
    protocol: str = "protocol",
    flags: str = "flags",
) -> DataFrame:
    """Add ``flags_norm``, ``protocol_code`` and ``flags_code``; other columns pass through.

    With a large dictionary, values that are not inlined are looked up by a join.
    Rows that need no lookup get a join key from all their values, which spreads them evenly
    whether or not they have an id.
    """
    own = F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string"))
    out = df.withColumn("flags_norm", normalize_flags(flags))
    for feature, key, out_col in (("protocol", protocol, "protocol_code"), ("flags", "flags_norm", "flags_code")):
        code = _inline_code(dictionaries.inline.get(feature, {}), F.col(key))
        if dictionaries.table is not None:
            lookup = dictionaries.table.filter(F.col("feature") == feature).select(
                F.col("value").alias("_tl_value"), F.col("code").alias("_tl_code")
            )
            out = out.withColumn("_tl_key", F.when(code.isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(own))
            out = out.join(lookup, F.col("_tl_key") == F.col("_tl_value"), "left")
            code = F.coalesce(code, F.col("_tl_code"))
        out = out.withColumn(out_col, F.coalesce(code, F.lit(0)).cast("int")).drop("_tl_key", "_tl_value", "_tl_code")
    return out


def feature_column(name: str):
    """The model input for one feature name, with null numbers as 0."""
    if name == "protocol":
        return F.col("protocol_code")
    if name == "flags":
        return F.col("flags_code")
    return F.coalesce(F.col(name), F.lit(0)).cast("int")


def model_features(encoded: DataFrame, features: list[str] = DEFAULT_FEATURES) -> DataFrame:
    """The five inputs per row, named as in the model's feature order."""
    names = {"protocol": "protocol_code", "flags": "flags_code"}
    return encoded.select(
        "packet_id", *[feature_column(f).alias(names.get(f, f)) for f in features]
    )


def fit_dictionaries(parsed: DataFrame, small: int = DRIVER_SORT_LIMIT) -> DataFrame:
    """Learn the codes: distinct protocols as stored and normalised flags.

    Each feature's distinct values are sorted by code point and coded 0, 1, ...
    Null protocols are ignored. Up to ``small`` distinct values are sorted on
    the driver after a size check; larger dictionaries are coded by a
    distributed row numbering, so a dictionary of any size never lands in one
    task.
    """
    values = parsed.select(
        F.explode(
            F.array(
                F.struct(F.lit("protocol").alias("feature"), F.col("protocol").alias("value")),
                F.struct(F.lit("flags").alias("feature"), normalize_flags("flags").alias("value")),
            )
        ).alias("kv")
    ).select("kv.feature", "kv.value")
    distinct = values.filter(F.col("value").isNotNull()).distinct()
    head = distinct.limit(small + 1).collect()
    if len(head) <= small:
        by_feature: dict[str, list[str]] = {}
        for r in head:
            by_feature.setdefault(r["feature"], []).append(r["value"])
        rows = [(f, v, i) for f, vs in sorted(by_feature.items()) for i, v in enumerate(sorted(vs))]
        return parsed.sparkSession.createDataFrame(rows, "feature string, value string, code int")
    numbered = number_rows(distinct, [F.col("value")], partition_by=["feature"], name="code")
    return numbered.select("feature", "value", (F.col("code") - 1).cast("int").alias("code"))


def unseen_categories(parsed: DataFrame, codes: DataFrame) -> DataFrame:
    """Protocol and flag values the dictionary lacks, with their row counts.

    Values are grouped first (partial aggregation on each partition), so the
    comparison with the dictionary sees one row per distinct value.
    """
    values = parsed.select(
        F.explode(
            F.array(
                F.struct(F.lit("protocol").alias("feature"), F.col("protocol").alias("value")),
                F.struct(F.lit("flags").alias("feature"), normalize_flags("flags").alias("value")),
            )
        ).alias("kv")
    ).select("kv.feature", "kv.value")
    counted = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("packets"))
    known = codes.select("feature", "value").dropDuplicates()
    return counted.join(known, ["feature", "value"], "left_anti").select("feature", "value", "packets")


def category_drift(parsed: DataFrame, models: list[tuple[int, object, Dictionaries]]) -> DataFrame:
    """Per model: logged packets whose protocol or flags the dictionary lacks.

    ``models`` holds (model_id, trained_at, dictionaries). The log is grouped
    once into its distinct protocol and flag pairs, which are then looked up
    in the dictionary of each model.
    """
    spark = parsed.sparkSession
    pairs = parsed.groupBy("protocol", normalize_flags("flags").alias("flags")).agg(F.count(F.lit(1)).alias("n"))
    counts = []
    for model_id, trained_at, dictionaries in models:
        codes, looked_up = dictionaries.frame(spark), pairs
        for feature in CATEGORY_FEATURES:
            known = codes.filter(F.col("feature") == feature).select(F.col("value").alias(feature), F.lit(True).alias(f"known_{feature}"))
            looked_up = looked_up.join(known.distinct(), feature, "left")
        new_protocol, new_flags = F.col("known_protocol").isNull(), F.col("known_flags").isNull()
        total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n")).otherwise(0)), F.lit(0))
        counts.append(
            looked_up.agg(
                total(F.lit(True)).alias("packets"),
                total(new_protocol).alias("unseen_protocol"),
                total(new_flags).alias("unseen_flags"),
                total(new_protocol | new_flags).alias("unseen_either"),
            ).select(F.lit(model_id).cast("bigint").alias("model_id"), F.lit(trained_at).cast("timestamp").alias("trained_at"), "*")
        )
    if not counts:
        schema = "model_id bigint, trained_at timestamp, packets bigint, unseen_protocol bigint, unseen_flags bigint, unseen_either bigint"
        counts.append(spark.createDataFrame([], schema))
    return reduce(DataFrame.unionByName, counts).withColumn("drift_pct", share_pct("unseen_either", "packets")).orderBy("model_id")
