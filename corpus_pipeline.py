"""From raw documents to training sequences, in five stages.

Each stage takes what its predecessor kept, drops or shortens documents, and
returns the columns of the documents table; the last one returns piece ids and
whether they decode to the text. ``run`` writes every stage's result below the
shared folder before the next begins, so a lost executor or a stopped job repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.batches import stored
from trafficlens.llm.decontaminate import drop_contaminated
from trafficlens.llm.line_dedup import dedup_lines
from trafficlens.llm.line_quality import fit_line_model, judge
from trafficlens.llm.pieces import with_pieces, with_text
from trafficlens.llm.queries import PIECE_MODEL, tokenizer_path
from trafficlens.llm.simhash import keep_one_per_group
from trafficlens.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that consist mostly of content lines."""
    model = fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return judge(docs, model, "_quality").where("_quality.kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one; a document left without words goes."""
    return dedup_lines(docs).where(F.col("text").rlike(r"[^ \t\n\r\x0b\f]"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document that is left, and whether decoding them gives back its text."""
    model = tokenizer_path(PIECE_MODEL)
    decoded = with_text(with_pieces(docs.select("doc_id", "lang", "source", "text"), model), model, column="decoded")
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "lang", "source", "pieces", restored.alias("restored"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("subword encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
